"""Daily error metrics per model release, computed from the stream of served scores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.columns import BAR_KEY
from barcast.operators.bounds import spans
from barcast.operators.evaluation import compare_to_naive_baseline
from barcast.operators.report import deduplicate_scores
from barcast.sources.schemas import SERVED_SCORES, TableSpec, double_columns_ddl
from barcast.sources.scratch import materialize
from barcast.sources.stored import StoredTable

EVALUATED_SCORES = TableSpec(
    "judged_scores",
    "batch_id bigint, ticker string, model_version string, served_day date, "
    + double_columns_ddl(["predicted_log_return", "log_return", "lag_1"]),
)

DAILY_ERRORS = TableSpec(
    "daily_errors",
    f"model_version string, served_day date, pairs bigint, {double_columns_ddl(['mae', 'rmse', 'naive_mae'])}",
    ("model_version", "served_day"),
)


class ErrorMetricsSink:
    """Stores deduplicated scores with actuals and updates error metrics per release and day."""

    def __init__(self, spark: SparkSession, output_dir: str, actuals_df: DataFrame):
        """``actuals_df`` holds the feature rows that served scores are evaluated against."""
        self._judged = StoredTable(
            spark, output_dir, EVALUATED_SCORES, sort_by=["served_day"]
        )
        self._errors = StoredTable(spark, output_dir, DAILY_ERRORS)
        returns_df = actuals_df.select(*BAR_KEY, "log_return", "lag_1")
        self._outcomes = materialize(returns_df.sortWithinPartitions("bar_date"))

    def apply(self, batch_df: DataFrame) -> None:
        incoming_df = batch_df.withColumn("served_day", F.expr("date(served_at)"))
        served_day_filter, bar_date_filter, batch_id_filter = spans(
            incoming_df, "served_day", "bar_date", "batch_id"
        )
        # Duplicate scores share the same served_day, so only check this batch's date range.
        existing_df = self._judged.read().filter(served_day_filter & batch_id_filter)
        scores_df = deduplicate_scores(incoming_df).dropna(
            subset=["predicted_log_return"]
        )
        new_scores_df = scores_df.join(
            existing_df, list(SERVED_SCORES.keys), "left_anti"
        )
        self._judged.merge(
            new_scores_df.join(self._outcomes.filter(bar_date_filter), list(BAR_KEY))
        )

        affected_df = self._judged.read().filter(served_day_filter)
        self._errors.merge(
            compare_to_naive_baseline(affected_df, DAILY_ERRORS.keys, "pairs")
        )

    def read(self) -> DataFrame:
        return self._errors.read()
