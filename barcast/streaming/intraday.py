"""Incremental window features for intraday bars that may arrive out of order."""

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from barcast.columns import INTRADAY_KEY, WINDOW_FEATURES
from barcast.operators.bounds import collect_distinct_months, spans
from barcast.operators.features import (
    LOOKBACK_ROWS,
    add_return_features,
    find_affected_days,
    get_intraday_closes,
)
from barcast.operators.long_series import plan_partitions, apply_with_lookback
from barcast.sources.schemas import TableSpec, double_columns_ddl
from barcast.sources.scratch import staged
from barcast.sources.stored import StoredTable

TICKER_DAY_KEY = ("ticker", "day")

INTRADAY_FEATURES = TableSpec(
    "intraday_features",
    "ticker string, bar_time timestamp_ntz, day date, close_price double, "
    + double_columns_ddl(WINDOW_FEATURES),
    INTRADAY_KEY,
    dated_by="day",
)

BARS_PER_DAY = TableSpec(
    "bars_per_day", "ticker string, day date, bars bigint", TICKER_DAY_KEY
)


class IntradayFeatureSink:
    """Maintains window features, recomputing the rows affected by late-arriving bars.

    A new bar depends on the preceding 15 rows and affects the following 15. A small table of bar
    counts per ticker and day identifies the days containing those rows. Only those days are read,
    and only the changed rows are written.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        self._features = StoredTable(
            spark, output_dir, INTRADAY_FEATURES, sort_by=["day"]
        )
        self._days = StoredTable(spark, output_dir, BARS_PER_DAY)

    def apply(self, batch_df: DataFrame) -> None:
        day_column = F.expr("date(bar_time) AS day")
        incoming_df = get_intraday_closes(batch_df).select("*", day_column)
        incoming_counts_df = batch_df.groupBy("ticker", day_column).agg(
            F.count("*").alias("arrived")
        )
        with staged(
            find_days_to_recompute(self._days.read(), incoming_counts_df)
        ) as affected_days_df:
            [day_filter] = spans(affected_days_df, "day")
            # Merges update features but never closes, so superseded row versions are safe to use.
            stored_df = self._features.read_with_superseded(
                collect_distinct_months(affected_days_df, "day")
            )
            closes_df = stored_df.filter(day_filter).select(*incoming_df.columns)
            context_df = closes_df.join(
                affected_days_df, list(TICKER_DAY_KEY), "left_semi"
            )
            with staged(_merge_bars(context_df, incoming_df)) as bars_df:
                features_df = apply_with_lookback(
                    bars_df,
                    _add_features_and_stale_flag,
                    LOOKBACK_ROWS,
                    plan_partitions(bars_df),
                )
                self._features.merge(features_df.filter("is_stale"))
                counts_df = bars_df.groupBy(*TICKER_DAY_KEY).agg(
                    F.count("*").alias("bars")
                )
                self._days.merge(counts_df)

    def read(self) -> DataFrame:
        return self._features.read().drop("day")


def find_days_to_recompute(
    stored_counts_df: DataFrame, incoming_counts_df: DataFrame
) -> DataFrame:
    """Return the days per ticker that incoming bars either affect or need as lookback."""
    matched_counts_df = stored_counts_df.join(
        incoming_counts_df.select("ticker").distinct(), "ticker"
    )
    combined_df = matched_counts_df.unionByName(
        incoming_counts_df, allowMissingColumns=True
    ).fillna(0)
    sum_aggs = [F.sum(name).alias(name) for name in ("bars", "arrived")]
    return find_affected_days(combined_df.groupBy(*TICKER_DAY_KEY).agg(*sum_aggs))


def _merge_bars(stored_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Union and deduplicate the bars, setting ``is_new`` only for those not already stored."""
    combined_df = stored_df.withColumn("is_new", F.lit(False)).unionByName(
        incoming_df.withColumn("is_new", F.lit(True))
    )
    return combined_df.groupBy(*INTRADAY_KEY, "day").agg(
        F.first("close_price").alias("close_price"),
        F.bool_and("is_new").alias("is_new"),
    )


def _add_features_and_stale_flag(bars: DataFrame, series: WindowSpec) -> DataFrame:
    is_stale = F.bool_or("is_new").over(
        series.rowsBetween(-LOOKBACK_ROWS, Window.currentRow)
    )
    return add_return_features(bars.withColumn("is_stale", is_stale), series)
