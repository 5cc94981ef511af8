"""Streaming sinks for the bar feed."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barcast.columns import BAR_KEY, BAR_VALUES, LABEL, VOLATILITY
from barcast.incremental import BarStore
from barcast.operators.features import ROLLING_ROWS, add_return_features
from barcast.operators.feed import DELIVERY_ORDER, filter_finalized_deliveries
from barcast.operators.latest import get_latest_rows
from barcast.operators.volatility import with_label
from barcast.sources.schemas import TableSpec
from barcast.sources.stored import StoredTable

REGIMES = TableSpec(
    "regimes",
    f"ticker string, bar_date date, close_price double, {VOLATILITY} double, {LABEL} int, "
    "recent array<struct<bar_date: date, close_price: double, "
    "fetched_at: timestamp_ntz, feed_id: bigint>>",
    ("ticker",),
)

# The latest bar plus the preceding closes needed to compute the rolling window's returns.
RECENT_BAR_COUNT = ROLLING_ROWS + 2


class BarSink:
    """Upserts the latest finalized delivery of each bar."""

    def __init__(self, spark: SparkSession, output_dir: str):
        self._store = BarStore(spark, output_dir)

    def apply(self, batch_df: DataFrame) -> None:
        self._store.merge(batch_df)

    def read(self) -> DataFrame:
        return self._store.table.read().select(*BAR_KEY, "feed_id", *BAR_VALUES)


class RegimeSink:
    """Maintains each ticker's current volatility and regime label.

    Bars can be corrected but never deleted, so a bar older than a ticker's latest nine can no
    longer affect the result. Only those nine are stored as state.
    """

    def __init__(self, spark: SparkSession, output_dir: str, threshold: float):
        self._table = StoredTable(spark, output_dir, REGIMES)
        self._threshold = threshold

    def apply(self, batch_df: DataFrame) -> None:
        bar_columns = ["bar_date", "close_price", *DELIVERY_ORDER]
        incoming_df = filter_finalized_deliveries(batch_df).select(
            "ticker", *bar_columns
        )
        state_df = self._table.read().join(
            incoming_df.select("ticker").distinct(), "ticker"
        )
        combined_df = incoming_df.unionByName(
            state_df.select("ticker", F.inline("recent"))
        )
        deduplicated_df = get_latest_rows(combined_df, BAR_KEY, DELIVERY_ORDER)
        recent_df = get_latest_rows(
            deduplicated_df, ["ticker"], ["bar_date"], RECENT_BAR_COUNT
        )
        features_df = add_return_features(
            recent_df, Window.partitionBy("ticker").orderBy("bar_date")
        )
        regimes_df = features_df.groupBy("ticker").agg(
            F.max("bar_date").alias("bar_date"),
            F.max_by("close_price", "bar_date").alias("close_price"),
            F.max_by(VOLATILITY, "bar_date").alias(VOLATILITY),
            F.collect_list(F.struct(*bar_columns)).alias("recent"),
        )
        self._table.merge(with_label(regimes_df, self._threshold))

    def read(self) -> DataFrame:
        return self._table.read().drop("recent")
