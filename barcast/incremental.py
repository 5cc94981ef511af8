"""Incremental upserts for the bar history and feature tables."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barcast.columns import BAR_KEY, BAR_VALUES
from barcast.models.store import load_threshold, save_threshold
from barcast.operators.bars import deduplicate_bars, drop_empty, flag_complete_bars
from barcast.operators.bounds import collect_distinct_months
from barcast.operators.features import (
    LOOKBACK_ROWS,
    compute_daily_features,
    find_affected_days,
    is_complete,
)
from barcast.operators.feed import DELIVERY_ORDER, get_latest_bars
from barcast.operators.volatility import with_label
from barcast.sources.schemas import DAILY_BARS, FEATURE_TABLE, TableSpec
from barcast.sources.scratch import staged
from barcast.sources.stored import StoredTable

STORED_BARS = TableSpec(
    DAILY_BARS.name,
    f"{DAILY_BARS.ddl}, fetched_at timestamp_ntz, feed_id bigint, action string, changed_in bigint",
    BAR_KEY,
    dated_by="bar_date",
)

CURRENT_FEATURES = TableSpec(
    "current_features",
    f"{FEATURE_TABLE.ddl}, is_new boolean",
    BAR_KEY,
    dated_by="bar_date",
)


class BarStore:
    """Daily bar table that keeps the latest finalised record for each bar.

    Each row stores its delivery metadata, so a late-arriving older download cannot overwrite it.
    ``action`` records the last change to the row's values, and ``changed_in`` is the table
    version of that change.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self.table = StoredTable(spark, base_dir, STORED_BARS, sort_by=["bar_date"])

    def seed(self, bars_df: DataFrame) -> None:
        """Load raw bars as version 0, unless the store is already initialised."""
        seed_df = deduplicate_bars(bars_df).selectExpr(
            "*",
            "CAST(null AS timestamp_ntz) AS fetched_at",
            "bigint(null) AS feed_id",
            "'kept' AS action",
            "0L AS changed_in",
        )
        self.table.merge(seed_df, version=0)

    def merge(self, feed_df: DataFrame) -> None:
        """Upsert raw feed records. This operation is idempotent."""
        with staged(get_latest_bars(feed_df)) as latest_df:
            self._merge_newest(latest_df)

    def _merge_newest(self, latest_df: DataFrame) -> None:
        """Upsert deduplicated bars, reading and joining only the months they cover."""
        version = max(self.table.version(), 0) + 1
        months = collect_distinct_months(latest_df, "bar_date")
        values = F.struct(*BAR_VALUES)
        delivery = F.struct(*DELIVERY_ORDER)
        existing_df = self.table.read(months).select(
            *BAR_KEY,
            values.alias("old_values"),
            delivery.alias("old_delivery"),
            "action",
            "changed_in",
        )
        # Struct comparison is null-safe, and a seeded bar's null delivery fields sort first.
        is_insert = F.col("action").isNull()
        is_unchanged = values == F.col("old_values")
        joined_df = latest_df.join(existing_df, list(BAR_KEY), "left")
        upserts_df = joined_df.filter(is_insert | (delivery > F.col("old_delivery")))
        action = (
            F.when(is_insert, "inserted")
            .when(is_unchanged, F.col("action"))
            .otherwise("updated")
        )
        changed_in = F.when(is_unchanged, F.col("changed_in")).otherwise(version)
        self.table.merge(
            upserts_df.withColumns({"action": action, "changed_in": changed_in}),
            version,
        )


class FeatureStore:
    """Complete feature rows derived from a bar store and labelled with a fixed threshold.

    Each version corresponds to the same version of the bar store. ``is_new`` flags rows added
    after the initial load. The threshold is persisted with the table and a different one is
    rejected, since recomputed rows would be labelled inconsistently with existing rows.
    """

    def __init__(
        self, spark: SparkSession, base_dir: str, bar_store: BarStore, threshold: float
    ):
        self.table = StoredTable(spark, base_dir, CURRENT_FEATURES)
        self._bars = bar_store.table
        self._threshold = threshold
        table_dir = f"{base_dir}/{CURRENT_FEATURES.name}"
        if not self.table.exists():
            save_threshold(spark, table_dir, threshold)
        elif load_threshold(spark, table_dir) != threshold:
            raise ValueError(
                f"{table_dir} was labelled with another threshold; use a new folder"
            )

    def refresh(self) -> None:
        """Sync with the bar store, writing only changed rows and the rows that depend on them."""
        current_version = self.table.version()
        target_version = self._bars.version()
        if current_version >= target_version:
            return
        if current_version < 0:
            bars_df = drop_empty(self._bars.read())
            features_df = self._features(bars_df).withColumn("is_new", F.lit(False))
            self.table.merge(features_df, target_version, delete_where=~is_complete())
            return
        is_changed = F.col("changed_in") > current_version
        # Use monthly rather than daily granularity to shuffle only counts per ticker and month.
        # A merge never empties a bar, so counting distinct days across all row versions gives
        # the current bar count.
        bar_versions_df = drop_empty(self._bars.read_with_superseded())
        distinct_days = F.expr("bit_count(bit_or(shiftleft(1L, day(bar_date))))")
        counts_df = bar_versions_df.groupBy("ticker", _month_start()).agg(
            distinct_days.alias("bars"), F.count_if(is_changed).alias("arrived")
        )
        with staged(find_affected_days(counts_df)) as affected_df:
            self.table.merge(
                self._redo(affected_df, is_changed),
                target_version,
                delete_where=~is_complete(),
            )

    def _redo(self, affected_df: DataFrame, is_changed: Column) -> DataFrame:
        """Recompute stale features, reading and joining only months within a window of a change."""
        months = collect_distinct_months(affected_df, "day")
        bars_df = drop_empty(self._bars.read(months)).select("*", _month_start())
        features_df = self._features(
            bars_df.join(affected_df, ["ticker", "day"], "left_semi")
        )
        lookback = (
            Window.partitionBy("ticker")
            .orderBy("bar_date")
            .rowsBetween(-LOOKBACK_ROWS, 0)
        )
        stale_df = features_df.withColumn(
            "stale", F.bool_or(is_changed).over(lookback)
        ).filter("stale")
        existing_df = self.table.read(months).select(*BAR_KEY, "is_new")
        return stale_df.join(existing_df, list(BAR_KEY), "left").fillna(
            {"is_new": True}
        )

    def _features(self, bars_df: DataFrame) -> DataFrame:
        return with_label(
            compute_daily_features(flag_complete_bars(bars_df)), self._threshold
        )


def _month_start() -> Column:
    return F.trunc("bar_date", "month").alias("day")
