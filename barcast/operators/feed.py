"""Deduplication, validation and revision history for bar deliveries in the raw download feed."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barcast.columns import BAR_KEY, BAR_VALUES
from barcast.functions.numbers import finite, is_valid_price, price_or_null
from barcast.operators.bars import (
    deduplicate_bars,
    nullify_non_finite,
    prepare_series_bars,
)
from barcast.operators.latest import get_latest_rows
from barcast.operators.ordered import (
    SLICE_COLUMN,
    GroupSizes,
    assign_range_slices,
    compute_slice_count,
)

# Orders a bar's deliveries chronologically. Downloads can arrive late, so the id only breaks ties.
DELIVERY_ORDER = ("fetched_at", "feed_id")

HAS_KEY = "ticker IS NOT NULL AND bar_date IS NOT NULL"
ACCEPTED = "ok"


def filter_finalized_deliveries(feed: DataFrame) -> DataFrame:
    """Return cleaned deliveries that have a valid close and were fetched after the bar date."""
    finalized = feed.filter(f"{HAS_KEY} AND bar_date < date(fetched_at)")
    valid = finalized.filter(is_valid_price("close_price"))
    return nullify_non_finite(valid).select(*BAR_KEY, *BAR_VALUES, *DELIVERY_ORDER)


def get_latest_bars(feed: DataFrame) -> DataFrame:
    """Return the latest finalized delivery of each bar."""
    return get_latest_rows(filter_finalized_deliveries(feed), BAR_KEY, DELIVERY_ORDER)


def get_bars_by_request(feed: DataFrame, sizes: GroupSizes | None = None) -> DataFrame:
    """Return one bar per request, ticker and date, including empty and unfinished bars."""
    return prepare_series_bars(
        feed.filter(HAS_KEY), ["request_id", "ticker"], DELIVERY_ORDER, sizes=sizes
    )


def validate_deliveries(feed: DataFrame, count_copies: bool = True) -> DataFrame:
    """Return each distinct row unchanged, with its ``copies`` count and first failed check.

    If ``count_copies`` is false, there is no shuffle and deduplication is left to the caller.
    """
    finite_count = F.array_size(F.array_compact(F.array(*map(finite, BAR_VALUES))))
    verdict = (
        F.when(F.expr(f"NOT ({HAS_KEY})"), "no_key")
        .when(F.expr("bar_date > date(fetched_at)"), "future")
        .when(finite_count == 0, "empty")
        .when(price_or_null("close_price").isNull(), "bad_close")
        .when(F.expr("bar_date = date(fetched_at)"), "unfinished")
        .when(finite_count < len(BAR_VALUES), "incomplete")
        .when(F.expr("high_price < low_price OR volume < 0"), "bad_range")
        .otherwise(ACCEPTED)
    )
    if count_copies:
        feed = feed.groupBy(*feed.columns).agg(F.count("*").alias("copies"))
    return feed.withColumn("verdict", verdict)


def summarize_close_revisions(feed: DataFrame) -> DataFrame:
    """Summarize the delivery count and close price revisions of each bar."""
    valid = feed.filter(HAS_KEY).filter(is_valid_price("close_price"))
    closes = valid.select(*BAR_KEY, *DELIVERY_ORDER, "close_price")
    num_slices = compute_slice_count(closes, BAR_KEY)
    summary = (
        _aggregate_close_changes(closes, BAR_KEY)
        if num_slices == 1
        else _aggregate_close_changes_in_slices(closes, num_slices)
    )
    return summary.selectExpr(
        *BAR_KEY,
        "deliveries",
        "distinct_closes",
        "changes",
        "first_close",
        "last_close",
        "last_close / first_close - 1 AS revision",
    )


def _aggregate_close_changes(closes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate each group's closes in delivery order; duplicates are adjacent and count once."""
    window = Window.partitionBy(*keys).orderBy(*DELIVERY_ORDER)
    lagged = closes.withColumns(
        {
            "step": F.row_number().over(window),
            "id_before": F.lag("feed_id").over(window),
            "close_before": F.lag("close_price").over(window),
        }
    )
    return lagged.groupBy(*keys).agg(
        F.expr("count_if(feed_id IS DISTINCT FROM id_before) AS deliveries"),
        F.expr("count(DISTINCT close_price) AS distinct_closes"),
        F.expr("count_if(close_price <> close_before) AS changes"),
        F.expr("min_by(close_price, step) AS first_close"),
        F.expr("max_by(close_price, step) AS last_close"),
    )


def _aggregate_close_changes_in_slices(closes: DataFrame, num_slices: int) -> DataFrame:
    """Aggregate close changes per bar when a bar has too many deliveries for a single task.

    Changes at slice boundaries are detected by comparing each slice's first close with the previous
    slice's last. Distinct counts are not additive across slices, so they are computed separately.
    """
    sliced = assign_range_slices(closes.distinct(), BAR_KEY, DELIVERY_ORDER, num_slices)
    slice_summaries = _aggregate_close_changes(sliced, [*BAR_KEY, SLICE_COLUMN])
    cross_slice_window = Window.partitionBy(*BAR_KEY).orderBy(SLICE_COLUMN)
    lagged = slice_summaries.withColumn(
        "close_before", F.lag("last_close").over(cross_slice_window)
    )
    summary = lagged.groupBy(*BAR_KEY).agg(
        F.expr("sum(deliveries) AS deliveries"),
        F.expr("sum(changes) + count_if(first_close <> close_before) AS changes"),
        F.expr(f"min_by(first_close, {SLICE_COLUMN}) AS first_close"),
        F.expr(f"max_by(last_close, {SLICE_COLUMN}) AS last_close"),
    )
    distinct_counts = closes.groupBy(*BAR_KEY).agg(
        F.countDistinct("close_price").alias("distinct_closes")
    )
    return summary.join(distinct_counts, list(BAR_KEY))


def get_point_in_time_bars(
    run_dates: Sequence[date], bars: DataFrame, versions: DataFrame, lookback_days: int
) -> DataFrame:
    """Return the trailing ``lookback_days`` of bars as known on each ``run_date``.

    A raw stored bar is valid from the day after its date. ``versions`` holds accepted deliveries,
    each of which supersedes the stored bar and all older deliveries from its fetch date onward.
    """
    date_filter = f"bar_date > DATE '{min(run_dates)}' - {lookback_days} AND bar_date < DATE '{max(run_dates)}'"
    stored = deduplicate_bars(bars.filter(date_filter))
    all_versions = stored.unionByName(
        versions.filter(date_filter), allowMissingColumns=True
    )
    valid_from = F.expr("coalesce(date(fetched_at), bar_date + 1)")
    superseded_on = F.lead(valid_from).over(
        Window.partitionBy(*BAR_KEY).orderBy(*DELIVERY_ORDER)
    )
    valid_to = F.least(superseded_on, F.date_add("bar_date", lookback_days))
    intervals = all_versions.select(
        *BAR_KEY, *BAR_VALUES, valid_from.alias("since"), valid_to.alias("until")
    )
    run_date = F.explode(F.sequence("since", F.date_sub("until", 1))).alias("run_date")
    snapshots = intervals.filter("since < until").select(
        run_date, *BAR_KEY, *BAR_VALUES
    )
    return snapshots.filter(
        f"run_date IN ({', '.join(f"DATE '{day}'" for day in run_dates)})"
    )
