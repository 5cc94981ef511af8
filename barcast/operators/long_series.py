"""Lookback windows over intraday series that may be too long for a single task."""

import math
from collections.abc import Callable
from typing import NamedTuple

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from barcast.columns import INTRADAY_KEY
from barcast.operators.latest import deduplicate_consecutive
from barcast.operators.ordered import SLICE_COLUMN, SLICES_PER_TASK
from barcast.session import estimate_num_partitions
from barcast.sources.scratch import cached

# The difference between two TIMESTAMP_NTZ values is independent of the session time zone.
EPOCH_SECONDS_EXPR = (
    "double(CAST(bar_time - TIMESTAMP_NTZ '1970-01-01 00:00:00' AS decimal(18, 6)))"
)

SAMPLES_PER_PERIOD = 30


class PartitionPlan(NamedTuple):
    """Plan for partitioning intraday bars across tasks.

    Attributes:
        long_tickers: Tickers whose series are split into periods.
        cuts: Period boundaries, in epoch seconds.
        tasks: Number of tasks to use.
        has_hot_bar: Whether the duplicates of a single bar would fill a period. No boundary can
            separate them, so they must be deduplicated before the shuffle.
    """

    long_tickers: list[str]
    cuts: list[float]
    tasks: int
    has_hot_bar: bool


def plan_partitions(bars: DataFrame) -> PartitionPlan:
    """Identify long series and choose period boundaries that split their bars roughly evenly.

    As in range partitioning, both are estimated from a sample that scales with the number of
    tasks, and only a few values per task are collected. The plan affects how work is distributed,
    never the result.
    """
    row_count = bars.count()
    num_partitions = estimate_num_partitions(bars.sparkSession, row_count)
    sample_size = SAMPLES_PER_PERIOD * SLICES_PER_TASK * num_partitions
    sample = bars.select(*INTRADAY_KEY).sample(
        sample_size / max(row_count, sample_size), seed=0
    )
    with cached(
        sample.selectExpr("ticker", f"{EPOCH_SECONDS_EXPR} AS second")
    ) as sampled_keys:
        key_counts = sampled_keys.groupBy("ticker", "second").count()
        ticker_counts = key_counts.groupBy("ticker").agg(
            F.sum("count").alias("hits"), F.max("count")
        )
        long_counts = ticker_counts.filter(F.col("hits") > SAMPLES_PER_PERIOD).collect()
        long_tickers = sorted(row.ticker for row in long_counts)
        num_periods = math.ceil(
            sum(row.hits for row in long_counts) / SAMPLES_PER_PERIOD
        )
        probabilities = [i / num_periods for i in range(1, num_periods)]
        long_sample = sampled_keys.filter(F.col("ticker").isin(long_tickers))
        boundaries = (
            long_sample.approxQuantile("second", probabilities, 0.1 / num_periods)
            if long_counts
            else []
        )
    has_hot_bar = any(
        max_key_count > SAMPLES_PER_PERIOD for *_, max_key_count in long_counts
    )
    return PartitionPlan(
        long_tickers, sorted(set(boundaries)), num_partitions, has_hot_bar
    )


def apply_with_lookback(
    bars: DataFrame,
    transform: Callable[[DataFrame, WindowSpec], DataFrame],
    lookback_rows: int,
    plan: PartitionPlan,
) -> DataFrame:
    """Apply ``transform``, which looks back at most ``lookback_rows``, to each deduplicated series.

    Each period of a long series is a separate window partition. This is correct for all but its
    first ``lookback_rows`` rows, which depend on earlier periods. Those rows are computed per
    ticker, along with the short series, using only the head and tail of each period.
    """
    period_window = Window.partitionBy("ticker", SLICE_COLUMN).orderBy("bar_time")
    ticker_window = Window.partitionBy("ticker").orderBy("bar_time")
    is_long = F.col("ticker").isin(plan.long_tickers)

    long_series = bars.filter(is_long)
    if plan.has_hot_bar:
        long_series = long_series.dropDuplicates(list(INTRADAY_KEY))
    repartitioned = _with_period(long_series, plan.cuts).repartition(
        plan.tasks, "ticker", SLICE_COLUMN
    )
    flagged = deduplicate_consecutive(
        repartitioned, period_window, "bar_time"
    ).withColumns(
        {
            "_pending": F.row_number().over(period_window) <= lookback_rows,
            "_is_tail": F.lead("bar_time", lookback_rows).over(period_window).isNull(),
        }
    )
    by_period = (
        transform(flagged, period_window)
        .filter("NOT _pending")
        .drop(SLICE_COLUMN, "_is_tail")
    )

    boundary_rows = flagged.filter("_pending OR _is_tail").select(
        *bars.columns, "_pending"
    )
    short_series = bars.filter(~is_long).withColumn("_pending", F.lit(True))
    combined = boundary_rows.unionByName(short_series).repartition(plan.tasks, "ticker")
    by_ticker = transform(
        deduplicate_consecutive(combined, ticker_window, "bar_time"), ticker_window
    ).filter("_pending")
    return by_period.unionByName(by_ticker).drop("_pending")


def _with_period(bars: DataFrame, boundaries: list[float]) -> DataFrame:
    splits = [float("-inf"), *(boundaries or [0.0]), float("inf")]
    bucketizer = Bucketizer(splits=splits, inputCol="_seconds", outputCol=SLICE_COLUMN)
    bucketed = bucketizer.transform(
        bars.withColumn("_seconds", F.expr(EPOCH_SECONDS_EXPR))
    )
    return bucketed.selectExpr(*bars.columns, f"int({SLICE_COLUMN}) AS {SLICE_COLUMN}")
