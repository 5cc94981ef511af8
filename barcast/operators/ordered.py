"""Order-dependent operations on skewed groups that may be too large for a single task.

A window function processes each group in one task. These operators measure group sizes first.
If a group exceeds the average rows per task, the data is range-partitioned into slices by its
sort order. Each slice is processed independently and combined with aggregates of earlier slices.
"""

import math
from collections.abc import Callable, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from barcast.session import get_shuffle_partitions, estimate_num_partitions
from barcast.sources.scratch import cached, materialize

SLICE_COLUMN = "_slice"

# Groups of up to this many rows are never worth splitting. The session setting overrides it.
SMALL_GROUP_SETTING = "spark.barcast.smallGroupRows"
SMALL_GROUP_ROWS = 20_000

# Slices are hash-partitioned, so several per task are needed to balance the load.
SLICES_PER_TASK = 4

# monotonically_increasing_id stores the row offset in these low bits and the partition id above.
ROW_OFFSET_BITS = 33


class RunningAggregate(NamedTuple):
    """A running aggregate's input, aggregate function and combiner for two partial results."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def running_count() -> RunningAggregate:
    """Return an aggregate that counts the preceding rows."""
    return RunningAggregate(F.lit(1), F.sum, lambda a, b: F.coalesce(a + b, a, b))


def running_min(column: str) -> RunningAggregate:
    """Return an aggregate for the minimum of ``column`` over the preceding rows."""
    return RunningAggregate(F.col(column), F.min, F.least)


class GroupSizes(NamedTuple):
    """Total row count and number of slices to use, which is 1 unless a group is too large.

    ``slices_across`` is the slice count for a regrouping that takes at most one row from each
    original group, such as regrouping per-ticker rows by day.
    """

    rows: int
    slices: int
    slices_across: int


def measure_groups(df: DataFrame, keys: Sequence[str]) -> GroupSizes:
    """Detect group skew with a single pre-aggregated count over the key columns."""
    spark = df.sparkSession
    small_group_rows = int(spark.conf.get(SMALL_GROUP_SETTING, str(SMALL_GROUP_ROWS)))
    num_partitions = get_shuffle_partitions(spark)
    group_counts = df.groupBy(*keys).count()
    [(total_rows, max_group_rows, num_groups)] = group_counts.selectExpr(
        "coalesce(sum(count), 0)", "coalesce(max(count), 0)", "count(*)"
    ).collect()

    def choose_slice_count(group_rows: int) -> int:
        if group_rows <= max(small_group_rows, total_rows / num_partitions):
            return 1
        return min(
            SLICES_PER_TASK * num_partitions, math.ceil(total_rows / small_group_rows)
        )

    return GroupSizes(
        total_rows, choose_slice_count(max_group_rows), choose_slice_count(num_groups)
    )


def compute_slice_count(df: DataFrame, keys: Sequence[str]) -> int:
    """Return the slice count for ``df``, also valid for derived data whose groups are no larger."""
    return measure_groups(df, keys).slices


def repartition_by_group(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, int]:
    """Repartition by ``keys`` unless they are skewed, and return the DataFrame and slice count.

    Later per-group steps, such as deduplication and ranking, reuse this single shuffle. Skewed
    data keeps its current partitioning so that each step can redistribute it as needed.
    """
    sizes = measure_groups(df, keys)
    if sizes.slices == 1:
        df = df.repartition(estimate_num_partitions(df.sparkSession, sizes.rows), *keys)
    return df, sizes.slices


def assign_range_slices(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    num_slices: int,
) -> DataFrame:
    """Add a slice number that is non-decreasing in each group's sort order.

    Range partitioning uses the full sort key, so ties in the leading columns are distributed too.
    The bounds are sampled, so the result is materialized to give all consumers the same slices.
    """
    if num_slices == 1:
        return df.withColumn(SLICE_COLUMN, F.lit(0))
    with cached(df):
        repartitioned = df.repartitionByRange(num_slices, *keys, *order_by)
        return materialize(
            repartitioned.withColumn(SLICE_COLUMN, F.spark_partition_id())
        )


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    aggs: dict[str, RunningAggregate],
    num_slices: int,
) -> DataFrame:
    """Add aggregates over all preceding rows in each group; they are null on the first row."""
    if num_slices == 1:
        window = _preceding_rows_window(keys, order_by)
        return df.withColumns(
            {name: agg.aggregate(agg.value).over(window) for name, agg in aggs.items()}
        )

    sliced = assign_range_slices(df, keys, order_by, num_slices)
    join_key = F.struct(*keys, SLICE_COLUMN)
    slice_totals = sliced.groupBy(*keys, SLICE_COLUMN).agg(
        *(agg.aggregate(agg.value).alias(name) for name, agg in aggs.items())
    )
    cross_slice_window = _preceding_rows_window(keys, [SLICE_COLUMN])
    prefix_exprs = [
        agg.aggregate(F.col(name)).over(cross_slice_window).alias(name)
        for name, agg in aggs.items()
    ]
    # Only a slice's first group can start in an earlier slice, so there is at most one row per slice.
    prefix_totals = (
        slice_totals.withColumns(
            {
                "_carry": F.struct(*prefix_exprs),
                "_continues": F.count(SLICE_COLUMN).over(cross_slice_window) > 0,
            }
        )
        .filter("_continues")
        .select(join_key.alias("_piece"), "_carry")
    )
    window = _preceding_rows_window([*keys, SLICE_COLUMN], order_by)
    result_exprs = {
        name: agg.combine(agg.aggregate(agg.value).over(window), F.col("_carry")[name])
        for name, agg in aggs.items()
    }
    joined = sliced.join(
        F.broadcast(prefix_totals), join_key == F.col("_piece"), "left"
    )
    return joined.drop("_piece").withColumns(result_exprs).drop(SLICE_COLUMN, "_carry")


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
    num_slices: int = 1,
) -> DataFrame:
    """Add a 1-based row number within each group; ``order_by`` must have no ties.

    Get ``num_slices`` from :func:`compute_slice_count` unless groups are known to be small. With
    no keys, the whole table is one group and is always distributed across the cluster.
    """
    if not keys:
        return _with_global_row_number(df, order_by, output_col)
    counted = with_running_aggregates(
        df, keys, order_by, {output_col: running_count()}, num_slices
    )
    return counted.withColumn(output_col, F.expr(f"int(coalesce({output_col}, 0) + 1)"))


def get_top_rows(df: DataFrame, order_by: Sequence[str], limit: int) -> DataFrame:
    """Return the first ``limit`` rows with their ``position``; each task applies a local limit."""
    top_rows = df.orderBy(*order_by).limit(limit)
    return top_rows.select(
        F.row_number().over(Window.orderBy(*order_by)).alias("position"), "*"
    )


def _with_global_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Sort globally, then number rows by in-partition offset plus the preceding partition sizes."""
    with cached(df):
        ordered = materialize(
            df.orderBy(*order_by).withColumn("_id", F.monotonically_increasing_id())
        )
    partition_id = f"int(shiftright(_id, {ROW_OFFSET_BITS}))"
    row_offset = f"_id % {2**ROW_OFFSET_BITS}"
    partition_sizes = dict(ordered.groupBy(F.expr(partition_id)).count().collect())
    partition_starts = accumulate(
        (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
        initial=1,
    )
    partition_start = f"array({', '.join(map(str, partition_starts))})[{partition_id}]"
    return ordered.withColumn(
        output_col, F.expr(f"int({partition_start} + {row_offset})")
    ).drop("_id")


def _preceding_rows_window(
    keys: Sequence[str], order_by: Sequence[Column | str]
) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
