"""Exact quantiles for columns of any size.

Spark's ``percentile`` collects every distinct value in one task. This module instead locates the
histogram cell (bin) containing each target position, then refines only those cells until the value
is known. Each pass is a pre-aggregated scan that returns only the target cells. Two passes suffice
for about ten million values and three for a trillion.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from barcast.sources.scratch import create_local_df

CELLS_PER_DOUBLING = 64
CELLS_PER_SPLIT = 100_000

# A cell covers values in [low, high], at sorted positions [first, last] of its column's n values.
CELL_DDL = "column int, n bigint, first bigint, last bigint, low double, high double"


class Quantiles(NamedTuple):
    """A column's value count and its quantiles in the requested order."""

    count: int
    values: list[float | None]


def exact_quantiles(
    df: DataFrame,
    probabilities: Sequence[float],
    cells_per_split: int = CELLS_PER_SPLIT,
) -> dict[str, Quantiles]:
    """Compute linearly interpolated quantiles of the finite values in each column of ``df``.

    The input is scanned several times, so it should be materialized or cached.
    """
    unpivoted = df.select(F.posexplode(F.array(*df.columns)).alias("column", "value"))
    values = unpivoted.filter("abs(value) < double('infinity')")
    cells = _collect_quantile_cells(_histogram_by_magnitude(values), probabilities)
    counts = {cell.column: cell.n for cell in cells}

    resolved: dict[tuple[int, int], float] = {}
    while cells:
        cells_to_refine = set()
        for cell in cells:
            for position in _get_quantile_positions(cell, probabilities):
                if cell.low < cell.high and cell.first < position < cell.last:
                    cells_to_refine.add(cell)
                else:
                    resolved[cell.column, position] = (
                        cell.low if position == cell.first else cell.high
                    )
        if not cells_to_refine:
            break
        cells = _collect_quantile_cells(
            _histogram_within(values, cells_to_refine, cells_per_split), probabilities
        )

    def interpolate_quantile(col_index: int, prob: float) -> float | None:
        if col_index not in counts:
            return None
        position = prob * (counts[col_index] - 1)
        low = resolved[col_index, math.floor(position)]
        high = resolved[col_index, math.ceil(position)]
        return low + (high - low) * (position % 1)

    return {
        name: Quantiles(
            counts.get(col_index, 0),
            [interpolate_quantile(col_index, prob) for prob in probabilities],
        )
        for col_index, name in enumerate(df.columns)
    }


def _histogram_by_magnitude(values: DataFrame) -> DataFrame:
    """Build a logarithmic histogram, which avoids an initial scan for the value range."""
    magnitude = f"floor(log2(abs(value)) * {CELLS_PER_DOUBLING})"
    histogram = _histogram(values, ["column", "signum(value)", magnitude])
    return histogram.selectExpr(
        "*", "sum(size) OVER (PARTITION BY column) AS n", "0L AS first"
    )


def _histogram_within(
    values: DataFrame, cells: set[Row], cells_per_split: int
) -> DataFrame:
    """Split each cell into equal-width subcells, or one per distinct value if it is small enough."""
    bounds = F.broadcast(create_local_df(values.sparkSession, cells, CELL_DDL))
    in_bounds = values.join(bounds, "column").filter("value BETWEEN low AND high")
    subcell_key = f"if(last - first < {cells_per_split}, value, floor((value - low) / (high - low) * {cells_per_split}))"
    return _histogram(in_bounds, ["column", "n", "first", subcell_key])


def _histogram(values: DataFrame, keys: list[str]) -> DataFrame:
    agg_exprs = ["min(value) AS low", "max(value) AS high", "count(*) AS size"]
    return values.groupBy(*map(F.expr, keys)).agg(*map(F.expr, agg_exprs))


def _collect_quantile_cells(
    histogram: DataFrame, probabilities: Sequence[float]
) -> list[Row]:
    """Collect the cells bracketing each quantile; positions start at the parent cell's ``first``."""
    end_expr = "first + sum(size) OVER (PARTITION BY column, first ORDER BY low)"
    cells = histogram.withColumn("end", F.expr(end_expr)).selectExpr(
        "column", "n", "end - size AS first", "end - 1 AS last", "low", "high"
    )
    positions = [f"{prob}d * (n - 1)" for prob in probabilities]
    quantile_filter = " OR ".join(
        f"({p} > first - 1 AND {p} < last + 1)" for p in positions
    )
    return cells.filter(quantile_filter).collect()


def _get_quantile_positions(cell: Row, probabilities: Sequence[float]) -> set[int]:
    fractional_positions = [prob * (cell.n - 1) for prob in probabilities]
    candidates = {
        *map(math.floor, fractional_positions),
        *map(math.ceil, fractional_positions),
    }
    return {position for position in candidates if cell.first <= position <= cell.last}
