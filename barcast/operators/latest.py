"""Operators for selecting the latest rows in each group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def get_latest_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], limit: int = 1
) -> DataFrame:
    """Return the last ``limit`` rows of each group according to the ``order_by`` columns.

    Spark applies the limit in every task before the shuffle, so each task shuffles at most
    ``limit`` rows per group, regardless of group size.
    """
    window = Window.partitionBy(*keys).orderBy(*map(F.desc, order_by))
    ranked = df.withColumn("_recency", F.row_number().over(window))
    return ranked.filter(f"_recency <= {limit}").drop("_recency")


def get_latest_by_date(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each series' row with the latest ``bar_date``; dates must be unique within a series.

    The aggregation avoids a sort as long as the other columns are numeric.
    """
    value_cols = [name for name in df.columns if name not in keys]
    return df.groupBy(*keys).agg(
        *(F.max_by(name, "bar_date").alias(name) for name in value_cols)
    )


def deduplicate_consecutive(
    df: DataFrame, window: WindowSpec, column: str
) -> DataFrame:
    """Keep the last row of each run of consecutive rows with the same ``column`` value.

    This adds no shuffle or sort when other window functions use the same window.
    """
    with_next = df.withColumn("_next", F.lead(column).over(window))
    return with_next.filter(f"_next IS DISTINCT FROM {column}").drop("_next")
