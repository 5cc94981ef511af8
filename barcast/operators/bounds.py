"""Min/max bounds of a batch, as literals for predicate pushdown into table scans."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def bounds(df: DataFrame, *columns: str) -> list[tuple[Column, Column]]:
    """Return each column's min and max as literals, which are null if it has no values.

    Values are collected as strings and cast back, because PySpark cannot create a literal from
    an extreme date such as the placeholder 0001-01-01.
    """
    dtypes = dict(df.dtypes)
    min_max_aggs = [
        F.array(F.min(name), F.max(name)).cast("array<string>") for name in columns
    ]
    [bounds_row] = df.agg(*min_max_aggs).collect()
    return [
        (F.lit(low).cast(dtypes[name]), F.lit(high).cast(dtypes[name]))
        for name, (low, high) in zip(columns, bounds_row)
    ]


def to_year_month(column: str) -> Column:
    """Convert a date to a YYYYMM integer, such as 202601."""
    return F.year(column) * 100 + F.month(column)


def collect_distinct_months(df: DataFrame, column: str) -> list[int]:
    """Return the sorted distinct YYYYMM values. Bounded cardinality makes them safe to collect."""
    months_df = df.select(to_year_month(column).alias("month")).dropna().distinct()
    return sorted(month for (month,) in months_df.collect())


def spans(df: DataFrame, *columns: str) -> list[Column]:
    """Build a range predicate for each column from its min and max in ``df``.

    These predicates avoid a full table scan when comparing a small batch with a table.
    """
    return [
        F.col(name).between(*min_max)
        for name, min_max in zip(columns, bounds(df, *columns))
    ]
