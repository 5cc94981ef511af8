"""Numeric column expressions that represent missing or invalid values as null."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def finite(value: str) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return F.expr(f"if(abs({value}) < double('infinity'), {value}, null)")


def is_valid_price(value: str) -> Column:
    """Return whether the value is finite and positive. Supports Parquet predicate pushdown."""
    return F.expr(f"{value} > 0 AND {value} < double('infinity')")


def price_or_null(value: str) -> Column:
    """Return the value if it is a valid price, otherwise null."""
    return F.when(is_valid_price(value), F.expr(value))


def relative_change(new: str, old: str) -> Column:
    """Return ``new / old - 1``, or null if the quotient is undefined or overflows."""
    return finite(f"(try_divide({new}, {old}) - 1)")


def all_not_null(columns: Iterable[str]) -> Column:
    """Return whether all the given columns are non-null."""
    return F.expr(" AND ".join(f"{column} IS NOT NULL" for column in columns))


def row_mean(columns: Sequence[str]) -> Column:
    """Return the row-wise mean of the columns, or null if any is null."""
    return F.expr(f"({' + '.join(columns)}) / {len(columns)}")


def row_std(columns: Sequence[str], mean: str) -> Column:
    """Return the row-wise sample standard deviation of the columns, given their mean."""
    sum_of_squares = " + ".join(
        f"({column} - {mean}) * ({column} - {mean})" for column in columns
    )
    return F.expr(f"sqrt(({sum_of_squares}) / {len(columns) - 1})")


def percent_change(log_return: str) -> Column:
    """Convert a log return to a percentage price change."""
    return F.expr(f"(exp({log_return}) - 1) * 100")


def logistic(log_odds: str) -> Column:
    """Convert log odds to a probability."""
    return F.expr(f"1 / (1 + exp(-{log_odds}))")


def above(value: str, threshold: float | None) -> Column:
    """Return 1 if the value exceeds the threshold, otherwise 0 (including when either is null)."""
    return F.when(F.expr(value) > F.lit(threshold), 1).otherwise(0)
