"""Aggregate evaluation metrics and ratios of confusion matrix counts."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def mae(actual: str, predicted: str) -> Column:
    """Return the mean absolute error."""
    return F.expr(f"avg(abs({predicted} - {actual}))")


def rmse(actual: str, predicted: str) -> Column:
    """Return the root mean squared error."""
    return F.expr(f"sqrt(avg(({predicted} - {actual}) * ({predicted} - {actual})))")


def log_loss(actual: str, probability: str) -> Column:
    """Return the mean binary cross-entropy, using the natural logarithm."""
    return F.expr(f"avg(-ln(if({actual} = 1, {probability}, 1 - {probability})))")


def accuracy(actual: str, predicted: str) -> Column:
    """Return the fraction of correctly classified rows."""
    return F.expr(f"avg(double({actual} = {predicted}))")


def f1(actual: str, predicted: str) -> Column:
    """Return the class 1 F1 score for 0/1 columns: 0 with no true positives, null with no rows."""
    return F.expr(
        f"2 * sum({actual} * {predicted}) / greatest(sum({actual} + {predicted}), 1)"
    )


def ratio_or_zero(numerator: str, denominator: str) -> Column:
    """Divide two counts, returning 0 if the denominator is zero or either count is null."""
    return F.expr(f"coalesce(try_divide({numerator}, {denominator}), 0d)")


def improvement_pct(error: str, baseline_error: str) -> Column:
    """Return the percentage error reduction over a baseline, or null if the baseline error is 0."""
    return F.expr(f"try_divide({baseline_error} - {error}, {baseline_error}) * 100")
