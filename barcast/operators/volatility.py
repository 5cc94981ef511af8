"""Fit the high-volatility threshold, label rows with it, and find high-volatility streaks."""

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barcast.columns import LABEL, VOLATILITY
from barcast.functions.numbers import above
from barcast.operators.datasets import with_split
from barcast.operators.features import is_complete
from barcast.operators.quantiles import exact_quantiles
from barcast.sources.scratch import create_local_df, materialize, staged

# Rolling standard deviations above this quantile count as high volatility.
VOLATILITY_QUANTILE = 0.75

# Accuracy for percentile_approx; the relative rank error is 1 / accuracy.
ESTIMATE_ACCURACY = 5_000

# Size of each mergeable monthly KLL sketch; the rank error is about 0.15 percent.
SKETCH_SIZE = 2_000


class Threshold(NamedTuple):
    """A fitted threshold (``None`` if there were no values) and its sample size."""

    value: float | None
    value_count: int


class LabelledDataset(NamedTuple):
    """Complete, labelled feature rows and the threshold used to label them."""

    rows: DataFrame
    threshold: float | None


def select_volatility_before(features_df: DataFrame, end: date) -> DataFrame:
    """Select the volatility column for rows dated before ``end``, including incomplete rows."""
    return features_df.filter(f"bar_date < DATE '{end}'").select(VOLATILITY)


def fit_threshold(features_df: DataFrame) -> Threshold:
    """Compute the exact volatility quantile of an already materialized DataFrame."""
    quantiles = exact_quantiles(features_df.select(VOLATILITY), [VOLATILITY_QUANTILE])[
        VOLATILITY
    ]
    return Threshold(quantiles.values[0], quantiles.count)


def derive_threshold(features_df: DataFrame, end: date) -> Threshold:
    """Fit the threshold on unmaterialized feature rows dated before ``end``.

    Only close prices are shuffled, and only the volatility column is staged between passes.
    """
    with staged(select_volatility_before(features_df, end)) as volatility_df:
        return fit_threshold(volatility_df)


def with_label(features_df: DataFrame, threshold: float | None) -> DataFrame:
    """Label rows 1 when their volatility is strictly above the threshold, else 0."""
    return features_df.withColumn(LABEL, above(VOLATILITY, threshold))


def fit_and_label(
    features_df: DataFrame, columns: Sequence[str], end: date = date.max
) -> LabelledDataset:
    """Stage ``columns``, fit the threshold on all rows before ``end``, and label complete rows."""
    staged_df = _stage_for_fitting(features_df, columns)
    threshold = fit_threshold(select_volatility_before(staged_df, end)).value
    labelled_df = with_label(staged_df.filter("_complete"), threshold).select(
        *columns, LABEL
    )
    return LabelledDataset(labelled_df, threshold)


def compare_thresholds(features_df: DataFrame, cutoff: date) -> DataFrame:
    """Compare labels per split under thresholds fitted on all dates and on training dates only."""
    staged_df = _stage_for_fitting(features_df, [])
    samples_df = staged_df.select(
        F.col(VOLATILITY).alias("all"),
        F.when(F.col("bar_date") < cutoff, F.col(VOLATILITY)).alias("train"),
    )
    quantiles = exact_quantiles(samples_df, [VOLATILITY_QUANTILE])
    threshold_all = quantiles["all"].values[0]
    threshold_train = quantiles["train"].values[0]
    high_all = above(VOLATILITY, threshold_all)
    high_train = above(VOLATILITY, threshold_train)
    by_split = with_split(staged_df.filter("_complete"), cutoff).groupBy("split")
    return by_split.agg(
        F.lit(threshold_all).cast("double").alias("threshold_all"),
        F.lit(threshold_train).cast("double").alias("threshold_train"),
        F.count("*").alias("row_count"),
        F.sum(high_all).alias("high_all"),
        F.sum(high_train).alias("high_train"),
        F.count_if(high_all != high_train).alias("flipped"),
    )


def estimate_threshold(features_df: DataFrame, end: date) -> DataFrame:
    """Return the approximate threshold, with exact counts of all values and of those above it."""
    with staged(select_volatility_before(features_df, end).dropna()) as volatility_df:
        approx_quantile = F.percentile_approx(
            VOLATILITY, VOLATILITY_QUANTILE, ESTIMATE_ACCURACY
        )
        [(estimate, value_count)] = volatility_df.agg(
            approx_quantile, F.count("*")
        ).collect()
        above_count = volatility_df.filter(above(VOLATILITY, estimate) == 1).count()
    schema = "volatility_threshold double, value_count bigint, above_count bigint"
    return create_local_df(
        features_df.sparkSession, [(estimate, value_count, above_count)], schema
    )


def threshold_history(features_df: DataFrame) -> DataFrame:
    """Estimate the threshold at each month end over an expanding window.

    The input is scanned once to build monthly sketches; only the sketches are then merged.
    """
    monthly_sketches_df = (
        features_df.dropna(subset=[VOLATILITY])
        .groupBy(F.trunc("bar_date", "month").alias("month_start"))
        .agg(F.kll_sketch_agg_double(VOLATILITY, SKETCH_SIZE).alias("sketch"))
    )
    merged = F.kll_merge_agg_double("sketch", SKETCH_SIZE).over(
        Window.orderBy("month_start")
    )
    estimate = F.kll_sketch_get_quantile_double("sketch", F.lit(VOLATILITY_QUANTILE))
    return monthly_sketches_df.withColumn("sketch", merged).select(
        "month_start",
        F.kll_sketch_get_n_double("sketch").alias("value_count"),
        estimate.alias("volatility_threshold"),
    )


def find_high_volatility_streaks(labelled_df: DataFrame) -> DataFrame:
    """Find each ticker's streaks of consecutive rows labelled 1.

    Uses gaps and islands: rows in a streak share the same running count of rows labelled 0.
    """
    ticker_window = Window.partitionBy("ticker").orderBy("bar_date")
    running_window = ticker_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    annotated_df = labelled_df.withColumns(
        {
            "_calm_rows": F.sum(1 - F.col(LABEL)).over(running_window),
            "_is_last": F.lead("bar_date").over(ticker_window).isNull(),
        }
    )
    by_streak = annotated_df.filter(f"{LABEL} = 1").groupBy("ticker", "_calm_rows")
    return by_streak.agg(
        F.min("bar_date").alias("start_date"),
        F.max("bar_date").alias("end_date"),
        F.count("*").alias("row_count"),
        F.max(VOLATILITY).alias("peak_std"),
        F.sum("log_return").alias("total_log_return"),
        F.bool_or("_is_last").alias("is_open"),
    ).drop("_calm_rows")


def _stage_for_fitting(features_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Materialize features so the window functions run once for both fitting and labelling."""
    required_cols = dict.fromkeys([*columns, "bar_date", VOLATILITY])
    return materialize(
        features_df.select(*required_cols, is_complete().alias("_complete"))
    )
