"""Monitoring jobs that evaluate each model release's served predictions against actuals.

A served score is joined to its feature row on ticker and date, once for each batch that served
it; ``pairs`` counts the joined rows. Null and unmatched scores are excluded. The predicted class
is 1 when its probability is above 0.5.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.columns import BAR_KEY
from barcast.functions.numbers import above
from barcast.operators import evaluation
from barcast.operators.report import to_forecasts, deduplicate_scores
from barcast.plans.inputs import load_complete_rows, staged_rows
from barcast.plans.serving import rank_forecasts
from barcast.scope import Scope
from barcast.sources.schemas import SERVED_SCORES
from barcast.sources.tables import read_table

RELEASE_KEY = ["model_version"]


def regression_metrics(
    spark: SparkSession, data_dir: str, scope: Scope = Scope()
) -> DataFrame:
    """Compute the MAE and RMSE of each release's return predictions."""
    by_release = _load_return_scores_with_actuals(spark, data_dir, scope).groupBy(
        *RELEASE_KEY
    )
    return by_release.agg(F.count("*").alias("pairs"), *evaluation.return_error_aggs())


def baseline_improvement(
    spark: SparkSession, data_dir: str, scope: Scope = Scope()
) -> DataFrame:
    """Compare model MAE with the naive previous-return baseline, per release and ticker.

    Both errors cover the same rows. ``improvement_pct`` is negative where the model did worse.
    """
    scores_with_actuals = _load_return_scores_with_actuals(spark, data_dir, scope)
    return evaluation.compare_to_naive_baseline(
        scores_with_actuals, [*RELEASE_KEY, "ticker"], "pairs"
    ).drop("rmse")


def signal_hit_rate(
    spark: SparkSession, data_dir: str, scope: Scope = Scope()
) -> DataFrame:
    """Compute how often each release's up, flat and down signals matched the actual direction.

    Returns one row per release and signal. Actual returns are bucketed with the same thresholds.
    """
    forecasts = to_forecasts(
        _load_return_scores_with_actuals(spark, data_dir, scope),
        [*RELEASE_KEY, "simple_return"],
    )
    return evaluation.compute_signal_hit_rates(forecasts, RELEASE_KEY)


def rank_outcomes(
    spark: SparkSession, data_dir: str, scope: Scope = Scope()
) -> DataFrame:
    """Aggregate actual returns by forecast rank to check whether higher-ranked tickers outperform.

    Returns one row per rank, across all batches. Ranks are assigned before scores without actuals
    are dropped, so they match the ranks that users saw.
    """
    ranked = rank_forecasts(spark, data_dir).dropna(subset=["predicted_change_pct"])
    actuals = load_complete_rows(spark, data_dir, scope)
    return evaluation.aggregate_outcomes_by_rank(ranked.join(actuals, list(BAR_KEY)))


def classification_metrics(
    spark: SparkSession, data_dir: str, scope: Scope = Scope()
) -> DataFrame:
    """Compute the accuracy and F1 of each release's volatility predictions.

    F1 treats high volatility as the positive class, and is 0 if there are no true positives.
    """
    by_release = _load_class_scores_with_labels(spark, data_dir, scope).groupBy(
        *RELEASE_KEY
    )
    return by_release.agg(
        F.count("*").alias("pairs"), *evaluation.classification_metric_aggs()
    )


def classification_report(
    spark: SparkSession, data_dir: str, scope: Scope = Scope()
) -> DataFrame:
    """Compute per-class precision, recall, F1 and support, with averages, for each release.

    Returns four rows per release, even if a class never occurs: ``0``, ``1``, ``macro avg`` and
    ``weighted avg``.
    """
    return evaluation.build_classification_report(
        _load_class_scores_with_labels(spark, data_dir, scope), RELEASE_KEY
    )


def confusion_matrix(
    spark: SparkSession, data_dir: str, scope: Scope = Scope()
) -> DataFrame:
    """Count predictions by true and predicted volatility class for each release.

    Always returns four rows per release, with 0 for combinations that never occur.
    """
    return evaluation.build_confusion_matrix(
        _load_class_scores_with_labels(spark, data_dir, scope), RELEASE_KEY
    )


def warning_level_sweep(
    spark: SparkSession, data_dir: str, scope: Scope = Scope()
) -> DataFrame:
    """Compute volatility warning precision and recall at the current and alternative thresholds.

    Returns one row per release and threshold from 5 to 95 percent, for threshold tuning.
    """
    return evaluation.sweep_warning_levels(
        _load_class_scores_with_labels(spark, data_dir, scope), RELEASE_KEY
    )


def _load_return_scores_with_actuals(
    spark: SparkSession, data_dir: str, scope: Scope
) -> DataFrame:
    scores = _load_non_null_scores(spark, data_dir, "predicted_log_return")
    return scores.join(load_complete_rows(spark, data_dir, scope), list(BAR_KEY))


def _load_class_scores_with_labels(
    spark: SparkSession, data_dir: str, scope: Scope
) -> DataFrame:
    scores = _load_non_null_scores(spark, data_dir, "p_high_volatility")
    scores_with_labels = scores.join(
        staged_rows(spark, data_dir, scope, BAR_KEY).rows, list(BAR_KEY)
    )
    return scores_with_labels.withColumn(
        "predicted_class", above("p_high_volatility", 0.5)
    )


def _load_non_null_scores(spark: SparkSession, data_dir: str, output: str) -> DataFrame:
    return deduplicate_scores(read_table(spark, data_dir, SERVED_SCORES)).dropna(
        subset=[output]
    )
