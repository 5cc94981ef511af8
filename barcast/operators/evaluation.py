"""Evaluate predictions against actual values and naive baselines.

Scored rows contain the actuals ``log_return`` and ``high_volatility`` alongside the predictions
``predicted_log_return``, ``p_high_volatility`` and ``predicted_class``. Every operator here is a
single pass with partial aggregation, grouped by ``group_cols`` where given.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barcast.columns import LABEL, TRAIN, VALIDATION
from barcast.functions import metrics
from barcast.functions.metrics import ratio_or_zero
from barcast.functions.signals import direction

WARNING_LEVELS_PCT = range(5, 100, 5)


def return_error_aggs() -> list[Column]:
    """Build the ``mae`` and ``rmse`` aggregates for the predicted log return."""
    return [
        metrics.mae("log_return", "predicted_log_return").alias("mae"),
        metrics.rmse("log_return", "predicted_log_return").alias("rmse"),
    ]


def naive_mae_agg() -> Column:
    """Build the ``naive_mae`` aggregate for a baseline that predicts the previous return."""
    return metrics.mae("log_return", "lag_1").alias("naive_mae")


def classification_metric_aggs() -> list[Column]:
    """Build the ``accuracy`` and ``f1`` aggregates for the predicted class."""
    return [
        metrics.accuracy(LABEL, "predicted_class").alias("accuracy"),
        metrics.f1(LABEL, "predicted_class").alias("f1"),
    ]


def evaluate_by_split(scored_df: DataFrame) -> DataFrame:
    """Both models' scores on the training and the validation rows."""
    row_count = F.count("*").alias("row_count")
    return scored_df.groupBy("split").agg(
        row_count, *return_error_aggs(), *classification_metric_aggs()
    )


def compare_to_naive_baseline(
    scored_df: DataFrame, group_cols: Sequence[str], count_alias: str
) -> DataFrame:
    """Compute model and naive baseline return errors on the same rows, and the MAE improvement."""
    errors_df = scored_df.groupBy(*group_cols).agg(
        F.count("*").alias(count_alias), *return_error_aggs(), naive_mae_agg()
    )
    return errors_df.withColumn(
        "improvement_pct", metrics.improvement_pct("mae", "naive_mae")
    )


def build_scorecard(validation_df: DataFrame) -> DataFrame:
    """Return one row with both models' metrics and the MAE improvement over the naive baseline."""
    scores_df = validation_df.agg(
        *return_error_aggs(), naive_mae_agg(), *classification_metric_aggs()
    )
    scorecard_df = scores_df.withColumn(
        "improvement_pct", metrics.improvement_pct("mae", "naive_mae")
    )
    return scorecard_df.withColumnsRenamed(
        {"mae": "val_mae", "rmse": "val_rmse", "accuracy": "acc"}
    )


def evaluate_majority_baseline(df: DataFrame) -> DataFrame:
    """Compute validation accuracy and F1 of predicting the majority training class (0 on a tie)."""
    counts_df = df.selectExpr(
        f"count_if(split = '{TRAIN}') AS train_rows",
        f"count_if(split = '{VALIDATION}') AS validation_rows",
        f"count_if(split = '{TRAIN}' AND {LABEL} = 1) AS train_highs",
        f"count_if(split = '{VALIDATION}' AND {LABEL} = 1) AS highs",
    )
    majority_df = counts_df.withColumn(
        "majority_class", F.expr("int(2 * train_highs > train_rows)")
    )
    num_correct = "if(majority_class = 1, highs, validation_rows - highs)"
    return majority_df.selectExpr(
        "train_rows",
        "validation_rows",
        "majority_class",
        f"try_divide({num_correct}, validation_rows) AS naive_acc",
        "majority_class * try_divide(2 * highs, validation_rows + highs) AS naive_f1",
    )


def build_confusion_matrix(
    scored_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Return the four cells of each group's confusion matrix, including zero counts."""
    stack_sql = "stack(4, 0, 0, tn, 0, 1, fp, 1, 0, fn, 1, 1, tp)"
    counts_df = _confusion_counts(scored_df, group_cols)
    return counts_df.selectExpr(
        *group_cols, f"{stack_sql} AS (true_class, predicted_class, pairs)"
    )


def build_classification_report(
    scored_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute precision, recall, F1 and support per class, plus macro and weighted averages."""
    report_df = build_classification_report_with_counts(scored_df, group_cols)
    return report_df.select(
        *group_cols, "entry", "precision", "recall", "f1", "support", "accuracy"
    )


def build_classification_report_with_counts(
    scored_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Build the classification report with each entry's support broken down by predicted class."""

    def build_class_metrics(tp: str, fp: str, fn: str) -> Column:
        return F.struct(
            ratio_or_zero(tp, f"{tp} + {fp}").alias("precision"),
            ratio_or_zero(tp, f"{tp} + {fn}").alias("recall"),
            ratio_or_zero(f"2 * {tp}", f"2 * {tp} + {fp} + {fn}").alias("f1"),
            F.expr(f"{tp} + {fn} AS support"),
        )

    class_metrics_df = _confusion_counts(scored_df, group_cols).withColumns(
        {
            "calm": build_class_metrics("tn", "fn", "fp"),
            "high": build_class_metrics("tp", "fp", "fn"),
            "pairs": F.expr("tn + fp + fn + tp"),
        }
    )
    # Every entry is a weighted average of the two classes; `weight` is the weight of class 1.
    entries_df = class_metrics_df.selectExpr(
        "*",
        """stack(4, '0', 0d, tn, fp,
                    '1', 1d, fn, tp,
                    'macro avg', 0.5d, tn + fn, fp + tp,
                    'weighted avg', high.support / pairs, tn + fn, fp + tp)
           AS (entry, weight, predicted_0, predicted_1)""",
    )
    weighted_metrics = [
        f"(1 - weight) * calm.{name} + weight * high.{name} AS {name}"
        for name in ("precision", "recall", "f1")
    ]
    counts = ["predicted_0 + predicted_1 AS support", "predicted_0", "predicted_1"]
    return entries_df.selectExpr(
        *group_cols,
        "entry",
        *counts,
        *weighted_metrics,
        "(tn + tp) / pairs AS accuracy",
    )


def sweep_warning_levels(
    scored_df: DataFrame,
    group_cols: Sequence[str],
    levels_pct: Sequence[int] = WARNING_LEVELS_PCT,
) -> DataFrame:
    """Compute precision, recall and F1 of volatility warnings at each probability threshold."""
    level_aggs = [
        F.expr(
            f"""named_struct(
                'level_pct', {level},
                'warned', count_if(p_high_volatility > {level / 100}d),
                'hits', count_if(p_high_volatility > {level / 100}d AND {LABEL} = 1))"""
        )
        for level in levels_pct
    ]
    counts_df = scored_df.groupBy(*group_cols).agg(
        F.expr("count(*) AS pairs"),
        F.expr(f"sum({LABEL}) AS highs"),
        F.array(*level_aggs).alias("levels"),
    )
    return counts_df.select("*", F.inline("levels")).select(
        *group_cols,
        "level_pct",
        "pairs",
        "warned",
        "hits",
        ratio_or_zero("hits", "warned").alias("precision"),
        ratio_or_zero("hits", "highs").alias("recall"),
        ratio_or_zero("2 * hits", "warned + highs").alias("f1"),
    )


def compute_signal_hit_rates(
    forecasts_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute how often each predicted signal matches the direction of the actual ``simple_return``."""
    actual_pct = "(simple_return * 100)"
    signals_df = forecasts_df.withColumn("signal", direction("predicted_change_pct"))
    is_hit = direction(actual_pct) == F.col("signal")
    return signals_df.groupBy(*group_cols, "signal").agg(
        F.count("*").alias("pairs"),
        F.count_if(is_hit).alias("hits"),
        F.avg(is_hit.cast("double")).alias("hit_rate"),
        F.expr(f"avg({actual_pct}) AS mean_actual_pct"),
    )


def aggregate_outcomes_by_rank(ranked_df: DataFrame) -> DataFrame:
    """Compute the mean predicted and actual change and the share of positive returns per rank."""
    return ranked_df.groupBy("rank").agg(
        F.expr("count(*) AS pairs"),
        F.expr("avg(predicted_change_pct) AS mean_predicted_pct"),
        F.expr("avg(simple_return * 100) AS mean_actual_pct"),
        F.expr("avg(double(simple_return > 0)) AS gain_share"),
    )


def _confusion_counts(scored_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    return scored_df.groupBy(*group_cols).agg(
        F.expr(f"count_if({LABEL} = 0 AND predicted_class = 0) AS tn"),
        F.expr(f"count_if({LABEL} = 0 AND predicted_class = 1) AS fp"),
        F.expr(f"count_if({LABEL} = 1 AND predicted_class = 0) AS fn"),
        F.expr(f"count_if({LABEL} = 1 AND predicted_class = 1) AS tp"),
    )
