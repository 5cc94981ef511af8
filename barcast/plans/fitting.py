"""Jobs that fit models with fixed hyperparameters, then evaluate, explain or serve them."""

from dataclasses import asdict, replace
from datetime import date
from functools import partial
from operator import call

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from barcast.columns import BAR_KEY, LABEL
from barcast.concurrency import map_concurrently
from barcast.models.boosting import BoostedModel, Settings, fit_model
from barcast.models.explain import importance_ranking
from barcast.models.store import Release, load_release, save_model, save_release
from barcast.models.tasks import CLASSIFIER, REGRESSOR, TASKS, Task
from barcast.models.tracking import Run, RunLog, derive_run_id, utc_now
from barcast.models.workflows import (
    TRAINING_COLUMNS,
    fit_release,
    holdout_scores,
    build_ranked_forecast,
    build_scoring_inputs,
)
from barcast.operators import evaluation
from barcast.operators.datasets import (
    filter_training_rows,
    filter_validation_rows,
    with_next_day_targets,
)
from barcast.operators.report import to_forecasts, with_rank
from barcast.plans.inputs import learning_rows, raw_bars, staged_rows
from barcast.scope import Scope
from barcast.sources.schemas import TableSpec, double_columns_ddl
from barcast.sources.scratch import resolve_output_dir, create_local_df, materialize
from barcast.sources.stored import StoredTable

LOSS_CURVES = TableSpec(
    "loss_curves",
    "model_name string, iteration int, metric string, train_rows bigint, "
    "loss double, final_loss double",
    ("model_name", "iteration"),
)

SCORECARD_METRICS = {
    REGRESSOR: ("val_mae", "val_rmse", "naive_mae", "improvement_pct"),
    CLASSIFIER: ("acc", "f1", "naive_acc", "naive_f1"),
}

# Maximum absolute prediction difference for a reloaded model to be considered unchanged.
RELOAD_TOLERANCE = 1e-12


def fit_regressor(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = Scope(),
    settings: Settings = Settings(),
) -> DataFrame:
    """Fit a pooled log-return regressor and score all training and validation rows.

    The model minimises squared error on rows before the cutoff. Validation rows are not used to
    fit the trees or the ticker encoding. Fails if there are no training rows.
    """
    model, dataset_df = _fit(spark, data_dir, scope, REGRESSOR, settings)
    return model.predict(dataset_df).select(
        *BAR_KEY, "split", "log_return", "predicted_log_return"
    )


def fit_classifier(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = Scope(),
    settings: Settings = Settings(),
) -> DataFrame:
    """Fit a pooled high-volatility classifier and score all rows.

    The model minimises log loss on rows before the cutoff, without class weights. The predicted
    class is 1 when its probability exceeds 0.5.
    """
    model, dataset_df = _fit(spark, data_dir, scope, CLASSIFIER, settings)
    prediction_columns = ["p_high_volatility", "predicted_class"]
    return model.predict(dataset_df).select(
        *BAR_KEY, "split", LABEL, *prediction_columns
    )


def fitted_model_metrics(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = Scope(),
    settings: Settings = Settings(),
) -> DataFrame:
    """Fit both models and compare training and validation metrics to detect overfitting."""
    release, dataset_df = _fit_models(spark, data_dir, scope, settings)
    return evaluation.evaluate_by_split(release.predict(dataset_df))


def fitted_classification_report(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = Scope(),
    settings: Settings = Settings(),
) -> DataFrame:
    """Fit a classifier and return its precision, recall and F1 per class and split."""
    return evaluation.build_classification_report(
        fit_classifier(spark, data_dir, scope, settings), ["split"]
    )


def fitted_confusion_matrix(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = Scope(),
    settings: Settings = Settings(),
) -> DataFrame:
    """Fit a classifier and return its confusion matrix for each split."""
    return evaluation.build_confusion_matrix(
        fit_classifier(spark, data_dir, scope, settings), ["split"]
    )


def feature_importance(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = Scope(),
    settings: Settings = Settings(),
) -> DataFrame:
    """Fit both models and rank their features by split gain (variance reduction).

    Returns one row per model and feature. A model's importances sum to 100 unless it has no splits.
    """
    release, _ = _fit_models(spark, data_dir, scope, settings)
    return importance_ranking(
        release.regressor.gains().union(release.classifier.gains())
    )


def explain_fitted_regressor(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = Scope(),
    settings: Settings = Settings(),
) -> DataFrame:
    """Fit a regressor and decompose each validation prediction into feature contributions.

    Returns one row per bar and feature with its exact Shapley value. ``base_value`` plus a bar's
    ten contributions equals its prediction.
    """
    model, dataset_df = _fit(spark, data_dir, scope, REGRESSOR, settings)
    scored_df = model.predict(filter_validation_rows(dataset_df))
    shap_df = model.explainer().explain(
        scored_df, keep=[*BAR_KEY, "predicted_log_return"]
    )
    return shap_df.select(
        *BAR_KEY, "feature", "contribution", "base_value", "predicted_log_return"
    )


def fitted_loss_curves(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = Scope(),
    settings: Settings = Settings(),
    output_dir: str | None = None,
) -> DataFrame:
    """Fit both models and save their training loss at each boosting iteration.

    Returns one row per model and iteration. ``final_loss`` is computed independently from the
    final model's predictions to cross-check the last point of the curve.
    """
    train_df = filter_training_rows(
        staged_rows(spark, data_dir, scope, TRAINING_COLUMNS).rows
    )
    row_count = train_df.count()

    def compute_loss_curve(task: Task) -> list[tuple]:
        model = fit_model(train_df, task, settings, len(TASKS))
        step_losses = enumerate(model.losses(train_df))
        final_loss = model.final_loss(train_df)
        return [
            (task.name, step, task.loss, row_count, loss, final_loss)
            for step, loss in step_losses
        ]

    points = [
        point
        for curve in map_concurrently(spark, compute_loss_curve, TASKS)
        for point in curve
    ]
    table = StoredTable(spark, resolve_output_dir(spark, output_dir), LOSS_CURVES)
    return table.replace(create_local_df(spark, points, LOSS_CURVES.ddl).coalesce(1))


def model_scorecard(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = Scope(),
    settings: Settings = Settings(),
    output_dir: str | None = None,
) -> DataFrame:
    """Compare both untuned models with naive baselines, then save each model and log its run.

    Returns one row of validation metrics. The regression baseline predicts the previous return,
    and the classification baseline predicts the majority class of the training set.
    """
    output_path = resolve_output_dir(spark, output_dir)
    started_at = utc_now()
    release, dataset_df = _fit_models(spark, data_dir, scope, settings)

    def save_run_model(model: BoostedModel) -> Run:
        run_id = derive_run_id(model.task.name, started_at)
        model_path = save_model(spark, f"{output_path}/run_models/{run_id}", model)
        params = {**asdict(settings), "model_path": model_path}
        return Run(run_id, "baseline", model.task.name, params, started_at=started_at)

    # Saving uses only one core, so run the evaluation concurrently on the others.
    save_fns = [partial(save_run_model, model) for model in release.models]
    scorecard, *runs = map_concurrently(
        spark, call, [partial(holdout_scores, release, dataset_df), *save_fns]
    )
    task_metrics = [
        {name: scorecard[name] for name in SCORECARD_METRICS[task]} for task in TASKS
    ]
    RunLog(spark, output_path).log(
        *(replace(run, metrics=metrics) for run, metrics in zip(runs, task_metrics))
    )
    metric_names = [name for task in TASKS for name in SCORECARD_METRICS[task]]
    row = [scorecard[name] for name in ("train_rows", "validation_rows", *metric_names)]
    return create_local_df(
        spark,
        [row],
        f"train_rows bigint, validation_rows bigint, {double_columns_ddl(metric_names)}",
    )


def walk_forward_backtest(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = Scope(),
    settings: Settings = Settings(),
) -> DataFrame:
    """Backtest the regressor on each validation month using an expanding training window.

    A single holdout can be misleading. Returns one row per month, showing whether the model keeps
    outperforming the naive baseline when retrained as it would be in production.
    """
    dataset_df = learning_rows(spark, data_dir, scope, REGRESSOR)
    dataset_df = dataset_df.withColumn("month_start", F.trunc("bar_date", "month"))
    monthly_counts = dict(dataset_df.groupBy("month_start").count().collect())
    test_months = [
        month for month in sorted(monthly_counts)[1:] if month >= scope.cutoff
    ]

    def backtest_month(month: date) -> Row:
        model = fit_model(
            dataset_df.filter(F.col("bar_date") < month),
            REGRESSOR,
            settings,
            len(test_months),
        )
        scored_df = model.predict(dataset_df.filter(F.col("month_start") == month))
        [metrics] = evaluation.compare_to_naive_baseline(
            scored_df, [], "test_rows"
        ).collect()
        return Row(
            month,
            sum(count for start, count in monthly_counts.items() if start < month),
            *metrics,
        )

    metrics_ddl = double_columns_ddl(["mae", "rmse", "naive_mae", "improvement_pct"])
    ddl = f"month_start date, train_rows bigint, test_rows bigint, {metrics_ddl}"
    return create_local_df(
        spark, map_concurrently(spark, backtest_month, test_months), ddl
    )


def fit_and_save(
    spark: SparkSession,
    data_dir: str,
    model_dir: str,
    scope: Scope = Scope(),
    settings: Settings = Settings(),
) -> Release:
    """Fit the threshold and both models without hyperparameter tuning and save them for serving."""
    release, _ = _fit_models(spark, data_dir, scope, settings)
    save_release(spark, model_dir, release)
    return release


def train_then_forecast(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = Scope(),
    settings: Settings = Settings(),
    output_dir: str | None = None,
) -> DataFrame:
    """Fit and save both models, then reload them and build a ranked forecast.

    ``same_after_load`` indicates whether each row's predictions match before and after reloading.
    """
    output_path = resolve_output_dir(spark, output_dir)
    release = fit_and_save(spark, data_dir, output_path, scope, settings)

    input_df = build_scoring_inputs(raw_bars(spark, data_dir, scope), scope)
    prediction_columns = ["predicted_log_return", "p_high_volatility"]
    original_df = release.predict(input_df).select(
        *input_df.columns, F.struct(*prediction_columns).alias("before")
    )
    match_expr = " AND ".join(
        f"abs({name} - before.{name}) <= {RELOAD_TOLERANCE}d"
        for name in prediction_columns
    )
    scored_df = (
        load_release(spark, output_path)
        .predict(original_df)
        .withColumn("same_after_load", F.expr(match_expr))
    )
    ranked_df = with_rank(to_forecasts(scored_df, ["same_after_load"]))
    return ranked_df.select(*ranked_df.columns[1:], "same_after_load")


def next_day_forecast(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = Scope(),
    settings: Settings = Settings(),
) -> DataFrame:
    """Fit both models on next-day targets and rank forecasts for the day after each latest bar.

    The default models predict same-day targets. These models predict the following day
    (``target_date``) and score the same rows as the default forecast.
    """
    dataset_df, threshold = staged_rows(spark, data_dir, scope, TRAINING_COLUMNS)
    train_df = materialize(
        filter_training_rows(with_next_day_targets(dataset_df, scope.cutoff))
    )
    next_day_tasks = [replace(task, target=f"next_{task.target}") for task in TASKS]
    release = fit_release(train_df, threshold, settings, next_day_tasks)
    return build_ranked_forecast(
        raw_bars(spark, data_dir, scope), release, scope
    ).selectExpr(
        *BAR_KEY,
        "date_add(bar_date, 1) AS target_date",
        "predicted_change_pct",
        "p_high_volatility",
        "rank",
    )


def _fit(
    spark: SparkSession, data_dir: str, scope: Scope, task: Task, settings: Settings
) -> tuple[BoostedModel, DataFrame]:
    dataset_df = learning_rows(spark, data_dir, scope, task)
    return fit_model(filter_training_rows(dataset_df), task, settings), dataset_df


def _fit_models(
    spark: SparkSession, data_dir: str, scope: Scope, settings: Settings
) -> tuple[Release, DataFrame]:
    dataset_df, threshold = staged_rows(spark, data_dir, scope, TRAINING_COLUMNS)
    return (
        fit_release(filter_training_rows(dataset_df), threshold, settings),
        dataset_df,
    )
