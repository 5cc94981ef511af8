"""Jobs that tune gradient boosting hyperparameters and save the best models.

A search runs 15 trials of 100 to 1,000 trees unless overridden by ``budget``. The jobs write
their run log and models to ``output_dir`` and resume from it on restart. If it is not set, they
use a new directory on shared storage.
"""

from dataclasses import astuple
from functools import partial
from posixpath import basename, dirname

from pyspark.sql import DataFrame, SparkSession

from barcast.concurrency import map_concurrently
from barcast.models.search import (
    DEFAULT_BUDGET,
    HYPERPARAMS_DDL,
    SearchBudget,
    SearchResult,
    HyperparameterSearch,
    compute_validation_score,
)
from barcast.models.store import (
    THRESHOLD_ARTIFACT,
    Release,
    load_model,
    get_artifact_dir,
    save_model,
    save_release,
)
from barcast.models.tasks import CLASSIFIER, REGRESSOR, TASKS, Task
from barcast.models.tracking import RunLog
from barcast.models.workflows import TRAINING_COLUMNS
from barcast.operators.datasets import filter_validation_rows
from barcast.operators.evaluation import naive_mae_agg, return_error_aggs
from barcast.plans.diagnostics import review_models
from barcast.plans.inputs import learning_rows, staged_rows
from barcast.scope import Scope
from barcast.sources.schemas import double_columns_ddl
from barcast.sources.scratch import resolve_output_dir, create_local_df

SPLIT_COUNTS_DDL = "train_rows bigint, validation_rows bigint"


def train_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    scope: Scope = Scope(),
    budget: SearchBudget = DEFAULT_BUDGET,
) -> DataFrame:
    """Fit the volatility threshold on stored bars, then tune and save both models.

    Each model is refitted on the training set with its best hyperparameters and saved with its
    loss curve. The threshold and both models are deployed atomically once both searches finish.
    Returns one row per model with its best trial. ``saved_score`` comes from the reloaded model.
    """
    dataset_df, threshold = staged_rows(spark, data_dir, scope, TRAINING_COLUMNS)
    folder = resolve_output_dir(spark, output_dir)
    run_log = RunLog(spark, folder)
    searches = [
        HyperparameterSearch(dataset_df, task, budget, run_log) for task in TASKS
    ]
    run_search = partial(HyperparameterSearch.run, refit=True, searches=len(searches))
    results = map_concurrently(spark, run_search, searches)
    if not all(
        _is_deployed(spark, folder, result, THRESHOLD_ARTIFACT) for result in results
    ):
        path = save_release(
            spark, folder, Release(threshold, *(result.model for result in results))
        )
        for search, task in zip(searches, TASKS):
            search.record_saved(f"{path}/{task.name}")

    def build_summary_row(result: SearchResult) -> tuple:
        task, best = result.task, result.best
        dataset_stats = (threshold, result.train_rows, result.validation_rows)
        search_stats = (
            len(result.trials),
            best.number,
            *astuple(best.settings),
            best.score,
        )
        saved_score = compute_validation_score(
            load_model(spark, folder, task), dataset_df
        )
        return (
            task.name,
            task.objective.metric,
            *dataset_stats,
            *search_stats,
            saved_score,
        )

    ddl = (
        f"model_name string, metric string, volatility_threshold double, {SPLIT_COUNTS_DDL}, "
        f"trials int, best_trial int, {HYPERPARAMS_DDL}, best_score double, saved_score double"
    )
    return create_local_df(
        spark, map_concurrently(spark, build_summary_row, results), ddl
    )


def review_trained_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    scope: Scope = Scope(),
    budget: SearchBudget = DEFAULT_BUDGET,
) -> DataFrame:
    """Run the training job, then run diagnostics on the saved models.

    Returns the output of ``review_models``: one row per model and feature.
    """
    folder = resolve_output_dir(spark, output_dir)
    train_models(spark, data_dir, folder, scope, budget)
    return review_models(spark, data_dir, folder, scope)


def tune_regressor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    scope: Scope = Scope(),
    budget: SearchBudget = DEFAULT_BUDGET,
) -> DataFrame:
    """Tune the regressor to minimize validation MAE and return one row per trial.

    The search is logged as a parent run and each trial as a child run. No model is saved.
    """
    return _tune(
        spark, data_dir, scope, REGRESSOR, budget, resolve_output_dir(spark, output_dir)
    )


def tune_classifier(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    scope: Scope = Scope(),
    budget: SearchBudget = DEFAULT_BUDGET,
) -> DataFrame:
    """Tune the classifier to maximize validation F1 and return one row per trial.

    F1 is for the high-volatility class. The search and its trials are logged; no model is saved.
    """
    return _tune(
        spark,
        data_dir,
        scope,
        CLASSIFIER,
        budget,
        resolve_output_dir(spark, output_dir),
    )


def retune_regressor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    scope: Scope = Scope(),
    budget: SearchBudget = DEFAULT_BUDGET,
) -> DataFrame:
    """Tune, refit and replace the saved regressor, leaving the other artifacts unchanged.

    Returns one row with the best hyperparameters, the refitted model's validation errors and the
    naive baseline's MAE.
    """
    dataset_df = learning_rows(spark, data_dir, scope, REGRESSOR)
    result = _search_and_save(dataset_df, budget, resolve_output_dir(spark, output_dir))
    predictions_df = result.model.predict(filter_validation_rows(dataset_df))
    [error_metrics] = predictions_df.agg(
        *return_error_aggs(), naive_mae_agg()
    ).collect()

    counts = (result.train_rows, result.validation_rows, len(result.trials))
    summary = (
        *counts,
        *astuple(result.best.settings),
        result.best.score,
        *error_metrics,
    )
    metrics_ddl = double_columns_ddl(
        ["best_val_mae", "val_mae", "val_rmse", "naive_mae"]
    )
    return create_local_df(
        spark,
        [summary],
        f"{SPLIT_COUNTS_DDL}, trials int, {HYPERPARAMS_DDL}, {metrics_ddl}",
    )


def resume_training(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    scope: Scope = Scope(),
    budget: SearchBudget = DEFAULT_BUDGET,
    stop_after: int = 0,
) -> DataFrame:
    """Resume an interrupted regressor search, then refit and save the best model.

    Completed trials are loaded from the run log instead of being rerun. Returns one row per trial,
    with the ``attempt`` that ran it. To simulate a recovery, ``stop_after`` first runs only that
    many trials and then resumes from the log. Rerunning a completed search does not fit, log or
    save anything.
    """
    dataset_df = learning_rows(spark, data_dir, scope, REGRESSOR)
    folder = resolve_output_dir(spark, output_dir)
    if stop_after:
        HyperparameterSearch(dataset_df, REGRESSOR, budget, RunLog(spark, folder)).run(
            stop_after=stop_after
        )
    return _list_trials(spark, _search_and_save(dataset_df, budget, folder))


def _search_and_save(
    rows: DataFrame, budget: SearchBudget, folder: str
) -> SearchResult:
    spark = rows.sparkSession
    search = HyperparameterSearch(rows, REGRESSOR, budget, RunLog(spark, folder))
    result = search.run(refit=True)
    if not _is_deployed(spark, folder, result):
        search.record_saved(save_model(spark, folder, result.model))
    return result


def _is_deployed(
    spark: SparkSession, folder: str, found: SearchResult, *other_parts: str
) -> bool:
    """Check if the model and ``other_parts`` are still served from the model's original release."""
    if not found.saved_at:
        return False
    release_dirs = (
        get_artifact_dir(spark, folder, artifact)
        for artifact in (found.task.name, *other_parts)
    )
    return all(
        basename(path) == basename(dirname(found.saved_at)) for path in release_dirs
    )


def _tune(
    spark: SparkSession,
    data_dir: str,
    scope: Scope,
    task: Task,
    budget: SearchBudget,
    folder: str,
) -> DataFrame:
    dataset_df = learning_rows(spark, data_dir, scope, task)
    search = HyperparameterSearch(dataset_df, task, budget, RunLog(spark, folder))
    return _list_trials(spark, search.run()).drop("attempt")


def _list_trials(spark: SparkSession, found: SearchResult) -> DataFrame:
    split_counts = (found.train_rows, found.validation_rows)
    rows = [
        (
            t.number,
            t.attempt,
            *split_counts,
            *astuple(t.settings),
            t.score,
            t == found.best,
        )
        for t in found.trials
    ]
    metric_ddl = f"{found.task.objective.metric} double"
    ddl = f"trial int, attempt int, {SPLIT_COUNTS_DDL}, {HYPERPARAMS_DDL}, {metric_ddl}, is_best boolean"
    return create_local_df(spark, rows, ddl)
