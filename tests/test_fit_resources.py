"""Tests for how cluster cores and memory are allocated to model fits."""

import time

import pytest
from pyspark import SparkContext
from pyspark.ml.regression import GBTRegressor

from barcast.concurrency import ResourceBudget, map_concurrently
from barcast.models import boosting
from barcast.models.boosting import (
    Settings,
    TrainingSet,
    boosting_task_count,
    training_set,
)
from barcast.models.search import SearchBudget, HyperparameterSearch
from barcast.models.tasks import REGRESSOR
from barcast.models.tracking import RunLog
from barcast.operators.datasets import with_split
from barcast.operators.volatility import LabelledDataset
from barcast.plans import fitting, tuning
from barcast.scope import Scope
from barcast.session import TaskRowLimits
from tests.support import session_settings

CORES = 6


@pytest.fixture
def rows(spark, monkeypatch):
    """Return synthetic features for May to August 2025, enough for many more tasks than cores."""
    monkeypatch.setattr(SparkContext, "defaultParallelism", CORES)
    monkeypatch.setattr(boosting, "BOOSTING_TASK", TaskRowLimits(10, 1000))
    return spark.range(1200).selectExpr(
        "concat('T', id % 10) AS ticker",
        "date_add(DATE '2025-05-01', int(id DIV 10)) AS bar_date",
        "cos(id) AS log_return",
        *(
            f"sin(id * {i + 1}) AS {name}"
            for i, name in enumerate(REGRESSOR.numeric_features)
        ),
    )


def test_fit_uses_one_task_per_core_regardless_of_shuffle_partitions(spark, rows):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "40"}):
        with training_set(rows, REGRESSOR) as train_set:
            assert train_set.vectors.rdd.getNumPartitions() == CORES


def test_task_count_grows_in_multiples_of_cores_above_row_limit(spark, rows):
    sizes = (1, 6000, 6001, 20_000)
    assert [boosting_task_count(spark, size) for size in sizes] == [
        2,
        CORES,
        2 * CORES,
        4 * CORES,
    ]


@pytest.fixture
def widths(monkeypatch):
    """Record the partition count of each fit, training a single stump instead of the full model."""
    partition_counts = []
    original_fit = TrainingSet.fit

    def spy_fit(train_set, settings):
        partition_counts.append(train_set.vectors.rdd.getNumPartitions())
        return original_fit(train_set, Settings(iterations=1, depth=1))

    monkeypatch.setattr(TrainingSet, "fit", spy_fit)
    return partition_counts


def test_concurrent_trials_share_cores(spark, rows, widths, tmp_path):
    run_log = RunLog(spark, str(tmp_path))
    HyperparameterSearch(
        with_split(rows, Scope().cutoff), REGRESSOR, SearchBudget(trials=4), run_log
    ).run()
    assert widths == [3] * 4


@pytest.mark.parametrize(("rows_per_core", "at_once"), [(100, 1), (400, 2)])
def test_row_budget_limits_concurrent_fits(
    spark, rows, monkeypatch, rows_per_core, at_once
):
    active_fits, concurrency_levels = [], []

    def fake_slow_fit(estimator, vectors_df):
        active_fits.append(estimator)
        time.sleep(0.5)
        concurrency_levels.append(len(active_fits))
        active_fits.remove(estimator)

    monkeypatch.setattr(boosting, "FITTED_ROWS_PER_CORE", rows_per_core)
    monkeypatch.setattr(GBTRegressor, "fit", fake_slow_fit)
    with training_set(rows, REGRESSOR) as train_set:
        map_concurrently(spark, train_set.fit, [Settings()] * 4)
    assert len(concurrency_levels) == 4 and max(concurrency_levels) == at_once


def test_resource_budget_is_released_on_failure():
    budget = ResourceBudget()
    with pytest.raises(RuntimeError), budget.take(5, 5):
        raise RuntimeError("the fit failed")
    with budget.take(5, 5):
        pass


def test_monthly_backtest_fits_share_cores(spark, rows, widths, monkeypatch):
    monkeypatch.setattr(fitting, "learning_rows", lambda *_: rows)
    assert fitting.walk_forward_backtest(spark, "unread").count() == 3
    assert widths == [4] * 3


def test_regressor_and_classifier_searches_share_cores(spark, rows, monkeypatch):
    requested_task_counts = []

    def record_tasks_and_abort(encoded_df, task, row_count, seed, tasks):
        requested_task_counts.append(tasks)
        raise RuntimeError("far enough")

    labelled_df = with_split(rows, Scope().cutoff).selectExpr(
        "*", "0 AS high_volatility"
    )
    monkeypatch.setattr(
        tuning, "staged_rows", lambda *_: LabelledDataset(labelled_df, 0.5)
    )
    monkeypatch.setattr(boosting, "BINNED_FROM_ROWS", 1)
    monkeypatch.setattr(boosting, "BINNED_TASK", TaskRowLimits(10, 1000))
    monkeypatch.setattr(boosting, "binned_rows", record_tasks_and_abort)
    with pytest.raises(RuntimeError, match="far enough"):
        tuning.train_models(spark, "unread")
    assert set(requested_task_counts) == {CORES // 2}
