"""Tests for training on binned blocks, using MLlib's trainer as the reference."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.regression import GBTRegressor

from barcast.models import binned, boosting
from barcast.models.boosting import BoostedModel, Settings, fit_model, training_set
from barcast.models.histograms import as_block, bin_batches
from barcast.models.search import SearchBudget, HyperparameterSearch
from barcast.models.tasks import CLASSIFIER, REGRESSOR
from barcast.models.tracking import RunLog
from barcast.operators.datasets import with_split
from barcast.scope import Scope


def generate_feature_rows(spark, count):
    """Generate synthetic features for May-August 2025 with skewed, discrete and constant columns."""
    feature_exprs = {
        name: f"sin(id * {n + 1.37})"
        for n, name in enumerate(REGRESSOR.numeric_features)
    }
    feature_exprs |= {
        "volume": "exp(9 * cos(id))",
        "day_of_week": "int(id % 7)",
        "month": "5",
    }
    features_df = spark.range(count, numPartitions=2).selectExpr(
        "concat('T', id DIV 120) AS ticker",
        "date_add(DATE '2025-05-01', int(id % 120)) AS bar_date",
        *(f"{expr} AS {name}" for name, expr in feature_exprs.items()),
        "lag_1 * lag_7 + lag_14 + day_of_week / 9 + hash(id) / 2e9 AS log_return",
    )
    return features_df.selectExpr("*", "int(log_return > 1) AS high_volatility")


@pytest.fixture
def always_binned(monkeypatch):
    monkeypatch.setattr(boosting, "BINNED_FROM_ROWS", 1)
    monkeypatch.setattr(binned, "BLOCK_ROWS", 1000)


@pytest.mark.parametrize(("task", "count"), [(REGRESSOR, 25_000), (CLASSIFIER, 6000)])
def test_binned_trees_match_mllib(spark, always_binned, task, count):
    settings = Settings(learning_rate=0.3, depth=3, iterations=8, leaf_penalty=40)
    with training_set(generate_feature_rows(spark, count), task) as training:
        models = training.fit(settings), replace(training, binned=None).fit(settings)
        actual, expected = (
            model.score(training.vectors, []).toPandas().values for model in models
        )
    assert np.abs(actual - expected).max() < 1e-12
    actual, expected = (model.trees for model in models)
    assert (actual.totalNumNodes, actual.treeWeights) == (
        expected.totalNumNodes,
        expected.treeWeights,
    )
    assert actual.featureImportances.toArray() == pytest.approx(
        expected.featureImportances.toArray()
    )
    actual, expected = (model.explainer().terms for model in models)
    assert [(t.conditions, t.shares) for t in actual] == [
        (t.conditions, t.shares) for t in expected
    ]


def test_large_fit_bins_all_rows_and_model_can_be_reloaded(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(
        GBTClassifier, "fit", lambda *_: pytest.fail("fitted row by row")
    )
    features_df = generate_feature_rows(spark, 200_000)
    model = fit_model(features_df, CLASSIFIER, Settings(depth=2, iterations=2))
    model.save(str(tmp_path))
    roots = (
        spark.read.parquet(f"{tmp_path}/trees/data").where("nodeData.id = 0").collect()
    )
    assert [root.nodeData.rawCount for root in roots] == [200_000] * 2
    loaded_model = BoostedModel.load(spark, str(tmp_path), CLASSIFIER)
    sample_df = generate_feature_rows(spark, 500)
    assert loaded_model.final_loss(sample_df) == pytest.approx(
        model.losses(sample_df)[-1]
    )


def test_search_bins_rows_once_and_unpersists_them(
    spark, always_binned, monkeypatch, tmp_path
):
    binning_calls, bin_rows = [], boosting.binned_rows
    monkeypatch.setattr(
        boosting,
        "binned_rows",
        lambda *args: binning_calls.append(args) or bin_rows(*args),
    )
    monkeypatch.setattr(
        GBTRegressor, "fit", lambda *_: pytest.fail("fitted row by row")
    )
    persisted_before = set(spark.sparkContext._jsc.getPersistentRDDs())
    features_df = with_split(generate_feature_rows(spark, 1200), Scope().cutoff)
    budget = SearchBudget(trials=3, min_iterations=2, max_iterations=2)
    result = HyperparameterSearch(
        features_df, REGRESSOR, budget, RunLog(spark, str(tmp_path))
    ).run(refit=True)
    assert len(result.trials) == 3 and len(binning_calls) == 1
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= persisted_before


def test_histograms_from_many_tasks_are_aggregated_on_executors(
    spark, always_binned, monkeypatch
):
    settings = Settings(depth=3, iterations=2)
    with training_set(generate_feature_rows(spark, 3000), REGRESSOR) as training:
        driver_agg_scores = (
            training.fit(settings).score(training.vectors, []).toPandas()
        )
        monkeypatch.setattr(binned, "FETCHED_TASKS", 1)
        monkeypatch.setattr(
            binned, "expand", lambda *_: pytest.fail("fetched task by task")
        )
        executor_agg_scores = (
            training.fit(settings).score(training.vectors, []).toPandas()
        )
    assert np.abs(executor_agg_scores.values - driver_agg_scores.values).max() < 1e-12


@pytest.mark.parametrize("count", [1, 600])
def test_constant_target_produces_trees_without_splits(spark, always_binned, count):
    features_df = (
        generate_feature_rows(spark, count)
        .drop("log_return")
        .selectExpr("*", "0.1d AS log_return")
    )
    model = fit_model(features_df, REGRESSOR, Settings(iterations=2))
    assert model.trees.totalNumNodes == 2 and model.final_loss(features_df) < 1e-12


def test_fit_raises_on_infinite_feature(spark, always_binned):
    features_df = (
        generate_feature_rows(spark, 50)
        .drop("volume")
        .selectExpr("*", "double('inf') AS volume")
    )
    with pytest.raises(Exception, match="must be finite"):
        fit_model(features_df, REGRESSOR)


def test_bins_array_rows_across_batch_boundaries():
    record_batch = pa.record_batch(
        {"values": [[n, -n, n / 2] for n in map(float, range(5))]}
    )
    batches = [
        record_batch.slice(0, 1),
        record_batch.slice(1, 0),
        record_batch.slice(1, 2),
        record_batch.slice(3),
    ]
    binned_batches = bin_batches([np.array([1.0, 3.0]), np.array([-2.0])], 3, batches)
    blocks = [
        as_block(False, [*batch.to_pylist()[0].values()]) for batch in binned_batches
    ]
    assert [(bins.tolist(), targets.tolist()) for _, bins, targets, _ in blocks] == [
        ([[0, 0, 1], [1, 1, 0]], [0, 0.5, 1]),
        ([[1, 2], [0, 0]], [1.5, 2]),
    ]
