"""Tests for the fitting jobs on the binned training path used for large tables."""

from collections import Counter
from dataclasses import replace
from threading import Event

import pytest
from pyspark import cloudpickle
from pyspark.ml.util import JavaMLReader
from pyspark.ml.wrapper import JavaPredictionModel

from barcast.models import boosting
from barcast.models.boosting import Settings, fit_model, training_set
from barcast.models.histograms import add_trees, compact, histograms
from barcast.models.tasks import CLASSIFIER, REGRESSOR
from barcast.models.tracking import RunLog
from barcast.operators.datasets import filter_training_rows, with_split
from barcast.operators.volatility import LabelledDataset
from barcast.plans import fitting
from barcast.scope import Scope
from tests.test_binned import generate_feature_rows

SMALL_MODEL_SETTINGS = Settings(learning_rate=0.3, depth=3, iterations=3)


@pytest.fixture(autouse=True)
def rows(spark, monkeypatch):
    df = with_split(generate_feature_rows(spark, 2400), Scope().cutoff)
    monkeypatch.setattr(boosting, "BINNED_FROM_ROWS", 1)
    monkeypatch.setattr(fitting, "learning_rows", lambda *_: df)
    monkeypatch.setattr(fitting, "staged_rows", lambda *_: LabelledDataset(df, 0.5))
    return df


@pytest.fixture
def only_in_batches(monkeypatch):
    monkeypatch.setattr(
        JavaPredictionModel, "transform", lambda *_: pytest.fail("row by row")
    )


def test_scorecard_saves_and_scores_models_concurrently(spark, monkeypatch, tmp_path):
    save_started = Event()
    save = fitting.save_model
    score = fitting.holdout_scores

    def score_after_save_starts(*args):
        assert save_started.wait(20)
        return score(*args)

    monkeypatch.setattr(
        fitting, "save_model", lambda *args: save_started.set() or save(*args)
    )
    monkeypatch.setattr(fitting, "holdout_scores", score_after_save_starts)
    [scorecard] = fitting.model_scorecard(
        spark, "unread", Scope(), SMALL_MODEL_SETTINGS, str(tmp_path)
    ).collect()
    logged = {
        run.run_name: run.metrics
        for run in RunLog(spark, str(tmp_path)).read().collect()
    }
    assert (logged["regressor"]["val_mae"], logged["classifier"]["f1"]) == (
        scorecard.val_mae,
        scorecard.f1,
    )


def test_metrics_pass_features_to_each_model_as_one_array_column(
    spark, only_in_batches, capsys
):
    metrics_df = fitting.fitted_model_metrics(
        spark, "unread", settings=SMALL_MODEL_SETTINGS
    )
    metrics_df.explain()
    assert capsys.readouterr().out.count("tree_sum(array(") == 2
    assert dict(row[:2] for row in metrics_df.collect()) == {
        "train": 620,
        "validation": 1780,
    }


def test_task_functions_are_not_repickled_per_tree_level(rows, monkeypatch):
    pickled_ids = []
    original_reducer = cloudpickle.Pickler.reducer_override

    def recording_reducer(pickler, obj):
        pickled_ids.append(id(obj))
        return original_reducer(pickler, obj)

    with training_set(rows, REGRESSOR) as training:
        monkeypatch.setattr(cloudpickle.Pickler, "reducer_override", recording_reducer)
        training.fit(SMALL_MODEL_SETTINGS)
    assert (
        pickled_ids
        and max(pickled_ids.count(id(f)) for f in (add_trees, compact, histograms)) <= 1
    )


@pytest.fixture
def mllib_cells(rows):
    """Count rows by split, true class and the class predicted by the equivalent MLlib model."""
    model = fit_model(filter_training_rows(rows), CLASSIFIER, SMALL_MODEL_SETTINGS)
    scored_df = replace(model, fitted=model.trees).predict(rows)
    return Counter(
        scored_df.select("split", "high_volatility", "predicted_class").collect()
    )


def test_confusion_matrix_uses_batch_scoring(spark, mllib_cells, only_in_batches):
    cells = fitting.fitted_confusion_matrix(
        spark, "unread", settings=SMALL_MODEL_SETTINGS
    ).collect()
    assert (
        len(cells) == 8
        and Counter({cell[:3]: cell.pairs for cell in cells}) == mllib_cells
    )


def test_contributions_sum_to_prediction_without_loading_model_from_disk(
    spark, monkeypatch
):
    monkeypatch.setattr(
        JavaMLReader, "load", lambda *_: pytest.fail("went through files")
    )
    pdf = fitting.explain_fitted_regressor(
        spark, "unread", settings=SMALL_MODEL_SETTINGS
    ).toPandas()
    totals = (
        pdf.groupby(["ticker", "bar_date"]).contribution.transform("sum")
        + pdf.base_value
    )
    assert (
        len(pdf) == 17_800 and (totals - pdf.predicted_log_return).abs().max() < 1e-12
    )


def test_classification_report_uses_batch_scoring(spark, mllib_cells, only_in_batches):
    report_df = fitting.fitted_classification_report(
        spark, "unread", settings=SMALL_MODEL_SETTINGS
    )
    [positive_class] = report_df.where("split = 'validation' AND entry = '1'").collect()
    tp, fn, fp = (mllib_cells["validation", *cell] for cell in [(1, 1), (1, 0), (0, 1)])
    assert (positive_class.support, positive_class.f1) == (
        tp + fn,
        2 * tp / (2 * tp + fp + fn),
    )
