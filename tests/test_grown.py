"""Compare scoring with trees from binned training against the equivalent MLlib model."""

import math
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.util import JavaMLReader

from barcast.models import boosting
from barcast.models.boosting import Settings, fit_model
from barcast.models.search import (
    SearchBudget,
    HyperparameterSearch,
    compute_validation_score,
)
from barcast.models.tasks import CLASSIFIER, REGRESSOR, TASKS
from barcast.models.tracking import RunLog
from barcast.operators.datasets import with_split
from barcast.scope import Scope
from tests.test_binned import generate_feature_rows


@pytest.fixture(autouse=True)
def always_binned(monkeypatch):
    monkeypatch.setattr(boosting, "BINNED_FROM_ROWS", 1)


def test_search_and_refit_do_not_load_models_from_disk(spark, monkeypatch, tmp_path):
    df = with_split(generate_feature_rows(spark, 1200), Scope().cutoff)
    budget = SearchBudget(trials=3, min_iterations=2, max_iterations=2)
    with monkeypatch.context() as patch:
        patch.setattr(
            JavaMLReader, "load", lambda *_: pytest.fail("went through files")
        )
        result = HyperparameterSearch(
            df, CLASSIFIER, budget, RunLog(spark, str(tmp_path))
        ).run(refit=True)
    assert len(result.trials) == 3 and result.model.training_curve.count() == 2
    mllib_model = replace(result.model, fitted=result.model.trees)
    assert compute_validation_score(mllib_model, df) == result.best.score


@pytest.mark.parametrize("task", TASKS)
def test_predictions_and_losses_match_mllib(spark, task):
    model = fit_model(generate_feature_rows(spark, 2400), task, Settings(0.3, 4, 3, 5))
    models = model, replace(model, fitted=model.trees)
    # Use more rows than a task scores in one batch, mostly for tickers unseen in training.
    df = generate_feature_rows(spark, 210_000)
    actual, expected = (m.predict(df).toArrow().to_pandas() for m in models)
    assert actual.dtypes.equals(expected.dtypes) and len(actual) == 210_000
    actual, expected = (
        pdf.set_index(["ticker", "bar_date"]) for pdf in (actual, expected)
    )
    assert np.abs((actual - expected).values).max() < 1e-12
    assert model.losses(df) == pytest.approx(models[1].losses(df), rel=1e-11)


def test_empty_input_returns_no_scores_and_null_feature_raises(spark):
    df = generate_feature_rows(spark, 600)
    model = fit_model(df, REGRESSOR, Settings(depth=1, iterations=1))
    empty_df = df.where("volume < 0")
    assert model.predict(empty_df).collect() == [] and math.isnan(
        *model.losses(empty_df)
    )
    with pytest.raises(Exception, match="must not be null"):
        model.predict(
            df.drop("volume").selectExpr("*", "double(null) AS volume")
        ).collect()
