from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from barcast import Scope
from barcast.models.boosting import BoostedModel, Settings, fit_model
from barcast.models.encoding import TICKER_CODE, SMOOTHING_ROWS, with_ordered_codes
from barcast.models.store import load_release
from barcast.models.tasks import CLASSIFIER, REGRESSOR
from barcast.models.tracking import RunLog
from barcast.operators.datasets import filter_training_rows, filter_validation_rows
from barcast.plans import (
    diagnostics,
    diagnostics_sql,
    fitting,
    inputs_sql,
    serving,
    serving_sql,
)
from barcast.plans.inputs import learning_rows
from barcast.sources.schemas import DAILY_BARS
from barcast.sources.scratch import create_local_df
from tests import odd_tables
from tests.support import assert_same_rows, run_sql, make_daily_bars, write_tables

SMALL_MODEL_SETTINGS = Settings(iterations=2, depth=3)


@pytest.fixture(params=["sample", "planted"])
def learnable_dir(request, spark, sample_dir, tmp_path):
    """Return a data directory with a learnable signal: the sample, or dirty autocorrelated bars."""
    if request.param == "sample":
        return sample_dir
    return write_tables(tmp_path, odd_tables.generate_autocorrelated_bars())


def load_feature_rows(data_dir):
    return run_sql(data_dir, inputs_sql.SPLIT_ROWS).to_pandas()


def split_train_validation(pdf):
    return pdf[pdf.split == "train"], pdf[pdf.split == "validation"]


def assert_ranked(forecast):
    sorted_rows = sorted(
        forecast, key=lambda r: (-r.predicted_change_pct, r.p_high_volatility, r.ticker)
    )
    assert [row["rank"] for row in sorted_rows] == list(range(1, len(forecast) + 1))
    assert all(
        np.isfinite(r.predicted_change_pct) and 0 <= r.p_high_volatility <= 1
        for r in sorted_rows
    )


def get_served_keys(data_dir):
    rows = run_sql(data_dir, serving_sql.RANKED_FORECAST).to_pylist()
    return sorted((row["ticker"], row["bar_date"]) for row in rows)


def test_regressor_beats_mean_and_persistence_baselines_on_held_out_rows(
    spark, learnable_dir
):
    predictions_pdf = fitting.fit_regressor(spark, learnable_dir).toPandas()
    features_pdf = load_feature_rows(learnable_dir)
    assert (
        len(predictions_pdf) == len(features_pdf)
        and np.isfinite(predictions_pdf.predicted_log_return).all()
    )
    train_pdf, validation_pdf = split_train_validation(
        predictions_pdf.merge(features_pdf[["ticker", "bar_date", "lag_1"]])
    )
    assert set(validation_pdf.ticker) - set(train_pdf.ticker)
    for split_pdf in (train_pdf, validation_pdf):
        errors = split_pdf.predicted_log_return - split_pdf.log_return
        assert (errors**2).mean() < (
            (split_pdf.log_return - train_pdf.log_return.mean()) ** 2
        ).mean()
        assert (
            errors.abs().mean() < (split_pdf.lag_1 - split_pdf.log_return).abs().mean()
        )


def test_classifier_beats_majority_baseline_on_held_out_rows(spark, learnable_dir):
    predictions_pdf = fitting.fit_classifier(spark, learnable_dir).toPandas()
    assert predictions_pdf.p_high_volatility.between(0, 1).all()
    assert (
        predictions_pdf.predicted_class == (predictions_pdf.p_high_volatility > 0.5)
    ).all()
    for split_pdf in split_train_validation(predictions_pdf):
        actual = split_pdf.high_volatility
        predicted = split_pdf.predicted_class
        assert (actual == predicted).mean() > 1 - actual.mean()
        assert 2 * (actual * predicted).sum() / (actual.sum() + predicted.sum()) > 0.4


def test_validation_bars_do_not_leak_into_training(spark, odd_dir, tmp_path):
    train_bars = run_sql(
        odd_dir, "FROM daily_bars WHERE bar_date < DATE '2025-06-01'"
    ).to_pylist()
    train_only_dir = write_tables(
        tmp_path, {DAILY_BARS: [tuple(bar.values()) for bar in train_bars]}
    )
    actual_df = filter_training_rows(
        fitting.fit_regressor(spark, odd_dir, settings=SMALL_MODEL_SETTINGS)
    )
    expected_df = fitting.fit_regressor(
        spark, train_only_dir, settings=SMALL_MODEL_SETTINGS
    )
    assert_same_rows(actual_df.toArrow(), expected_df.toArrow())


def test_ordered_target_encoding_uses_only_earlier_rows(spark):
    rows = [
        ("A", date(2024, 1, day), target)
        for day, target in ((1, 3.0), (2, 5.0), (3, 99.0))
    ]
    train_df = create_local_df(spark, rows, "ticker string, bar_date date, y double")
    encodings = [
        row[TICKER_CODE]
        for row in with_ordered_codes(train_df, "y", 1.0).orderBy("bar_date").collect()
    ]
    assert encodings == pytest.approx(
        [0, 2 / (1 + SMOOTHING_ROWS), 6 / (2 + SMOOTHING_ROWS)]
    )


def test_model_learns_high_cardinality_ticker_feature(spark):
    train_df = spark.range(200 * 40).selectExpr(
        "concat('T', id % 200) AS ticker",
        "date_add(DATE '2024-01-01', int(id DIV 200)) AS bar_date",
        "int(pmod(xxhash64(id % 200), 2)) AS high_volatility",
        *(
            f"sin(id * {i + 1}) AS {name}"
            for i, name in enumerate(CLASSIFIER.numeric_features)
        ),
    )
    model = fit_model(train_df, CLASSIFIER, SMALL_MODEL_SETTINGS)
    assert model.predict(train_df).where("predicted_class <> high_volatility").isEmpty()
    unseen_ticker_df = model.predict(train_df.withColumn("ticker", F.lit("NEW")))
    assert (
        unseen_ticker_df.where("p_high_volatility BETWEEN 0 AND 1").count() == 200 * 40
    )


def test_fitting_without_training_rows_fails(spark, empty_dir):
    with pytest.raises(ValueError, match="no training rows"):
        fitting.fit_classifier(spark, empty_dir)


def test_importances_are_ranked_percentages(spark, sample_dir):
    importances_pdf = fitting.feature_importance(
        spark, sample_dir, settings=SMALL_MODEL_SETTINGS
    ).toPandas()
    for task in (REGRESSOR, CLASSIFIER):
        ranked_pdf = importances_pdf[
            importances_pdf.model_name == task.name
        ].sort_values("rank")
        assert sorted(ranked_pdf.feature) == sorted(task.features)
        assert ranked_pdf.importance.sum() == pytest.approx(100)
        assert (
            ranked_pdf.importance.is_monotonic_decreasing
            and ranked_pdf.importance.min() >= 0
        )


def test_loss_curves_decrease_and_end_at_final_loss(spark, odd_dir):
    curves_pdf = fitting.fitted_loss_curves(
        spark, odd_dir, settings=Settings(iterations=5)
    ).toPandas()
    train_pdf, _ = split_train_validation(load_feature_rows(odd_dir))
    for task in (REGRESSOR, CLASSIFIER):
        curve_pdf = curves_pdf[curves_pdf.model_name == task.name].sort_values(
            "iteration"
        )
        assert list(curve_pdf.iteration) == list(range(5))
        assert set(zip(curve_pdf.metric, curve_pdf.train_rows)) == {
            (task.loss, len(train_pdf))
        }
        assert (
            curve_pdf.loss.iloc[0]
            > curve_pdf.loss.iloc[-1]
            == pytest.approx(curve_pdf.final_loss.iloc[0])
        )


def test_fitted_classifier_reports_match_predictions(spark, odd_dir):
    predictions_pdf = fitting.fit_classifier(
        spark, odd_dir, settings=SMALL_MODEL_SETTINGS
    ).toPandas()
    counts = predictions_pdf.groupby(
        ["split", "high_volatility", "predicted_class"]
    ).size()
    accuracy = (
        (predictions_pdf.high_volatility == predictions_pdf.predicted_class)
        .groupby(predictions_pdf.split)
        .mean()
    )
    cells = fitting.fitted_confusion_matrix(
        spark, odd_dir, settings=SMALL_MODEL_SETTINGS
    ).collect()
    assert len(cells) == 8 and all(
        cell.pairs == counts.get(cell[:3], 0) for cell in cells
    )
    for job in (fitting.fitted_classification_report, fitting.fitted_model_metrics):
        rows = job(spark, odd_dir, settings=SMALL_MODEL_SETTINGS).collect()
        assert {row.split: row.accuracy for row in rows} == pytest.approx(
            accuracy.to_dict()
        )


def test_scorecard_matches_baselines_and_is_logged_with_models(
    spark, sample_dir, tmp_path
):
    tracking_dir = str(tmp_path)
    [scorecard] = fitting.model_scorecard(
        spark, sample_dir, Scope(), SMALL_MODEL_SETTINGS, tracking_dir
    ).collect()
    [persistence] = run_sql(
        sample_dir, diagnostics_sql.PERSISTENCE_BASELINE
    ).to_pylist()
    [majority] = run_sql(sample_dir, diagnostics_sql.MAJORITY_BASELINE).to_pylist()
    baselines = {
        name: value
        for name, value in (persistence | majority).items()
        if name in scorecard
    }
    assert len(baselines) == 5 and {
        name: scorecard[name] for name in baselines
    } == pytest.approx(baselines)
    assert scorecard.improvement_pct == pytest.approx(
        100 * (1 - scorecard.val_mae / scorecard.naive_mae)
    )
    assert (
        scorecard.val_rmse >= scorecard.val_mae
        and scorecard.improvement_pct > 0
        and scorecard.f1 > scorecard.naive_f1
    )

    runs = {
        run.run_name: run
        for run in RunLog(spark, tracking_dir).read("baseline").collect()
    }
    for task, metric_names in fitting.SCORECARD_METRICS.items():
        assert runs[task.name].metrics == {
            name: scorecard[name] for name in metric_names
        }
        saved_model = BoostedModel.load(
            spark, runs[task.name].params["model_path"], task
        )
        assert saved_model.trees.getNumTrees == int(
            runs[task.name].params["iterations"]
        )


def test_backtest_trains_each_month_on_earlier_data(spark, odd_dir):
    scope = Scope(cutoff=date(2025, 10, 1))
    monthly_results = fitting.walk_forward_backtest(
        spark, odd_dir, scope, SMALL_MODEL_SETTINGS
    ).collect()
    assert [row.month_start.month for row in monthly_results] == [10, 11, 12]

    december_scope = Scope(cutoff=date(2025, 12, 1))
    train_pdf, december_pdf = split_train_validation(
        fitting.fit_regressor(
            spark, odd_dir, december_scope, SMALL_MODEL_SETTINGS
        ).toPandas()
    )
    mae = (december_pdf.predicted_log_return - december_pdf.log_return).abs().mean()
    assert monthly_results[-1][1:4] == pytest.approx(
        (len(train_pdf), len(december_pdf), mae)
    )


def test_forecast_from_saved_models_matches_in_memory_forecast(
    spark, odd_dir, tmp_path
):
    in_memory_df = fitting.train_then_forecast(
        spark, odd_dir, Scope(), SMALL_MODEL_SETTINGS, str(tmp_path)
    )
    rows = in_memory_df.collect()
    assert sorted(row[:2] for row in rows) == get_served_keys(odd_dir)
    assert all(row.same_after_load for row in rows)
    assert_ranked(rows)
    served_df = serving.forecast(spark, odd_dir, model_dir=str(tmp_path))
    assert_same_rows(
        served_df.toArrow(), in_memory_df.drop("same_after_load").toArrow()
    )


def test_saved_models_can_be_evaluated_and_explained(spark, odd_dir, tmp_path):
    fitting.fit_and_save(spark, odd_dir, str(tmp_path), settings=SMALL_MODEL_SETTINGS)
    job_args = (spark, odd_dir, Scope(), str(tmp_path))
    rmse_by_split = {
        row.split: row.rmse
        for row in diagnostics.saved_model_metrics(*job_args).collect()
    }
    final_points = (
        diagnostics.rmse_curve(*job_args)
        .where("iteration = 1")
        .drop("iteration")
        .collect()
    )
    assert dict(final_points) == pytest.approx(rmse_by_split)
    assert diagnostics.early_stopping(*job_args).count() == 2
    assert diagnostics.shapley_summary(*job_args).count() == len(REGRESSOR.features)


def test_models_without_splits_have_zero_contributions_and_importances(spark, tmp_path):
    constant_price_dir = write_tables(
        tmp_path, {DAILY_BARS: make_daily_bars("PEG", [1.0] * 40, date(2025, 5, 1))}
    )
    shapley_rows = fitting.explain_fitted_regressor(
        spark, constant_price_dir, settings=SMALL_MODEL_SETTINGS
    ).collect()
    assert len(shapley_rows) == 9 * len(REGRESSOR.features) and {
        row[3:] for row in shapley_rows
    } == {(0, 0, 0)}
    importances = fitting.feature_importance(
        spark, constant_price_dir, settings=SMALL_MODEL_SETTINGS
    ).collect()
    assert len(importances) == 19 and {row.importance for row in importances} == {0}


def test_next_day_forecast(spark, odd_dir):
    rows = fitting.next_day_forecast(
        spark, odd_dir, settings=SMALL_MODEL_SETTINGS
    ).collect()
    assert sorted(row[:2] for row in rows) == get_served_keys(odd_dir)
    assert all(row.target_date == row.bar_date + timedelta(1) for row in rows)
    assert_ranked(rows)


def test_next_day_models_train_on_next_day_targets(spark, tmp_path):
    # The close alternately doubles and halves, and has just doubled on the forecast date.
    alternating_bars = make_daily_bars("A", [1.0, 2.0] * 190, date(2025, 1, 1))
    data_dir = write_tables(tmp_path, {DAILY_BARS: alternating_bars})
    [row] = fitting.next_day_forecast(
        spark, data_dir, settings=SMALL_MODEL_SETTINGS
    ).collect()
    assert (row.bar_date, row.predicted_change_pct) == (
        alternating_bars[-1][1],
        pytest.approx(-50),
    )


def test_crash_between_saves_leaves_previous_release_intact(
    spark, odd_dir, tmp_path, monkeypatch
):
    model_dir = write_tables(tmp_path, odd_tables.models())
    original_save = BoostedModel.save
    forecast_before = serving.forecast(spark, odd_dir, model_dir=model_dir).toArrow()

    def fail_on_classifier_save(model, path):
        if model.task.is_classifier:
            raise RuntimeError("crashed")
        original_save(model, path)

    monkeypatch.setattr(BoostedModel, "save", fail_on_classifier_save)
    with pytest.raises(RuntimeError, match="crashed"):
        fitting.fit_and_save(spark, odd_dir, model_dir, settings=SMALL_MODEL_SETTINGS)
    assert (
        load_release(spark, model_dir).threshold
        == load_release(spark, odd_dir).threshold
    )
    assert_same_rows(
        serving.forecast(spark, odd_dir, model_dir=model_dir).toArrow(), forecast_before
    )


def test_full_size_regressor_uses_lags_beats_mean_and_has_additive_contributions(
    spark, large_dir
):
    dataset_df = learning_rows(spark, large_dir, Scope(), REGRESSOR)
    model = fit_model(filter_training_rows(dataset_df), REGRESSOR)
    gains = {row.feature: row.gain for row in model.gains().collect()}
    assert model.trees.getNumTrees == 100 and gains["lag_1"] > 0 and gains["lag_7"] > 0

    train_pdf, validation_pdf = split_train_validation(
        model.predict(dataset_df).toPandas()
    )
    errors = validation_pdf.predicted_log_return - validation_pdf.log_return
    assert len(train_pdf) > 50_000
    assert (errors**2).mean() < (
        (validation_pdf.log_return - train_pdf.log_return.mean()) ** 2
    ).mean()

    group_cols = ["ticker", "bar_date", "predicted_log_return"]
    shapley_df = model.explainer().explain(
        model.predict(filter_validation_rows(dataset_df)), group_cols
    )
    additivity_error = (
        F.sum("contribution") + F.first("base_value") - F.col("predicted_log_return")
    )
    assert (
        shapley_df.groupBy(*group_cols)
        .agg(F.abs(additivity_error).alias("gap"))
        .agg(F.max("gap"))
        .first()[0]
        < 1e-12
    )


def test_backtest_beats_naive_baseline_every_month(spark, large_dir):
    monthly_results = fitting.walk_forward_backtest(
        spark, large_dir, settings=SMALL_MODEL_SETTINGS
    ).collect()
    assert len(monthly_results) == 7 and all(
        row.improvement_pct > 0 for row in monthly_results
    )
