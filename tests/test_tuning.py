from collections import Counter
from dataclasses import asdict, astuple, replace
from datetime import date

import pytest

from barcast import Scope
from barcast.columns import LABEL
from barcast.models.boosting import Settings, TrainingSet
from barcast.models.search import DEFAULT_BUDGET, SearchBudget
from barcast.models.store import (
    THRESHOLD_ARTIFACT,
    get_latest_release_number,
    load_release,
    get_artifact_dir,
)
from barcast.models.tracking import RunLog
from barcast.operators import runs
from barcast.plans import (
    diagnostics,
    diagnostics_sql,
    experiments,
    features_sql,
    tuning,
)
from tests.support import run_sql

SMALL_BUDGET = SearchBudget(trials=3, min_iterations=1, max_iterations=2)


@pytest.fixture
def fits(monkeypatch):
    """Record the settings passed to each TrainingSet.fit call during the test."""
    calls, original_fit = [], TrainingSet.fit
    monkeypatch.setattr(
        TrainingSet, "fit", lambda self, s: calls.append(s) or original_fit(self, s)
    )
    return calls


def test_proposals_are_deterministic_distinct_and_in_range():
    proposals = [
        DEFAULT_BUDGET.propose(trial) for trial in range(DEFAULT_BUDGET.trials)
    ]
    assert len(set(proposals)) == 15
    assert proposals[:3] == [
        SearchBudget(trials=3).propose(trial) for trial in range(3)
    ]
    assert proposals[0] != SearchBudget(seed=1).propose(0)
    for settings in proposals:
        assert (
            0.01 <= settings.learning_rate <= 0.3 and 1 <= settings.leaf_penalty <= 10
        )
        assert settings.depth in range(4, 11) and settings.iterations in range(
            100, 1001
        )


def test_refinement_proposals_stay_near_best_settings_and_within_search_space():
    best_settings = Settings(
        learning_rate=0.3, depth=4, iterations=500, leaf_penalty=1.0
    )
    proposals = {
        DEFAULT_BUDGET.propose(trial, near=best_settings) for trial in range(200)
    }
    assert len(proposals) == 200 and {settings.depth for settings in proposals} == {
        4,
        5,
    }
    for settings in proposals:
        assert 0.25 < settings.learning_rate <= 0.3 and 1 <= settings.leaf_penalty < 2.4
        assert settings.iterations in range(365, 636)


def test_resumed_search_refines_best_exploration_trial(spark, odd_dir, tmp_path):
    budget = replace(SMALL_BUDGET, trials=4, exploring_trials=2)
    rows = tuning.resume_training(
        spark, odd_dir, str(tmp_path), Scope(), budget, 3
    ).collect()
    trial_settings = [
        Settings(**{name: row[name] for name in budget.space}) for row in rows
    ]
    best_settings = trial_settings[min((0, 1), key=lambda trial: rows[trial].mae)]
    assert [row.attempt for row in rows] == [1, 1, 1, 2]
    assert trial_settings == [
        budget.propose(trial, best_settings if trial >= 2 else None)
        for trial in range(4)
    ]


def test_training_logs_and_saves_models_and_retuning_replaces_regressor(
    spark, sample_dir, tmp_path
):
    model_dir = str(tmp_path)
    regressor, classifier = tuning.train_models(
        spark, sample_dir, model_dir, budget=SMALL_BUDGET
    ).collect()
    [baseline] = run_sql(sample_dir, diagnostics_sql.PERSISTENCE_BASELINE).to_pylist()
    [threshold] = run_sql(sample_dir, features_sql.VOLATILITY_THRESHOLD)[
        THRESHOLD_ARTIFACT
    ].to_pylist()
    assert regressor.best_score < baseline["naive_mae"] and classifier.best_score > 0.3
    assert (
        load_release(spark, model_dir).threshold
        == regressor[THRESHOLD_ARTIFACT]
        == pytest.approx(threshold)
    )

    runs_df = RunLog(spark, model_dir).read()
    best_trial_by_metric = {
        r.metric: r for r in experiments.best_trial(spark, model_dir, True).collect()
    }
    parent_runs = {
        row.run_id: row for row in runs_df.filter("parent_run_id IS NULL").collect()
    }
    for model in (regressor, classifier):
        best_trial = best_trial_by_metric[model.metric]
        assert model.validation_rows == baseline["validation_rows"]
        assert model.saved_score == pytest.approx(model.best_score, rel=0.02)
        assert (best_trial.scored_trials, best_trial.trial) == (
            model.trials,
            model.best_trial,
        )
        assert all(
            float(best_trial[name]) == model[name] for name in SMALL_BUDGET.space
        )
        assert parent_runs[best_trial.search_run_id].metrics == {
            f"best_{model.metric}": model.best_score
        }
    assert (
        experiments.search_progress(spark, model_dir, own_log=True).count()
        == 2 * SMALL_BUDGET.trials
    )
    audits = (
        runs.audit_search_trials(runs_df, SMALL_BUDGET.space, SMALL_BUDGET.trials)
        .drop("search_run_id")
        .collect()
    )
    assert audits == [("FINISHED", 3, 3, 0, 0)] * 2

    original_dir = get_artifact_dir(spark, model_dir, THRESHOLD_ARTIFACT)
    reseeded_budget = replace(SMALL_BUDGET, seed=1)
    [retuned] = tuning.retune_regressor(
        spark, sample_dir, model_dir, budget=reseeded_budget
    ).collect()
    artifacts = ("regressor", "classifier", THRESHOLD_ARTIFACT)
    assert [
        get_artifact_dir(spark, model_dir, name) == original_dir for name in artifacts
    ] == [False, True, True]
    assert retuned.val_mae == pytest.approx(retuned.best_val_mae, rel=0.02)
    assert retuned.val_mae < retuned.val_rmse
    assert retuned.naive_mae == pytest.approx(baseline["naive_mae"])


@pytest.mark.parametrize(
    ("job", "metric", "best"),
    [(tuning.tune_regressor, "mae", min), (tuning.tune_classifier, "f1", max)],
)
def test_search_reports_all_trials_and_flags_best(
    spark, odd_dir, tmp_path, fits, job, metric, best
):
    trials = job(spark, odd_dir, str(tmp_path), budget=SMALL_BUDGET).collect()
    assert [row.trial for row in trials] == [0, 1, 2]
    assert sorted(row[3:7] for row in trials) == sorted(map(astuple, fits))
    assert [row for row in trials if row.is_best] == [
        best(trials, key=lambda row: row[metric])
    ]


def test_resume_skips_finished_trials(spark, odd_dir, tmp_path, fits):
    args = (spark, odd_dir, str(tmp_path), Scope(), SMALL_BUDGET)
    first_result = tuning.resume_training(*args, stop_after=2).collect()
    assert [(row.trial, row.attempt) for row in first_result] == [
        (0, 1),
        (1, 1),
        (2, 2),
    ]
    assert len(fits) == SMALL_BUDGET.trials + 1

    logged_runs = RunLog(spark, str(tmp_path)).read().orderBy("run_id").collect()
    rerun_result = tuning.resume_training(*args).collect()
    assert rerun_result == first_result and len(fits) == SMALL_BUDGET.trials + 1
    assert get_latest_release_number(spark, str(tmp_path)) == 1
    assert (
        RunLog(spark, str(tmp_path)).read().orderBy("run_id").collect() == logged_runs
    )


def test_review_and_rerun_of_finished_training_do_not_refit(
    spark, odd_dir, tmp_path, fits
):
    model_dir = str(tmp_path)
    budget = SearchBudget(trials=1, min_iterations=3, max_iterations=3)
    review = tuning.review_trained_models(
        spark, odd_dir, model_dir, budget=budget
    ).collect()
    training_results = tuning.train_models(
        spark, odd_dir, model_dir, budget=budget
    ).collect()
    assert len(fits) == 4 and get_latest_release_number(spark, model_dir) == 1

    importance = diagnostics.saved_feature_importance(
        spark, odd_dir, model_dir
    ).collect()
    assert len(review) == 19 and sorted(row[:4] for row in review) == sorted(importance)
    shap_summary = diagnostics.shapley_summary(
        spark, odd_dir, model_dir=model_dir
    ).collect()
    expected = {
        ("regressor", row.feature): row.mean_abs_contribution for row in shap_summary
    }
    for row in review:
        assert row.mean_abs_contribution == pytest.approx(expected.get(row[:2]))
        assert (row.train_rows, row.validation_rows) == training_results[0][3:5]
        assert row.iterations == row.curve_points == 3
        assert row.last_loss == pytest.approx(row.loaded_loss)

    scored_df = diagnostics.score_volatility(spark, odd_dir, model_dir=model_dir)
    confusion_matrix = Counter(
        scored_df.filter("split = 'validation'")
        .select(LABEL, "predicted_class")
        .collect()
    )
    report = diagnostics.saved_classifier_report(
        spark, odd_dir, model_dir=model_dir
    ).collect()
    assert [row[2:4] for row in report[:2]] == [
        (confusion_matrix[label, 0], confusion_matrix[label, 1]) for label in (0, 1)
    ]
    with pytest.raises(FileNotFoundError, match="training curve"):
        diagnostics.review_models(spark, odd_dir, odd_dir)


def test_crashed_search_preserves_finished_trials(
    spark, odd_dir, tmp_path, monkeypatch
):
    original_fit = TrainingSet.fit

    def fail_in_trial_one(training_set, settings):
        if settings == SMALL_BUDGET.propose(1):
            raise RuntimeError("the cluster went away")
        return original_fit(training_set, settings)

    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(TrainingSet, "fit", fail_in_trial_one)
        tuning.tune_regressor(spark, odd_dir, str(tmp_path), budget=SMALL_BUDGET)
    run_log = RunLog(spark, str(tmp_path))
    [audit] = runs.audit_search_trials(
        run_log.read(), SMALL_BUDGET.space, SMALL_BUDGET.trials
    ).collect()
    assert (audit.status, audit.trials_left) == ("RUNNING", 1)
    assert [
        row.trial for row in run_log.read().filter("status = 'FAILED'").collect()
    ] == [1]

    tuning.tune_regressor(spark, odd_dir, str(tmp_path), budget=SMALL_BUDGET)
    trials = run_log.read().dropna(subset=["trial"]).orderBy("trial").collect()
    assert [row.params["attempt"] for row in trials] == ["1", "2", "1"]
    assert trials[1].params.keys() >= asdict(SMALL_BUDGET.propose(1)).keys()


def test_changed_data_starts_new_search(spark, odd_dir, tmp_path, fits):
    single_trial_budget = SearchBudget(trials=1, min_iterations=1, max_iterations=1)
    for cutoff in (date(2025, 6, 1), date(2025, 7, 1), date(2025, 6, 1)):
        tuning.tune_regressor(
            spark, odd_dir, str(tmp_path), Scope(cutoff=cutoff), single_trial_budget
        )
    assert len(fits) == 2


def test_search_requires_validation_rows(spark, odd_dir):
    with pytest.raises(ValueError, match="validation rows"):
        tuning.train_models(spark, odd_dir, scope=Scope(cutoff=date(2030, 1, 1)))
