"""Tests for batched fits, which share histogram passes over the same binned rows."""

from threading import Event

import numpy as np
import pytest

from barcast.models import binned, boosting
from barcast.models.binned import BinnedRows
from barcast.models.boosting import Settings, training_set
from barcast.models.histograms import add_trees, histograms
from barcast.models.search import SearchBudget, HyperparameterSearch
from barcast.models.tasks import REGRESSOR, TASKS
from barcast.models.tracking import RunLog
from barcast.operators.datasets import with_split
from barcast.scope import Scope
from tests.test_binned import generate_feature_rows


@pytest.fixture
def rows(spark, monkeypatch):
    monkeypatch.setattr(boosting, "BINNED_FROM_ROWS", 1)
    monkeypatch.setattr(binned, "BLOCK_ROWS", 1000)
    return with_split(generate_feature_rows(spark, 2400), Scope().cutoff)


def test_batch_pass_count_is_bounded_by_max_trial_depth(
    spark, rows, monkeypatch, tmp_path
):
    passes, original_count = [], BinnedRows._count
    monkeypatch.setattr(
        BinnedRows, "_count", lambda *args: passes.append(args) or original_count(*args)
    )
    budget = SearchBudget(trials=4, min_iterations=1, max_iterations=1)
    result = HyperparameterSearch(
        rows, REGRESSOR, budget, RunLog(spark, str(tmp_path))
    ).run()
    assert [trial.settings for trial in result.trials] == [
        *map(budget.propose, range(4))
    ]
    assert len(passes) <= max(trial.settings.depth for trial in result.trials)


@pytest.mark.parametrize("task", TASKS)
def test_batched_fits_match_individual_fits(rows, task):
    trial_settings = {4: Settings(0.3, 2, 5, 40), 7: Settings(0.1, 4, 2, 5)}
    with training_set(rows, task) as train_set:
        batched_models = train_set.fit_each(trial_settings, lambda _, fit: fit())
        for pair in zip(
            batched_models, map(train_set.fit, trial_settings.values()), strict=True
        ):
            batched_scores, individual_scores = (
                model.score(train_set.vectors, []).collect() for model in pair
            )
            assert batched_scores == individual_scores


def test_completed_fit_reaches_callback_before_longer_fit_fails(rows, monkeypatch):
    callback_done = Event()
    original_count = BinnedRows._count
    outcomes = []

    def fail_when_one_fit_remains(self, blocks, is_logistic, requests):
        if len(requests) == 1:
            callback_done.wait(120)
            raise RuntimeError("the cluster went away")
        return original_count(self, blocks, is_logistic, requests)

    def record_outcome(trial_id, fit):
        try:
            outcomes.append((trial_id, fit().trees.getNumTrees))
        except RuntimeError:
            outcomes.append((trial_id, None))
        callback_done.set()

    monkeypatch.setattr(BinnedRows, "_count", fail_when_one_fit_remains)
    trial_settings = {
        0: Settings(depth=1, iterations=3),
        1: Settings(depth=1, iterations=1),
    }
    with training_set(rows, REGRESSOR) as train_set, pytest.raises(
        RuntimeError, match="went away"
    ):
        train_set.fit_each(trial_settings, record_outcome)
    assert outcomes == [(1, 1), (0, None)]


def test_row_budget_limits_batch_size(rows, monkeypatch):
    batches = []
    monkeypatch.setattr(
        BinnedRows, "grow", lambda _, batch: batches.append([*batch]) or []
    )
    monkeypatch.setattr(boosting, "_room_for_rows", lambda _: 800)
    with training_set(rows, REGRESSOR) as train_set:
        train_set.fit_each(dict.fromkeys(range(5), Settings()), lambda *_: None)
    assert batches == [[0, 1], [2, 3], [4]]


@pytest.mark.parametrize("depth", [0, 1, 5, 6, 10])
def test_histograms_and_residuals_match_row_by_row_traversal(depth):
    rng = np.random.default_rng(depth)
    bins = rng.integers(0, 32, (9, 400), np.uint8)
    targets = rng.normal(size=400)
    splits = {node: (node % 9, 8 + node % 16) for node in range(1, 2**depth)}
    leaves = range(2**depth, 2 ** (depth + 1))
    nodes, leaf_ids = [*leaves[::-2]], []
    expected = np.zeros((len(nodes), 2, 9, 32))
    for row, target in zip(bins.T, targets):
        node = 1
        while node in splits:
            node = 2 * node + int(row[splits[node][0]] > splits[node][1])
        leaf_ids.append(node)
        if node in nodes:
            expected[nodes.index(node), :, range(9), row] += 1, target
    blocks = [(None, bins, targets, 0.0)]
    assert np.allclose(
        next(histograms(32, False, {0: (splits, nodes)}, blocks)), expected
    )
    [(_, _, residuals, _)] = add_trees(
        {0: [(splits, {leaf: leaf for leaf in leaves})]}, blocks
    )
    assert (residuals == targets - leaf_ids).all()


def test_shared_split_is_evaluated_once_across_nodes_and_fits():
    evaluated_thresholds = []

    class SpyArray(np.ndarray):
        def __gt__(self, threshold):
            evaluated_thresholds.append(threshold)
            return np.asarray(self) > threshold

    bins = np.random.default_rng(0).integers(0, 32, (2, 99), np.uint8)
    requests = dict.fromkeys(range(5), ({1: (0, 15), 2: (1, 7), 3: (1, 7)}, [5, 7]))
    [node_histograms] = histograms(
        32, False, requests, [(None, bins.view(SpyArray), np.ones(99), 0.0)]
    )
    expected_counts = np.bincount(bins[0, bins[1] > 7] > 15).tolist()
    assert node_histograms[:, 0, 0].sum(axis=-1).tolist() == expected_counts * 5
    assert sorted(evaluated_thresholds) == [7, 15]


def test_log_loss_residuals_compute_exp_per_leaf_not_per_row(monkeypatch):
    rng = np.random.default_rng(0)
    exp_input_sizes = []
    original_exp = np.exp
    bins = rng.integers(0, 2, (1, 500), np.uint8)
    labels = rng.choice(np.int8([-1, 1]), 500)
    leaf_values = rng.normal(0, 0.1, (1000, 2))
    residuals = (
        2 * labels / (1 + original_exp(2 * labels * leaf_values.sum(axis=0)[bins[0]]))
    )
    monkeypatch.setattr(
        np,
        "exp",
        lambda values: exp_input_sizes.append(values.size) or original_exp(values),
    )
    blocks = [(None, bins, labels, 0.0)]
    for left, right in leaf_values:
        blocks = [*add_trees({0: [({1: (0, 0)}, {2: left, 3: right})]}, blocks)]
    [node_histograms] = histograms(2, True, {0: ({}, [1])}, blocks)
    assert node_histograms[0, 1, 0] == pytest.approx(
        np.bincount(bins[0], residuals), rel=1e-12
    )
    assert max(exp_input_sizes) == 6
