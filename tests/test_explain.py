"""Tests for Shapley values, checked against a brute-force computation over all coalitions."""

import math
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from barcast.models.boosting import Settings, fit_model
from barcast.models.encoding import TICKER_CODE, with_codes
from barcast.models.kernels import (
    FeatureBatch,
    Condition,
    ShapleyCalculator,
    Leaf,
    SymmetricTree,
)
from barcast.models.store import load_model
from barcast.models.tasks import REGRESSOR
from barcast.operators.datasets import filter_training_rows, filter_validation_rows
from barcast.plans import diagnostics, fitting
from barcast.plans.inputs import load_complete_rows, learning_rows
from barcast.scope import Scope
from tests.support import run_sql

FEATURES = REGRESSOR.features
KEY = ["ticker", "bar_date"]


def compute_exact_shapley(value_fn):
    """Return the exact Shapley value of each feature and the base value (the empty coalition's)."""
    n = len(FEATURES)
    coalitions = [
        frozenset(subset)
        for size in range(n + 1)
        for subset in combinations(FEATURES, size)
    ]
    payoffs = {coalition: value_fn(coalition) for coalition in coalitions}
    shapley_values = {
        feature: sum(
            (payoffs[coalition | {feature}] - payoffs[coalition])
            / (n * math.comb(n - 1, len(coalition)))
            for coalition in coalitions
            if feature not in coalition
        )
        for feature in FEATURES
    }
    return shapley_values, payoffs[frozenset()]


def compute_stored_tree_expectation(tree, row, coalition, level=0, leaf=0):
    if level == len(tree["splits"]):
        return tree["leaf_values"][leaf]
    split = tree["splits"][level]
    branches = (leaf, leaf + 2**level)
    if split["feature"] in coalition:
        value = row[split["feature"]]
        condition_met = (
            value in split["tickers"]
            if split["border"] is None
            else value > split["border"]
        )
        return compute_stored_tree_expectation(
            tree, row, coalition, level + 1, branches[condition_met]
        )
    weights = [
        sum(tree["leaf_weights"][branch :: 2 ** (level + 1)]) for branch in branches
    ]
    expectations = [
        compute_stored_tree_expectation(tree, row, coalition, level + 1, branch)
        for branch in branches
    ]
    return (
        np.dot(weights, expectations) / sum(weights)
        if sum(weights)
        else sum(expectations) / 2
    )


def compute_fitted_tree_expectation(nodes, node, inputs, coalition):
    if node.leftChild < 0:
        return node.prediction
    left = nodes[node.treeID, node.leftChild]
    right = nodes[node.treeID, node.rightChild]
    if FEATURES[node.split.featureIndex] in coalition:
        goes_left = (
            inputs[node.split.featureIndex] <= node.split.leftCategoriesOrThreshold[0]
        )
        return compute_fitted_tree_expectation(
            nodes, left if goes_left else right, inputs, coalition
        )
    weighted_values = [
        c.rawCount * compute_fitted_tree_expectation(nodes, c, inputs, coalition)
        for c in (left, right)
    ]
    return sum(weighted_values) / node.rawCount


def assert_shapley_values_match(shapley_pdf, row, value_fn):
    expected, base_value = compute_exact_shapley(value_fn)
    bar_pdf = shapley_pdf[
        (shapley_pdf.ticker == row.ticker) & (shapley_pdf.bar_date == row.bar_date)
    ]
    assert dict(zip(bar_pdf.feature, bar_pdf.contribution)) == pytest.approx(
        expected, abs=1e-13
    )
    assert list(bar_pdf.base_value) == pytest.approx(
        [base_value] * len(FEATURES), abs=1e-13
    )


def test_saved_model_shapley_values_match_brute_force(spark, odd_dir):
    trees = run_sql(
        odd_dir, "FROM model_trees WHERE model_name = 'regressor'"
    ).to_pylist()
    shapley_pdf = diagnostics.shapley_values(spark, odd_dir).toPandas()
    rows = (
        filter_validation_rows(load_complete_rows(spark, odd_dir, Scope()))
        .orderBy(*KEY)
        .collect()
    )
    assert len(shapley_pdf) == len(FEATURES) * len(rows)
    assert (shapley_pdf.contribution[shapley_pdf.feature == "lag_14"] == 0).all()
    for row in rows[:: len(rows) // 5]:
        assert_shapley_values_match(
            shapley_pdf,
            row,
            lambda coalition: 0.001
            + sum(compute_stored_tree_expectation(t, row, coalition) for t in trees),
        )


def test_fitted_model_shapley_values_match_brute_force(spark, odd_dir, tmp_path):
    dataset_df = learning_rows(spark, odd_dir, Scope(), REGRESSOR)
    model = fit_model(
        filter_training_rows(dataset_df), REGRESSOR, Settings(depth=5, iterations=2)
    )
    model.save(str(tmp_path))
    nodes_df = spark.read.parquet(f"{tmp_path}/trees/data").select(
        "treeID", "nodeData.*"
    )
    nodes = {(node.treeID, node.id): node for node in nodes_df.collect()}
    roots = [
        (nodes[tree_id, 0], weight)
        for tree_id, weight in enumerate(model.trees.treeWeights)
    ]
    shapley_pdf = (
        model.explainer().explain(filter_validation_rows(dataset_df)).toPandas()
    )
    for row in (
        with_codes(filter_validation_rows(dataset_df), model.codes)
        .orderBy(*KEY)
        .collect()[::250]
    ):
        inputs = [row[name] for name in (TICKER_CODE, *REGRESSOR.numeric_features)]
        assert_shapley_values_match(
            shapley_pdf,
            row,
            lambda coalition: sum(
                w * compute_fitted_tree_expectation(nodes, r, inputs, coalition)
                for r, w in roots
            ),
        )


def test_max_depth_tree_contributions_sum_to_prediction():
    rng = np.random.default_rng(0)
    conditions = tuple(Condition(name, above=0.0) for name in FEATURES)
    tree = SymmetricTree(conditions, rng.normal(size=1024), rng.integers(0, 3, 1024))
    batch = FeatureBatch({name: pa.array(rng.normal(size=50)) for name in FEATURES})
    totals = tree.worths()[0, 0] + ShapleyCalculator([tree], FEATURES)(batch).sum(
        axis=0
    )
    assert totals == pytest.approx(tree.values[batch.pattern(conditions)], abs=1e-12)


def test_lookup_tables_are_cached_up_to_memory_limit(monkeypatch):
    calls, original_worths = [], SymmetricTree.worths
    monkeypatch.setattr(
        SymmetricTree,
        "worths",
        lambda tree: calls.append(tree) or original_worths(tree),
    )
    tree = SymmetricTree(
        (Condition("lag_1", above=0.0),), np.array([1.0, 3.0]), np.array([1, 1])
    )
    calculator = ShapleyCalculator([tree] * 3, ["lag_1"], kept_bytes=32)
    for _ in range(5):
        assert calculator(FeatureBatch({"lag_1": pa.array([-1.0, 1.0])})).tolist() == [
            [-3, 3]
        ]
    assert len(calls) == 2 + 5


def test_adjacent_leaves_share_one_lookup(monkeypatch):
    rng = np.random.default_rng(0)
    names = ["lag_1", "lag_7"]
    first_split, second_split = (
        [Condition(n, at_most=0.0), Condition(n, above=0.0)] for n in names
    )
    leaves = [
        Leaf((a, b), tuple(rng.random(2)), rng.normal())
        for a in first_split
        for b in second_split
    ]
    leaves = [
        Leaf((), (), 1.0),
        *leaves,
        Leaf((second_split[0], first_split[1]), (0.3, 0.6), 2.0),
    ]
    batch = FeatureBatch({name: pa.array(rng.normal(size=50)) for name in names})
    expected = sum(ShapleyCalculator([leaf], names)(batch) for leaf in leaves)
    lookups = []
    original_pattern = FeatureBatch.pattern
    monkeypatch.setattr(
        FeatureBatch,
        "pattern",
        lambda *args: lookups.append(args) or original_pattern(*args),
    )
    assert ShapleyCalculator(leaves, names)(batch) == pytest.approx(expected, abs=1e-12)
    assert len(lookups) == 1


def test_saved_model_contributions_sum_to_prediction_and_match_summary(
    spark, sample_dir
):
    shapley_pdf = diagnostics.shapley_values(spark, sample_dir).toPandas()
    totals = shapley_pdf.groupby(KEY).contribution.sum() + shapley_pdf.base_value[0]
    predictions_pdf = (
        diagnostics.score_returns(spark, sample_dir).toPandas().set_index(KEY)
    )
    assert (
        np.abs(predictions_pdf.predicted_log_return[totals.index] - totals).max()
        < 1e-12
    )

    summary = diagnostics.shapley_summary(spark, sample_dir).orderBy("rank").collect()
    means = [row.mean_abs_contribution for row in summary]
    assert len(summary) == len(FEATURES) and means == sorted(means, reverse=True)
    for row in summary:
        values = shapley_pdf.contribution[shapley_pdf.feature == row.feature]
        assert row[1:5] == pytest.approx(
            (len(values), values.abs().mean(), values.min(), values.max())
        )


def test_fitted_model_contributions_sum_to_prediction(spark, odd_dir):
    settings = Settings(iterations=3)
    shapley_pdf = fitting.explain_fitted_regressor(
        spark, odd_dir, settings=settings
    ).toPandas()
    by_bar = shapley_pdf.groupby(KEY)
    assert set(by_bar.size()) == {len(FEATURES)}
    errors = (
        by_bar.contribution.sum()
        + by_bar.base_value.first()
        - by_bar.predicted_log_return.first()
    )
    assert errors.abs().max() < 1e-12


def test_approx_summary_grows_sample_until_within_tolerance(spark, sample_dir):
    explainer = load_model(spark, sample_dir, REGRESSOR).explainer()
    features_df = load_complete_rows(spark, sample_dir, Scope())
    exact = {row.feature: row for row in explainer.summarise(features_df).collect()}
    estimates = explainer.estimate_summary(features_df, first_sample=40).collect()
    tolerance = 0.05 * max(row.mean_abs_contribution for row in exact.values())
    assert len(estimates) == len(exact)
    assert (
        explainer.estimate_summary(
            features_df.repartition(5), first_sample=40
        ).collect()
        == estimates
    )
    for row in estimates:
        assert row.row_count == exact[row.feature].row_count
        assert (
            abs(row.mean_abs_contribution - exact[row.feature].mean_abs_contribution)
            <= tolerance
        )


def test_approx_summary_is_exact_for_small_input(spark, odd_dir):
    exact = diagnostics.shapley_summary(spark, odd_dir).orderBy("rank").collect()
    estimates = (
        diagnostics.shapley_summary_approx(spark, odd_dir).orderBy("rank").collect()
    )
    assert [row[:2] for row in estimates] == [row[:2] for row in exact]
    assert [row[2] for row in estimates] == pytest.approx([row[2] for row in exact])


def test_directions_group_feature_values_by_contribution_sign(spark, odd_dir):
    inputs_pdf = load_complete_rows(spark, odd_dir, Scope()).toPandas()
    shapley_pdf = (
        diagnostics.shapley_values(spark, odd_dir).toPandas().merge(inputs_pdf)
    )
    directions_pdf = diagnostics.shapley_directions(spark, odd_dir).toPandas()
    assert list(directions_pdf.feature) == list(REGRESSOR.numeric_features)
    for feature, *actual in directions_pdf.itertuples(index=False):
        group_pdf = shapley_pdf[shapley_pdf.feature == feature]
        positive = group_pdf[feature][group_pdf.contribution > 0]
        negative = group_pdf[feature][group_pdf.contribution < 0]
        expected = [
            len(group_pdf),
            len(positive) / len(group_pdf),
            positive.mean(),
            negative.mean(),
        ]
        assert actual == pytest.approx(expected, nan_ok=True)


def test_empty_input_returns_empty_explanations(spark, empty_dir):
    assert diagnostics.shapley_values(spark, empty_dir).isEmpty()
    assert diagnostics.shapley_summary(spark, empty_dir).isEmpty()
    assert diagnostics.shapley_summary_approx(spark, empty_dir).isEmpty()
