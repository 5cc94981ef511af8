"""Executor-side NumPy kernels for scoring and explaining Arrow batches.

A tree is represented as a few boolean conditions and a lookup table indexed by the bit pattern of
their results. Scoring or explaining a batch then takes a few vectorised comparisons and one lookup
per tree. In SQL, a hundred trees would generate a single method too large for the JVM to compile.
"""

import math
import sys
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Per-task cache limit for contribution tables; 100 trees of depth 6 use a sixth of it.
MAX_TABLE_CACHE_BYTES = 200 << 20
# Maximum number of distinct conditions across adjacent leaves that share a lookup table.
MAX_BUNDLE_CONDITIONS = 9


class Condition(NamedTuple):
    """Predicate that a feature is in ``among`` if set, or in ``(above, at_most]`` otherwise."""

    feature: str
    above: float = -math.inf
    at_most: float = math.inf
    among: tuple[str, ...] | None = None


class FeatureBatch:
    """A batch of feature columns that caches the result of each distinct condition."""

    def __init__(self, columns: Mapping[str, pa.Array]):
        self.size = len(next(iter(columns.values())))
        self._columns = columns
        self._answers: dict[Condition, np.ndarray] = {}

    def pattern(self, conditions: Sequence[Condition]) -> np.ndarray:
        """Return a bit pattern per row, with bit i set if condition i is true."""
        pattern = np.zeros(self.size, np.uint16)
        for condition in reversed(conditions):
            if condition not in self._answers:
                self._answers[condition] = self._test(condition).astype(np.uint16)
            pattern += pattern
            pattern += self._answers[condition]
        return pattern

    def _test(self, condition: Condition) -> np.ndarray:
        column = self._columns[condition.feature]
        if condition.among is not None:
            mask = pc.is_in(column, pa.array(condition.among, column.type))
            return mask.to_numpy(zero_copy_only=False)
        values = column.to_numpy(zero_copy_only=False)
        return (values > condition.above) & (values <= condition.at_most)


@dataclass(frozen=True)
class SymmetricTree:
    """A tree with one split per level, root first; a row's bit pattern is its leaf index."""

    conditions: tuple[Condition, ...]
    values: np.ndarray
    weights: np.ndarray

    def worths(self) -> np.ndarray:
        """Return the expected output by feature coalition (rows) and bit pattern (columns).

        Working bottom-up, each level gets a third branch holding the weighted mean of the other
        two. Splits on features outside the coalition take that branch.
        """
        depth = len(self.conditions)
        outputs = self.values.reshape([2] * depth, order="F")
        weights = self.weights.reshape([2] * depth, order="F").astype(float)
        for level in reversed(range(depth)):
            totals = weights.sum(axis=level, keepdims=True)
            fractions = np.divide(
                weights, totals, out=np.full_like(weights, 0.5), where=totals > 0
            )
            mean = (outputs * fractions).sum(axis=level, keepdims=True)
            outputs = np.concatenate([outputs, mean], axis=level)
            weights = totals
        features = get_term_features(self)
        coalitions, patterns = np.ogrid[: 2 ** len(features), : 2**depth]
        branches = [
            np.where(
                coalitions >> features.index(condition.feature) & 1,
                patterns >> level & 1,
                2,
            )
            for level, condition in enumerate(self.conditions)
        ]
        return outputs[tuple(branches)]


@dataclass(frozen=True)
class Leaf:
    """A leaf of an arbitrary binary tree, with one condition per feature on its decision path.

    ``shares`` holds the fraction of training rows that each feature's splits route along the path.
    """

    conditions: tuple[Condition, ...]
    shares: tuple[float, ...]
    value: float

    def worths(self) -> np.ndarray:
        """Return the leaf's term of the expected output, shaped as :meth:`SymmetricTree.worths`."""
        factors = [
            np.array([[share, share], [0.0, 1.0]]) for share in reversed(self.shares)
        ]
        return reduce(np.kron, factors, np.array([[self.value]]))


def get_term_features(term: SymmetricTree | Leaf) -> list[str]:
    """Return a term's distinct features; feature i corresponds to bit i of a coalition mask."""
    return list(dict.fromkeys(condition.feature for condition in term.conditions))


def staged_scores(
    bias: float, trees: Sequence[SymmetricTree], batch: FeatureBatch
) -> Iterator[np.ndarray]:
    """Yield raw scores after each tree. Rows that reach the same leaves get identical scores."""
    scores = np.full(batch.size, bias)
    for tree in trees:
        scores += tree.values.take(batch.pattern(tree.conditions))
        yield scores


def sum_losses_by_stage(
    stages: Iterator[np.ndarray], targets: np.ndarray, is_classifier: bool
) -> list[float]:
    """Return the total log loss or squared error for each stage's raw scores."""
    if not is_classifier:
        return [np.square(scores - targets).sum() for scores in stages]
    neg_signs = 1.0 - 2.0 * targets
    neg_margins = (neg_signs * scores for scores in stages)
    return [
        (np.maximum(m, 0) + np.log1p(np.exp(-np.abs(m)))).sum() for m in neg_margins
    ]


def compute_shapley_values(coalition_values: np.ndarray) -> np.ndarray:
    """Compute each feature's Shapley value from an array with one row per coalition."""
    n_features = len(coalition_values).bit_length() - 1
    is_member = np.arange(len(coalition_values)) >> np.arange(n_features)[:, None] & 1
    n_other_members = is_member.sum(axis=0) - is_member
    weights = np.array(
        [1 / (n_features * math.comb(n_features - 1, n)) for n in range(n_features)]
    )
    return (2 * is_member - 1) * weights[n_other_members] @ coalition_values


class ShapleyCalculator:
    """Computes exact Shapley values for an additive model by summing those of its terms.

    Each symmetric tree or bundle of adjacent leaves has a lookup table indexed by feature and bit
    pattern. Tables are cached across a task's batches, up to ``kept_bytes`` in total. Tables that
    do not fit are rebuilt for each batch.
    """

    def __init__(
        self,
        terms: Sequence[SymmetricTree | Leaf],
        features: Sequence[str],
        kept_bytes: int = MAX_TABLE_CACHE_BYTES,
    ):
        self._bundles = _bundles(terms)
        self._features = features
        self._room = kept_bytes
        self._tables: dict[int, tuple[list[int], np.ndarray]] = {}

    def __call__(self, batch: FeatureBatch) -> np.ndarray:
        """Return the batch's contributions as a (features x rows) array."""
        contributions = np.zeros((len(self._features), batch.size))
        for bundle_id, (conditions, _) in enumerate(self._bundles):
            pattern = batch.pattern(conditions).astype(np.intp)
            for feature_idx, lookup in zip(
                *self._tables.get(bundle_id) or self._build(bundle_id)
            ):
                contributions[feature_idx] += lookup.take(pattern)
        return contributions

    def _build(self, bundle_id: int) -> tuple[list[int], np.ndarray]:
        conditions, terms = self._bundles[bundle_id]
        features = list(dict.fromkeys(condition.feature for condition in conditions))
        pattern_bits = (
            np.arange(2 ** len(conditions)) >> np.arange(len(conditions))[:, None] & 1
        )
        table = np.zeros((len(features), pattern_bits.shape[1]))
        for term in terms:
            bit_indices = [conditions.index(condition) for condition in term.conditions]
            term_patterns = (1 << np.arange(len(bit_indices))) @ pattern_bits[
                bit_indices
            ]
            term_table = compute_shapley_values(term.worths())
            table[
                [features.index(name) for name in get_term_features(term)]
            ] += term_table[:, term_patterns]
        feature_indices = [self._features.index(name) for name in features]
        if table.nbytes <= self._room:
            self._room -= table.nbytes
            self._tables[bundle_id] = feature_indices, table
        return feature_indices, table


def _bundles(
    terms: Sequence[SymmetricTree | Leaf],
) -> list[tuple[list[Condition], list]]:
    """Group consecutive terms that share a lookup table into (distinct conditions, terms) pairs."""
    bundles = []
    for term in terms:
        can_merge = bundles and isinstance(term, Leaf)
        if (
            not can_merge
            or len({*bundles[-1][0], *term.conditions}) > MAX_BUNDLE_CONDITIONS
        ):
            bundles.append(([], []))
        conditions, bundle_terms = bundles[-1]
        conditions[:] = dict.fromkeys([*conditions, *term.conditions])
        bundle_terms.append(term)
    return bundles
