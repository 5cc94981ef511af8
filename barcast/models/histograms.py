"""Executor-side NumPy kernels for gradient boosting on blocks of binned training rows.

A block is a tuple of fit ID, bin indices (features x rows), targets and the fit's current scores.
A block with no fit ID is shared by all fits, and a block with no bins reuses those of the previous
block. After the first tree, classification blocks store the odds of each row's true class instead
of scores. The root of a tree is node 1, and the children of node n are 2n and 2n + 1.
"""

import gc
import sys
from collections.abc import Collection, Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Above the number of objects a task creates, but below the number a worker's imports create.
_LARGE_OBJECT_COUNT = 10_000
_RETAINED_BYTES = 30 << 20
# Accumulate features in pairs as long as their joint histogram fits in a CPU core's cache.
_PAIRED_CELLS = 1 << 14
# Below this batch size, call overhead dominates scoring time.
_SCORED_ROWS = 100_000

Block = tuple[int | None, np.ndarray | None, np.ndarray, np.ndarray | float]
# Internal node ID -> (feature index, inclusive upper bin or value of the left branch).
Splits = Mapping[int, tuple[int, float]]
# A tree's splits and the score increment for each leaf.
BoostingStep = tuple[Splits, Mapping[int, float]]
# Fit ID -> (splits of the tree being grown, IDs of the nodes that need histograms).
HistogramRequests = Mapping[int, tuple[Splits, Sequence[int]]]


def bin_batches(
    borders: Sequence[np.ndarray], block_rows: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Bin ``[*features, target]`` rows and pack about ``block_rows`` into each binary record."""
    for columns in _concat_batches((batch.column(0) for batch in batches), block_rows):
        if not np.isfinite(columns).all():
            raise ValueError("features and targets must be finite numbers")
        *features, targets = columns
        bins = np.zeros((len(features), len(targets)), np.uint8)
        for feature_bins, values, feature_borders in zip(bins, features, borders):
            for border in feature_borders:
                feature_bins += (values > border).view(np.uint8)
        yield pa.record_batch(
            {"bins": [bins.tobytes()], "targets": [targets.tobytes()]}
        )


def as_block(is_classifier: bool, packed: Sequence[bytes]) -> Block:
    """Unpack a :func:`bin_batches` record into an unscored block; class labels become -1 and 1."""
    bins = np.frombuffer(packed[0], np.uint8)
    targets = np.frombuffer(packed[1])
    if is_classifier:
        targets = (2 * targets - 1).astype(np.int8)
    return None, bins.reshape(-1, len(targets)), targets, 0.0


def to_column_arrays(batches: Iterable[pa.ListArray]) -> Iterator[np.ndarray]:
    """Combine Arrow list batches into larger (columns x rows) arrays, rejecting nulls and NaNs."""
    for columns in _concat_batches(batches, _SCORED_ROWS):
        if np.isnan(columns).any():
            raise ValueError("features and targets must not be null or NaN")
        yield columns


def iter_staged_scores(
    steps: Sequence[BoostingStep], columns: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield cumulative scores after each tree. The same array is updated in place."""
    scores = np.zeros(columns.shape[1])
    router = _TreeRouter(columns)
    for splits, leaf_values in steps:
        scores += np.take(
            [0.0, *leaf_values.values()], router.places(splits, leaf_values)
        )
        yield scores


def add_trees(
    steps: Mapping[int, Sequence[BoostingStep]], blocks: Iterable[Block]
) -> Iterator[Block]:
    """Apply new trees to each fit's blocks. Regression targets are replaced by their residuals."""
    _init_worker()
    prev_router = None
    for fit_id, router, targets, scores in _iter_fit_blocks(steps, blocks):
        if targets.dtype == np.int8:
            scores = _update_odds(
                steps[fit_id], router, targets, scores if np.ndim(scores) else 1.0
            )
        else:
            for splits, leaf_values in steps[fit_id]:
                scores = scores + np.take(
                    [0.0, *leaf_values.values()], router.places(splits, leaf_values)
                )
            targets, scores = targets - scores, 0.0
        yield fit_id, None if router is prev_router else router.columns, targets, scores
        prev_router = router


def histograms(
    width: int, is_logistic: bool, wanted: HistogramRequests, blocks: Iterable[Block]
) -> Iterator[np.ndarray]:
    """Aggregate blocks into one array of counts and residual sums by requested node, feature and bin.

    ``width`` is the maximum number of bins per feature. A row's residual is half the negative
    gradient of its log loss if ``is_logistic``, or of its squared error otherwise.
    """
    _init_worker()
    hists_by_fit = {}
    for fit_id, router, targets, scores in _iter_fit_blocks(wanted, blocks):
        (splits, node_ids), bins, node_idx = wanted[fit_id], router.columns, np.uint8(0)
        if fit_id not in hists_by_fit:
            hists_by_fit[fit_id] = _allocate_histograms(len(node_ids), len(bins), width)
        if splits:
            node_idx = router.places(splits, node_ids)
            row_idx = np.flatnonzero(node_idx > 0)
            node_idx = node_idx.take(row_idx) - 1
            bins = bins.take(row_idx, axis=1, mode="clip")
            targets = targets.take(row_idx)
            scores = scores.take(row_idx) if np.ndim(scores) else scores
        if is_logistic:
            residuals = 2 * targets / (1 + scores)
        else:
            residuals = targets - scores
        _accumulate_histograms(hists_by_fit[fit_id], node_idx, bins, residuals)
    if hists_by_fit:
        totals = np.concatenate(
            [_to_feature_histograms(hists_by_fit[fit_id]) for fit_id in wanted]
        )
        yield np.stack([totals.imag, totals.real], axis=1)


def compact(totals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Compress histograms by downcasting counts and keeping sums only for non-empty bins."""
    counts, sums = totals.swapaxes(0, 1)
    return counts.astype(np.min_scalar_type(int(counts.max()))), sums[counts > 0]


def expand(counts: np.ndarray, nonempty_sums: np.ndarray) -> np.ndarray:
    """Restore dense histograms from the output of :func:`compact`."""
    sums = np.zeros(counts.shape)
    sums[counts > 0] = nonempty_sums
    return np.stack([counts, sums], axis=1)


def _init_worker() -> None:
    """Tune garbage collection and memory allocation in a new worker for many short tasks.

    Workers run GC after each task, and scanning imported modules takes longer than a tree level.
    Freeing one large array also makes the allocator retain smaller allocations for the next block.
    """
    if len(gc.get_objects()) > _LARGE_OBJECT_COUNT:
        gc.freeze()
        np.empty(_RETAINED_BYTES, np.uint8)


def _concat_batches(
    batches: Iterable[pa.ListArray], chunk_size: int
) -> Iterator[np.ndarray]:
    """Rebatch equal-length lists into (columns x ~``chunk_size``) arrays; nulls become NaN."""
    _init_worker()
    buffer, row_count = [], 0
    for batch in filter(len, batches):
        buffer.append(np.asarray(batch.flatten()).reshape(len(batch), -1).T.copy())
        row_count += len(batch)
        if row_count >= chunk_size:
            yield np.concatenate(buffer, axis=1)
            buffer, row_count = [], 0
    if row_count:
        yield np.concatenate(buffer, axis=1)


def _iter_fit_blocks(fits: Collection[int], blocks: Iterable[Block]) -> Iterator[tuple]:
    """Yield ``(fit_id, router, targets, scores)`` for each block of the given fits."""
    router = None
    for block_fit_id, bins, targets, scores in blocks:
        router = router if bins is None else _TreeRouter(bins)
        yield from (
            (fit_id, router, targets, scores)
            for fit_id in fits
            if block_fit_id in (fit_id, None)
        )


def _allocate_histograms(n_nodes: int, n_features: int, width: int) -> list[np.ndarray]:
    """Allocate per-node histograms in feature order, each covering one feature or a pair."""
    n_pairs = n_features // 2 if n_nodes * width**2 <= _PAIRED_CELLS else 0
    shapes = [(n_nodes, width, width)] * n_pairs + [(n_nodes, width)] * (
        n_features - 2 * n_pairs
    )
    return [np.zeros(shape, complex) for shape in shapes]


def _accumulate_histograms(
    hists: Sequence[np.ndarray],
    node_idx: np.ndarray,
    bins: np.ndarray,
    residuals: np.ndarray,
) -> None:
    # Pack the residual (real part) and count (imaginary part) to accumulate both in one pass.
    increments = np.empty(len(residuals), complex)
    increments.real, increments.imag = residuals, 1
    node_idx = node_idx.astype(np.min_scalar_type(hists[0].size))
    feature_bins = iter(bins)
    for hist in hists:
        flat_idx = node_idx
        for width in hist.shape[1:]:
            flat_idx = flat_idx * width + next(feature_bins)
        np.add.at(hist.reshape(-1), flat_idx, increments)


def _to_feature_histograms(hists: Sequence[np.ndarray]) -> np.ndarray:
    """Marginalise joint histograms and stack all features into a (node, feature, bin) array."""
    marginals = []
    for hist in hists:
        marginals += [hist] if hist.ndim == 2 else [hist.sum(axis=2), hist.sum(axis=1)]
    return np.stack(marginals, axis=1)


class _TreeRouter:
    """Routes a block's rows through trees using bitmasks, evaluating each distinct split once."""

    def __init__(self, columns: np.ndarray):
        self.columns = columns
        self._size = columns.shape[1]
        self._sides: dict[tuple[int, float], tuple[np.ndarray, np.ndarray]] = {}

    def places(self, splits: Splits, leaf_ids: Collection[int]) -> np.ndarray:
        """Return the 1-based index in ``leaf_ids`` of each row's leaf, or 0 if it is not listed."""
        node_masks = {1: np.full((self._size + 7) // 8, 0xFF, np.uint8)}
        bit_planes = [
            np.zeros_like(node_masks[1]) for _ in range(len(leaf_ids).bit_length())
        ]
        for index, leaf_id in enumerate(leaf_ids, 1):
            row_mask = self._reaching(leaf_id, splits, node_masks)
            for bit in range(index.bit_length()):
                if index >> bit & 1:
                    bit_planes[bit] |= row_mask
        leaf_idx = np.zeros(self._size, np.min_scalar_type(len(leaf_ids)))
        for bit_plane in reversed(bit_planes):
            leaf_idx += leaf_idx
            leaf_idx += np.unpackbits(bit_plane, count=self._size)
        return leaf_idx

    def _reaching(
        self, node_id: int, splits: Splits, node_masks: dict[int, np.ndarray]
    ) -> np.ndarray:
        if node_id not in node_masks:
            feature_idx, threshold = split = splits[node_id // 2]
            if split not in self._sides:
                right_mask = np.packbits(self.columns[feature_idx] > threshold)
                self._sides[split] = ~right_mask, right_mask
            parent_mask = self._reaching(node_id // 2, splits, node_masks)
            node_masks[node_id] = parent_mask & self._sides[split][node_id % 2]
        return node_masks[node_id]


def _update_odds(
    steps: Sequence[BoostingStep],
    router: _TreeRouter,
    labels: np.ndarray,
    odds: np.ndarray | float,
) -> np.ndarray:
    """Apply new trees to each row's true-class odds, exponentiating per leaf instead of per row."""
    is_positive = (labels > 0).view(np.uint8)
    for splits, leaf_values in steps:
        factors = np.exp(np.outer([0.0, *leaf_values.values()], [-2, 2]))
        leaf_idx = router.places(splits, leaf_values).astype(
            np.min_scalar_type(factors.size)
        )
        odds = odds * factors.take(leaf_idx + leaf_idx + is_positive)
    return odds
