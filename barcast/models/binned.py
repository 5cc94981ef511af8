"""Histogram-based gradient boosting for large training sets, cached at one byte per feature value.

Uses MLlib's algorithm, candidate thresholds, losses and split rules, so it produces the same trees.
MLlib stores each row as several objects and scans them all at every level of every tree. Here each
level is one aggregation over compact columnar blocks that covers only the smaller child of each
split; the larger child is derived from the parent by histogram subtraction (Ke et al., 2017). Fits
on the same rows can run in lockstep and share one aggregation per level.
"""

import math
import pickle
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.ml.classification import GBTClassifier
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.models.encoding import TICKER_CODE
from barcast.models.grown import Estimator, GrownTrees, Node, Tree, as_array
from barcast.models.histograms import (
    HistogramRequests,
    add_trees,
    as_block,
    bin_batches,
    compact,
    expand,
    histograms,
)
from barcast.models.tasks import Task
from barcast.sources.scratch import cached

# A block of this many rows fits in the CPU cache while its histograms are computed.
BLOCK_ROWS = 100_000
# Sample size MLlib uses to choose bin borders. Binning and histograms still use all rows.
BORDER_ROWS = 10_000
BINS = 32
# Above this many tasks, histograms are reduced on the executors before being collected.
FETCHED_TASKS = 16
# Gains within this relative tolerance are tied. Ties go to the first feature and border.
GAIN_TOLERANCE = 1e-10
# Left and right mean residuals within this relative tolerance differ only by rounding error.
MEAN_TOLERANCE = 1e-9

# Blocks are read at every level, and decompressing them would cost as much as aggregating them.
UNCOMPRESSED = StorageLevel.MEMORY_AND_DISK_DESER

# Maps each node ID to its row counts and residual sums by feature and bin.
LevelHistograms = dict[int, np.ndarray]


class _PickledFunction:
    """A function wrapper that serializes once and reuses the bytes when sent to executors."""

    def __init__(self, func: Callable):
        self._function = func
        self._bytes = cloudpickle.dumps(func)

    def __call__(self, *args):
        return self._function(*args)

    def __reduce__(self):
        return pickle.loads, (self._bytes,)


# Cached because every tree level sends the same code, and all cores sit idle while it is pickled.
_pickle_function = cache(_PickledFunction)


class _TreeBuilder:
    """Fit a tree to the residuals level by level, from histograms of the ``wanted`` nodes."""

    def __init__(self, estimator: Estimator, row_count: int):
        self.tree = Tree()
        self.wanted = [1]
        self._level = {}
        self._levels_left = estimator.getMaxDepth()
        self._fewest = max(1, estimator.getMinWeightFractionPerNode() * row_count)

    def add_level(self, node_hists: LevelHistograms) -> None:
        """Split the given nodes and their siblings. ``wanted`` is empty once the tree is done."""
        tree, self.wanted = self.tree, []
        if tree.nodes:
            siblings = {
                node ^ 1: self._level[node // 2] - hist
                for node, hist in node_hists.items()
            }
        else:
            siblings, tree.nodes[1] = {}, _node(*node_hists[1][:, 0].sum(axis=-1))
        if not self._levels_left:
            return
        self._level, self._levels_left = node_hists | siblings, self._levels_left - 1
        for node, gain, split, children in _best_splits(self._level, self._fewest):
            tree.splits[node] = split
            tree.nodes[node] = tree.nodes[node]._replace(gain=gain)
            tree.nodes[2 * node], tree.nodes[2 * node + 1] = left, right = children
            if self._levels_left and max(left.rows, right.rows) >= 2 * self._fewest:
                self.wanted.append(2 * node + (right.rows < left.rows))


@dataclass(frozen=True)
class BinnedRows:
    """Cached blocks of all training rows, with the bin borders for each feature."""

    spark: SparkSession
    row_count: int
    borders: Sequence[np.ndarray]
    blocks: RDD

    def fit(self, estimator: Estimator) -> GrownTrees:
        """Fit using the estimator's loss, step size, depth, tree count and minimum leaf size."""
        [(_, trees)] = self.grow({0: estimator})
        return GrownTrees(self.spark, estimator, self.borders, trees)

    def grow(
        self, estimators: Mapping[int, Estimator]
    ) -> Iterator[tuple[int, list[Tree]]]:
        """Fit same-type estimators in lockstep, yielding ``(fit_id, trees)`` as each finishes."""
        is_classifier = any(
            isinstance(est, GBTClassifier) for est in estimators.values()
        )
        max_iter = max(est.getMaxIter() for est in estimators.values())
        # At this interval, recompute scores from the previous snapshot to keep the lineage short.
        snapshot_interval = math.isqrt(max_iter)
        trees = {fit_id: [] for fit_id in estimators}
        steps = {fit_id: [] for fit_id in estimators}
        scored = {0: self.blocks}
        try:
            for iteration in range(max_iter):
                if iteration:
                    base = iteration - (
                        1 if iteration % snapshot_interval else snapshot_interval
                    )
                    new_steps = {fit_id: steps[fit_id][base:] for fit_id in trees}
                    rescore = partial(_pickle_function(add_trees), new_steps)
                    scored[iteration] = (
                        scored[base].mapPartitions(rescore).persist(UNCOMPRESSED)
                    )
                builders = {
                    fit_id: _TreeBuilder(estimators[fit_id], self.row_count)
                    for fit_id in trees
                }
                # The first tree fits the targets directly, with squared error and no shrinkage.
                self._finish(
                    builders, scored[iteration], is_classifier and iteration > 0
                )
                for fit_id, builder in builders.items():
                    learning_rate = (
                        2 * estimators[fit_id].getStepSize() if iteration else 1.0
                    )
                    trees[fit_id].append(builder.tree)
                    steps[fit_id].append(builder.tree.step(learning_rate))
                    if iteration + 1 == estimators[fit_id].getMaxIter():
                        yield fit_id, trees.pop(fit_id)
                for stale in scored.keys() - {
                    0,
                    iteration - iteration % snapshot_interval,
                    iteration,
                }:
                    scored.pop(stale).unpersist()
        finally:
            for stale in scored.keys() - {0}:
                scored[stale].unpersist()
        yield from trees.items()

    def _finish(
        self, builders: Mapping[int, _TreeBuilder], blocks: RDD, is_logistic: bool
    ) -> None:
        """Grow all trees to completion, sharing one pass over the rows per level."""
        while builders := {fit_id: b for fit_id, b in builders.items() if b.wanted}:
            requests = {
                fit_id: (b.tree.splits, b.wanted) for fit_id, b in builders.items()
            }
            node_hists = iter(self._count(blocks, is_logistic, requests))
            for builder in builders.values():
                builder.add_level({node: next(node_hists) for node in builder.wanted})

    def _count(
        self, blocks: RDD, is_logistic: bool, requests: HistogramRequests
    ) -> Sequence[np.ndarray]:
        """Aggregate the requested node histograms over all rows, in request order."""
        n_bins = max(map(len, self.borders)) + 1
        partials = blocks.mapPartitions(
            partial(_pickle_function(histograms), n_bins, is_logistic, requests)
        )
        if blocks.getNumPartitions() <= FETCHED_TASKS:
            return sum(
                expand(*part)
                for part in partials.map(_pickle_function(compact)).collect()
            )
        n_reducers = math.ceil(
            sum(len(nodes) for _, nodes in requests.values()) / FETCHED_TASKS
        )
        hists_by_index = (
            partials.flatMap(enumerate).reduceByKey(np.add, n_reducers).collectAsMap()
        )
        return [hists_by_index[index] for index in sorted(hists_by_index)]


@contextmanager
def binned_rows(
    encoded: DataFrame, task: Task, row_count: int, seed: int, tasks: int
) -> Iterator[BinnedRows]:
    """Bin ticker-encoded rows and cache them in ``tasks`` partitions for reuse across fits."""
    columns = (TICKER_CODE, *task.numeric_features, task.target)
    input_df = encoded.select([F.col(name).cast("double") for name in columns])
    fraction = min(1.0, BORDER_ROWS / row_count)
    bins = min(BINS, row_count)
    with ExitStack() as stack:
        with cached(input_df):
            *samples, _ = _sample_like_mllib(input_df, fraction, seed).toArrow().columns
            borders = [
                _compute_bin_borders(values.to_numpy(), fraction * row_count, bins)
                for values in samples
            ]
            blocks = _blocks(input_df, borders, row_count, tasks)
            blocks = blocks.map(partial(as_block, task.is_classifier))
            stack.callback(blocks.unpersist)
            blocks.persist(UNCOMPRESSED).count()
        yield BinnedRows(encoded.sparkSession, row_count, borders, blocks)


def _blocks(
    rows: DataFrame, borders: Sequence[np.ndarray], row_count: int, tasks: int
) -> RDD:
    """Pack rows into blocks and distribute them evenly across ``tasks`` partitions.

    Tasks downstream of this shuffle no longer carry the input query plan or report its metrics.
    """
    n_blocks = tasks * math.ceil(row_count / (tasks * BLOCK_ROWS))
    pack = partial(bin_batches, borders, math.ceil(row_count / n_blocks))
    packed = (
        rows.select(as_array(rows.columns))
        .mapInArrow(pack, "bins binary, targets binary")
        .rdd
    )
    stride = math.ceil(n_blocks / packed.getNumPartitions())
    indexed = packed.mapPartitionsWithIndex(
        lambda index, blocks: enumerate(blocks, index * stride)
    )
    return indexed.partitionBy(tasks, int).values()


def _sample_like_mllib(rows: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Reproduce MLlib's exact sample for this seed. ``DataFrame.sample`` picks different rows."""
    if fraction == 1:
        return rows
    spark = rows.sparkSession
    sample_seed = spark._jvm.org.apache.spark.util.random.XORShiftRandom(seed).nextInt()
    # Sampling depends only on row position, so convert just that column to Row objects.
    indexed_df = rows.withColumn("position", F.monotonically_increasing_id())
    positions = indexed_df.select("position")._jdf
    sample = positions.javaRDD().sample(False, fraction, sample_seed)
    sample_df = DataFrame(
        spark._jsparkSession.createDataFrame(sample, positions.schema()), spark
    )
    return indexed_df.join(F.broadcast(sample_df), "position", "left_semi").select(
        *rows.columns
    )


def _compute_bin_borders(
    sample: np.ndarray, expected_size: float, bins: int
) -> np.ndarray:
    """Compute roughly equal-frequency bin borders at the midpoints between sampled values.

    As in MLlib, a sample smaller than ``expected_size`` is treated as padded with zeros.
    """
    values, counts = np.unique(sample[sample != 0], return_counts=True)
    if (n_zeros := expected_size - counts.sum()) > 1e-6:
        idx = np.searchsorted(values, 0)
        values = np.insert(values, idx, 0)
        counts = np.insert(counts.astype(float), idx, n_zeros)
    midpoints = (values[:-1] + values[1:]) / 2
    if len(midpoints) < bins:
        return midpoints
    borders = []
    target_count = expected_size / bins
    cumulative = np.cumsum(counts).tolist()
    for border, current_count, next_count in zip(midpoints, cumulative, cumulative[1:]):
        if abs(current_count - target_count) < abs(next_count - target_count):
            borders.append(border)
            target_count += expected_size / bins
    return np.array(borders)


def _best_splits(
    level: LevelHistograms, min_leaf_rows: float
) -> Iterator[tuple[int, float, tuple[int, int], tuple[Node, Node]]]:
    """Yield each node's best positive-gain split as ``(node, gain, (feature, bin), children)``."""
    left = np.stack([*level.values()], axis=1).cumsum(axis=-1)
    right = left[..., -1:] - left
    with np.errstate(divide="ignore", invalid="ignore"):
        left_mean = left[1] / left[0]
        right_mean = right[1] / right[0]
        diff = np.abs(left_mean - right_mean)
        gains = left[0] * right[0] * np.square(diff / (left[0] + right[0]))
    valid = (np.minimum(left[0], right[0]) >= min_leaf_rows) & (
        diff > MEAN_TOLERANCE * np.abs(left_mean)
    )
    gains = np.where(valid, gains, 0).reshape(len(level), -1)
    best_gains = gains.max(axis=1)
    best_indices = np.argmax(
        gains >= best_gains[:, None] * (1 - GAIN_TOLERANCE), axis=1
    )
    splits = np.stack(np.divmod(best_indices, left.shape[-1]))
    stats = (
        side[:, np.arange(len(level)), *splits].T.tolist() for side in (left, right)
    )
    for node, gain, split, left_stats, right_stats in zip(
        level, best_gains.tolist(), splits.T.tolist(), *stats
    ):
        if gain > 0:
            yield node, gain, tuple(split), (_node(*left_stats), _node(*right_stats))


def _node(rows: float, total: float) -> Node:
    return Node(int(rows), float(total / rows))
