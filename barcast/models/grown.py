"""Tree ensembles from large fits, with Arrow batch scoring and lazy conversion to MLlib.

MLlib assembles vectors, traverses trees row by row and can only import trees from files. Fits that
only need scoring, such as hyperparameter search trials, skip that overhead.
"""

import json
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.models.histograms import BoostingStep, to_column_arrays, iter_staged_scores
from barcast.models.kernels import sum_losses_by_stage
from barcast.sources.scratch import scratch_folder, create_local_df

Estimator = GBTRegressor | GBTClassifier
MLlibTrees = GBTRegressionModel | GBTClassificationModel

_WEIGHTS_DDL = "_1 int, _2 string, _3 double"
_NODES_DDL = (
    "treeID int, nodeData struct<id int, prediction double, impurity double, "
    "impurityStats array<double>, rawCount bigint, gain double, leftChild int, rightChild int, "
    "split struct<featureIndex int, leftCategoriesOrThreshold array<double>, numCategories int>>"
)


class Node(NamedTuple):
    """A node's training row count, mean residual and split gain (variance reduction)."""

    rows: int
    mean: float
    gain: float = 0.0


@dataclass
class Tree:
    """A tree's nodes and internal node splits, both keyed by node ID."""

    nodes: dict[int, Node] = field(default_factory=dict)
    splits: dict[int, tuple[int, int]] = field(default_factory=dict)

    def step(self, learning_rate: float) -> BoostingStep:
        """Convert to a boosting step, scaling each leaf's mean residual by ``learning_rate``."""
        leaf_ids = self.nodes.keys() - self.splits.keys()
        return self.splits, {
            leaf: learning_rate * self.nodes[leaf].mean for leaf in leaf_ids
        }


def as_array(col_names: Sequence[str]) -> Column:
    """Pack columns into one double array, which Spark sends to Python faster than many columns."""
    return F.array(*(F.col(name).cast("double") for name in col_names)).alias("values")


@dataclass(frozen=True)
class GrownTrees:
    """Trees trained with an estimator's parameters, and the bin borders their splits refer to."""

    spark: SparkSession
    estimator: Estimator
    borders: Sequence[np.ndarray]
    trees: Sequence[Tree]

    @property
    def is_classifier(self) -> bool:
        return isinstance(self.estimator, GBTClassifier)

    @property
    def weights(self) -> list[float]:
        """The MLlib weight of each tree in :meth:`node_table`."""
        return [
            self.estimator.getStepSize() if i else 1.0 for i in range(len(self.trees))
        ]

    def score(self, input_cols: Sequence[str]) -> Column:
        """Return the sum of all tree outputs, which for a classifier is half the log odds."""
        steps = self._steps()

        @F.arrow_udf("double")
        def tree_sum(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for columns in to_column_arrays(batches):
                *_, scores = np.zeros(columns.shape[1]), *iter_staged_scores(
                    steps, columns
                )
                yield pa.array(scores)

        return tree_sum(as_array(input_cols))

    def mean_losses(
        self, df: DataFrame, input_cols: Sequence[str], target_col: str
    ) -> list[float]:
        """Return the mean log loss (classifier) or MSE after each tree; NaN for empty input."""
        steps = self._steps()
        is_classifier = self.is_classifier

        def sum_losses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            totals, row_count = np.zeros(len(steps)), 0
            for columns in to_column_arrays(batch.column(0) for batch in batches):
                stages = iter_staged_scores(steps, columns)
                if is_classifier:
                    stages = (2 * scores for scores in stages)
                totals += sum_losses_by_stage(stages, columns[-1], is_classifier)
                row_count += columns.shape[1]
            tree_ids = np.arange(len(steps))
            row_counts = np.full(len(steps), row_count)
            yield pa.record_batch(
                {"tree": tree_ids, "total": totals, "rows": row_counts}
            )

        input_df = df.select(as_array([*input_cols, target_col]))
        by_tree = input_df.mapInArrow(
            sum_losses, "tree bigint, total double, rows bigint"
        ).groupBy("tree")
        loss_df = by_tree.agg(
            F.expr("coalesce(try_divide(sum(total), sum(rows)), double('nan'))")
        )
        return [loss for _, loss in sorted(loss_df.collect())]

    def node_table(self) -> DataFrame:
        """Return nodes in MLlib's format. Trees after the first store gradients (2x residuals)."""
        nodes = [
            (tree_id, node)
            for tree_id, tree in enumerate(self.trees)
            for node in self._saved_nodes(tree, 2 if tree_id else 1)
        ]
        return create_local_df(self.spark, nodes, _NODES_DDL)

    @cached_property
    def mllib(self) -> MLlibTrees:
        """The equivalent MLlib model, built by writing and loading MLlib's persistence format."""
        spark, estimator = self.spark, self.estimator
        model_cls = GBTClassificationModel if self.is_classifier else GBTRegressionModel
        metadata = {
            "class": f"{model_cls.__module__}.{model_cls.__name__}".replace(
                "pyspark", "org.apache.spark"
            ),
            "timestamp": 0,
            "sparkVersion": spark.version,
            "uid": estimator.uid,
            "paramMap": {
                param.name: value
                for param, value in estimator.extractParamMap().items()
            },
            "defaultParamMap": {},
            "numFeatures": len(self.borders),
            "numTrees": len(self.trees),
        }
        tree_class = "org.apache.spark.ml.regression.DecisionTreeRegressionModel"
        tree_metadata = json.dumps(metadata | {"class": tree_class, "paramMap": {}})
        weights = [
            (tree_id, tree_metadata, weight)
            for tree_id, weight in enumerate(self.weights)
        ]
        outputs = [
            (
                "metadata",
                "text",
                create_local_df(spark, [(json.dumps(metadata),)], "value string"),
            ),
            ("treesMetadata", "parquet", create_local_df(spark, weights, _WEIGHTS_DDL)),
            ("data", "parquet", self.node_table()),
        ]
        with scratch_folder(spark) as temp_dir:
            for subdir, file_format, df in outputs:
                df.coalesce(1).write.save(f"{temp_dir}/{subdir}", file_format)
            return model_cls.load(temp_dir)

    def _steps(self) -> list[BoostingStep]:
        """Convert the trees to boosting steps that split on thresholds instead of bin indices."""
        steps = []
        borders = [feature_borders.tolist() for feature_borders in self.borders]
        for tree_id, (tree, weight) in enumerate(zip(self.trees, self.weights)):
            splits, leaf_values = tree.step(2 * weight if tree_id else weight)
            steps.append(
                (
                    {n: (f, borders[f][bin_idx]) for n, (f, bin_idx) in splits.items()},
                    leaf_values,
                )
            )
        return steps

    def _saved_nodes(self, tree: Tree, scale: int) -> Iterator[tuple]:
        """Yield a tree's ``nodeData`` rows. Impurities are NaN because no split depends on them."""
        mllib_ids = {
            node_id: mllib_id for mllib_id, node_id in enumerate(sorted(tree.nodes))
        }
        for node_id, mllib_id in mllib_ids.items():
            count, mean, gain = tree.nodes[node_id]
            fields = (
                mllib_id,
                scale * mean,
                math.nan,
                [count, scale * mean * count, math.nan],
                count,
            )
            if node_id in tree.splits:
                feature_idx, bin_idx = tree.splits[node_id]
                split = (feature_idx, [self.borders[feature_idx][bin_idx]], -1)
                yield *fields, scale**2 * gain, mllib_ids[2 * node_id], mllib_ids[
                    2 * node_id + 1
                ], split
            else:
                yield *fields, -1.0, -1, -1, (-1, [], -1)
