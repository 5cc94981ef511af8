"""Distributed training of pooled gradient-boosted trees, persisted as MLlib models."""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import Future
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial
from itertools import batched
from operator import call

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from barcast.columns import BAR_KEY
from barcast.concurrency import ResourceBudget, Result, map_concurrently
from barcast.functions import metrics
from barcast.functions.numbers import above
from barcast.models.binned import BinnedRows, binned_rows
from barcast.models.encoding import (
    TICKER_CODE,
    CODES_DDL,
    ticker_codes,
    ticker_totals,
    with_codes,
    with_ordered_codes,
)
from barcast.models.explain import Explainer
from barcast.models.grown import Estimator, GrownTrees, MLlibTrees
from barcast.models.kernels import Condition, Leaf
from barcast.models.tasks import Task
from barcast.session import TaskRowLimits
from barcast.sources import files
from barcast.sources.scratch import (
    cached,
    scratch_folder,
    get_scratch_dir,
    create_local_df,
    materialize,
)

SEED = 7

# MLlib launches new tasks for every level of every tree, and caches rows as objects.
BOOSTING_TASK = TaskRowLimits(15_000, 2_000_000)

# Each fit caches its own copy of the data, so cap the total rows per core across concurrent fits.
FITTED_ROWS_PER_CORE = 500_000
_fit_row_budget = ResourceBudget()

# Row count at which the speedup from binned training outweighs Python task startup overhead.
BINNED_FROM_ROWS = 200_000
# A fit stores at most 54 bytes per binned row, so about this many use the memory of one MLlib row.
BINNED_ROWS_PER_ROW = 5
# Tasks process one block at a time. The upper limit corresponds to a 300 MB cached partition.
BINNED_TASK = TaskRowLimits(250_000, 16_000_000)
# Maximum number of fits in lockstep. They share the bins, so each extra fit needs half the memory.
LOCKSTEP_FITS = 10

# An explainer collects every node to the driver and sends every leaf to each task.
MAX_EXPLAINED_NODES = 1_000_000

LOSS_CURVE_DDL = "iteration int, metric string, loss double"


@dataclass(frozen=True)
class Settings:
    """Gradient boosting hyperparameters.

    Attributes:
        learning_rate: The fraction of the residual error that each additional tree corrects.
        depth: The maximum tree depth.
        iterations: The number of trees.
        leaf_penalty: The minimum leaf size, in thousandths of the training rows.
    """

    learning_rate: float = 0.05
    depth: int = 6
    iterations: int = 100
    leaf_penalty: float = 10.0


@dataclass(frozen=True)
class BoostedModel:
    """A fitted tree ensemble with its ticker codes and an optional ``training_curve``."""

    task: Task
    fitted: MLlibTrees | GrownTrees
    codes: DataFrame
    training_curve: DataFrame | None = None

    @property
    def trees(self) -> MLlibTrees:
        """The ensemble as an MLlib model."""
        return self.fitted.mllib if isinstance(self.fitted, GrownTrees) else self.fitted

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add ``predicted_log_return``, or ``p_high_volatility`` and ``predicted_class``."""
        encoded_df = with_codes(rows, self.codes)
        if not isinstance(self.fitted, GrownTrees):
            encoded_df = _with_feature_vector(encoded_df, self.task)
        return self.score(encoded_df, rows.columns)

    def score(self, encoded_df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Score already encoded rows, returning the ``keep`` columns and the predictions."""
        if isinstance(self.fitted, GrownTrees) and TICKER_CODE in encoded_df.columns:
            scored_df = encoded_df
            prediction = self.fitted.score(_input_columns(self.task))
            probability = 1 - 1 / (1 + F.exp(2 * prediction))
        else:
            scored_df = self.trees.transform(encoded_df)
            prediction = F.col("prediction")
            probability = vector_to_array(F.col("probability"))[1]
        if not self.task.is_classifier:
            return scored_df.select(*keep, prediction.alias("predicted_log_return"))
        scored_df = scored_df.select(*keep, probability.alias("p_high_volatility"))
        return scored_df.withColumn("predicted_class", above("p_high_volatility", 0.5))

    def losses(self, rows: DataFrame) -> list[float]:
        """Compute the task's loss after each boosting iteration in one pass over the rows."""
        encoded_df = with_codes(rows, self.codes)
        if isinstance(self.fitted, GrownTrees):
            means = self.fitted.mean_losses(
                encoded_df, _input_columns(self.task), self.task.target
            )
            return means if self.task.is_classifier else [*map(math.sqrt, means)]
        vectors_df = _with_feature_vector(encoded_df, self.task)
        if self.task.is_classifier:
            # MLlib defines its logistic loss as twice the standard log loss.
            return [loss / 2 for loss in self.trees.evaluateEachIteration(vectors_df)]
        return [
            math.sqrt(loss)
            for loss in self.trees.evaluateEachIteration(vectors_df, "squared")
        ]

    def with_training_curve(self, train: DataFrame) -> "BoostedModel":
        """Return a copy that includes the per-iteration training loss, saved with the model."""
        points = [
            (step, self.task.loss, loss) for step, loss in enumerate(self.losses(train))
        ]
        return replace(
            self,
            training_curve=create_local_df(train.sparkSession, points, LOSS_CURVE_DDL),
        )

    def final_loss(self, rows: DataFrame) -> float | None:
        """Compute the task's loss from the full model's predictions."""
        if self.task.is_classifier:
            loss = metrics.log_loss(self.task.target, "p_high_volatility")
        else:
            loss = metrics.rmse(self.task.target, "predicted_log_return")
        return self.predict(rows).agg(loss).first()[0]

    def gains(self) -> DataFrame:
        """Return feature importances as fractions of the total variance reduction."""
        importances = zip(
            self.task.features, self.trees.featureImportances.toArray().tolist()
        )
        rows = [
            (self.task.name, feature, importance) for feature, importance in importances
        ]
        ddl = "model_name string, feature string, gain double"
        return create_local_df(self.codes.sparkSession, rows, ddl)

    def loss_curve(self, rows: DataFrame) -> DataFrame:
        """Return the task's ``loss`` for each ``split`` and ``iteration``."""
        with cached(rows.select("split", self.task.target, *self.task.features)) as df:
            points = [
                (split, iteration, loss)
                for (split,) in df.select("split").distinct().collect()
                for iteration, loss in enumerate(
                    self.losses(df.filter(F.col("split") == split))
                )
            ]
        return create_local_df(
            rows.sparkSession, points, "split string, iteration int, loss double"
        )

    def explainer(self) -> Explainer:
        """Build an explainer for the raw score from tree nodes in MLlib's storage format."""
        if isinstance(self.fitted, GrownTrees):
            n_nodes, weights = (
                sum(len(tree.nodes) for tree in self.fitted.trees),
                self.fitted.weights,
            )
        else:
            n_nodes, weights = self.fitted.totalNumNodes, self.fitted.treeWeights
        if n_nodes > MAX_EXPLAINED_NODES:
            raise ValueError(
                f"the {self.task.name} has too many nodes to send to every task"
            )
        with self._node_table() as table:
            nodes_df = table.select("treeID", "nodeData.*")
            nodes = {(node.treeID, node.id): node for node in nodes_df.collect()}
        leaves = [
            replace(leaf, value=leaf.value * weight)
            for tree_id, weight in enumerate(weights)
            for leaf in _leaves(nodes, nodes[tree_id, 0], self.task.features, {})
        ]
        return Explainer(self.task.features, 0.0, leaves, self.codes)

    def save(self, path: str) -> None:
        """Write the trees, the ticker codes and any training curve into a new folder."""
        self.trees.save(f"{path}/trees")
        self.codes.write.parquet(f"{path}/ticker_codes")
        if self.training_curve is not None:
            self.training_curve.coalesce(1).write.parquet(f"{path}/training_curve")

    @classmethod
    def load(cls, spark: SparkSession, path: str, task: Task) -> "BoostedModel":
        """Load a model written by :meth:`save`."""
        model_cls = GBTClassificationModel if task.is_classifier else GBTRegressionModel
        codes_df = spark.read.schema(CODES_DDL).parquet(f"{path}/ticker_codes")
        curve_df = None
        if files.exists(spark, f"{path}/training_curve"):
            curve_df = spark.read.schema(LOSS_CURVE_DDL).parquet(
                f"{path}/training_curve"
            )
        return cls(task, model_cls.load(f"{path}/trees"), codes_df, curve_df)

    @contextmanager
    def _node_table(self) -> Iterator[DataFrame]:
        spark = self.codes.sparkSession
        if isinstance(self.fitted, GrownTrees):
            yield self.fitted.node_table()
        else:
            with scratch_folder(spark) as tmp_dir:
                self.fitted.save(f"{tmp_dir}/trees")
                yield spark.read.parquet(f"{tmp_dir}/trees/data")


# Blocks until the model is fitted and returns it, or raises the error that failed the fit.
Fit = Callable[[], BoostedModel]


@dataclass(frozen=True)
class TrainingSet:
    """Training data that is encoded and cached once, then reused across fits."""

    task: Task
    row_count: int
    vectors: DataFrame
    codes: DataFrame
    binned: BinnedRows | None = None

    def encode(self, rows: DataFrame) -> DataFrame:
        """Encode new rows as features and targets that any model fitted on this set can score."""
        encoded_df = with_codes(rows, self.codes)
        if self.binned:
            return encoded_df.select(*_input_columns(self.task), self.task.target)
        return _with_feature_vector(encoded_df, self.task).select(
            "features", self.task.target
        )

    def fit(self, settings: Settings) -> BoostedModel:
        """Fit on all rows, using squared error for regression and log loss for classification."""
        estimator = self._estimator(settings)
        capacity = _room_for_rows(self.vectors.sparkSession)
        if self.binned:
            with _fit_row_budget.take(self.row_count // BINNED_ROWS_PER_ROW, capacity):
                return BoostedModel(self.task, self.binned.fit(estimator), self.codes)
        with _fit_row_budget.take(self.row_count, capacity):
            return BoostedModel(self.task, estimator.fit(self.vectors), self.codes)

    def fit_each(
        self, trials: Mapping[int, Settings], callback: Callable[[int, Fit], Result]
    ) -> list[Result]:
        """Fit the trials concurrently and return ``callback(fit_id, fit)`` for each.

        Fits on binned rows run in lockstep, but each model is available as soon as it finishes.
        """
        spark = self.vectors.sparkSession
        if not self.binned:
            return map_concurrently(
                spark, lambda i: callback(i, partial(self.fit, trials[i])), trials
            )
        max_fits = 2 * BINNED_ROWS_PER_ROW * _room_for_rows(spark) // self.row_count - 1
        batches = batched(trials.items(), max(1, min(max_fits, LOCKSTEP_FITS)))
        return [
            result
            for batch in batches
            for result in self._fit_in_step(dict(batch), callback)
        ]

    def _fit_in_step(
        self, trials: Mapping[int, Settings], callback: Callable[[int, Fit], Result]
    ) -> list[Result]:
        spark = self.vectors.sparkSession
        estimators = {
            fit_id: self._estimator(settings) for fit_id, settings in trials.items()
        }
        futures = {fit_id: Future() for fit_id in trials}

        def train_all() -> None:
            reserved_rows = (
                self.row_count * (len(trials) + 1) // (2 * BINNED_ROWS_PER_ROW)
            )
            try:
                with _fit_row_budget.take(reserved_rows, _room_for_rows(spark)):
                    for fit_id, trees in self.binned.grow(estimators):
                        futures[fit_id].set_result(trees)
            except BaseException as error:
                for future in futures.values():
                    if not future.done():
                        future.set_exception(error)
                raise

        def await_model(fit_id: int) -> BoostedModel:
            trees = futures[fit_id].result()
            fitted = GrownTrees(spark, estimators[fit_id], self.binned.borders, trees)
            return BoostedModel(self.task, fitted, self.codes)

        jobs = [
            train_all,
            *(partial(callback, i, partial(await_model, i)) for i in trials),
        ]
        return map_concurrently(spark, call, jobs, at_once=len(jobs))[1:]

    def _estimator(self, settings: Settings) -> Estimator:
        estimator_cls = GBTClassifier if self.task.is_classifier else GBTRegressor
        return estimator_cls(
            labelCol=self.task.target,
            # MLlib's gradients include a factor of two.
            stepSize=settings.learning_rate / 2,
            maxDepth=settings.depth,
            maxIter=settings.iterations,
            minWeightFractionPerNode=settings.leaf_penalty / 1000,
            seed=SEED,
        )


def boosting_task_count(spark: SparkSession, rows: int, fits: int = 1) -> int:
    """Return the number of Spark tasks per fit, given the number of concurrent ``fits``.

    At every tree level, each task shuffles one histogram per node, whose size is independent of the
    task's row count. The task count is therefore capped at the core count unless partitions would
    be too large. Concurrent fits share the cores, with two tasks per core to avoid idle time
    between jobs.
    """
    cores = spark.sparkContext.defaultParallelism
    if rows > cores * BOOSTING_TASK.most:
        return cores * math.ceil(rows / (cores * BOOSTING_TASK.most))
    concurrent_fits = max(1, min(fits, _room_for_rows(spark) // rows))
    tasks_per_fit = min(cores, math.ceil(2 * cores / concurrent_fits))
    return max(2, min(tasks_per_fit, math.ceil(rows / BOOSTING_TASK.fewest)))


def histogram_task_count(
    spark: SparkSession, rows: int, fits: int = 1, sets: int = 1
) -> int:
    """Return the number of histogram tasks, given the number of ``fits`` and training ``sets``.

    Each task returns its histograms at every tree level, so the task count scales with cores rather
    than rows. Sets use half the cores each when the row budget allows fitting them concurrently.
    """
    cores = spark.sparkContext.defaultParallelism
    if sets > 1 and 2 * (rows // BINNED_ROWS_PER_ROW) <= _room_for_rows(spark):
        cores = math.ceil(cores / 2)
    tasks_per_core = math.ceil(rows / (cores * BINNED_TASK.most))
    return max(
        2,
        min(
            tasks_per_core * cores, math.ceil(rows * fits / (sets * BINNED_TASK.fewest))
        ),
    )


@contextmanager
def training_set(
    train: DataFrame, task: Task, fits: int = 1, sets: int = 1
) -> Iterator[TrainingSet]:
    """Encode and cache staged feature rows for training. Raises ``ValueError`` on empty input.

    ``fits`` is the number of concurrent fits, spread across ``sets`` training sets including this
    one.
    """
    spark = train.sparkSession
    # MLlib truncates the lineage of a long fit only if the context has a checkpoint directory.
    get_scratch_dir(spark)
    # Materializing gives Spark size statistics, so it can broadcast the codes when they are small.
    totals_df = materialize(ticker_totals(train, task.target))
    [(row_count, mean)] = totals_df.selectExpr(
        "sum(rows)", "sum(total) / sum(rows)"
    ).collect()
    if not row_count:
        raise ValueError(f"there are no training rows to fit the {task.name} on")
    n_partitions = boosting_task_count(spark, row_count, fits)
    input_df = train.select(*BAR_KEY, *task.numeric_features, task.target)
    encoded_df = with_ordered_codes(
        input_df.repartition(n_partitions, "ticker"), task.target, mean
    )
    vectors_df = _with_feature_vector(encoded_df, task).select("features", task.target)
    dataset = TrainingSet(task, row_count, vectors_df, ticker_codes(totals_df, mean))
    if row_count < BINNED_FROM_ROWS:
        with cached(vectors_df):
            yield dataset
    else:
        n_histogram_tasks = histogram_task_count(spark, row_count, fits, sets)
        with binned_rows(
            encoded_df, task, row_count, SEED, n_histogram_tasks
        ) as binned:
            yield replace(dataset, binned=binned)


def fit_model(
    train: DataFrame, task: Task, settings: Settings = Settings(), fits: int = 1
) -> BoostedModel:
    """Fit one model on staged feature rows. ``fits`` is the total number of concurrent fits."""
    with training_set(train, task, fits, sets=fits) as dataset:
        return dataset.fit(settings)


def _room_for_rows(spark: SparkSession) -> int:
    return spark.sparkContext.defaultParallelism * FITTED_ROWS_PER_CORE


def _input_columns(task: Task) -> list[str]:
    return [TICKER_CODE, *task.numeric_features]


def _with_feature_vector(df: DataFrame, task: Task) -> DataFrame:
    return VectorAssembler(
        inputCols=_input_columns(task), outputCol="features"
    ).transform(df)


def _leaves(
    nodes: dict[tuple[int, int], Row],
    node: Row,
    features: tuple[str, ...],
    path: dict[str, tuple[Condition, float]],
) -> Iterator[Leaf]:
    """Yield the leaves under a node.

    ``path`` maps each feature to its interval and row fraction, accumulated from the root.
    """
    if node.leftChild < 0:
        conditions = tuple(condition for condition, _ in path.values())
        yield Leaf(
            conditions,
            tuple(fraction for _, fraction in path.values()),
            node.prediction,
        )
        return
    feature = features[node.split.featureIndex]
    [threshold] = node.split.leftCategoriesOrThreshold
    interval, fraction = path.get(feature, (Condition(feature), 1.0))
    branches = {
        node.leftChild: interval._replace(at_most=min(interval.at_most, threshold)),
        node.rightChild: interval._replace(above=max(interval.above, threshold)),
    }
    for child_id, condition in branches.items():
        child = nodes[node.treeID, child_id]
        path_entry = (condition, fraction * child.rawCount / node.rawCount)
        yield from _leaves(nodes, child, features, path | {feature: path_entry})
