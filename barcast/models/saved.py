"""Production models stored as tables of symmetric trees."""

from collections import deque
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from barcast.functions.numbers import above, logistic
from barcast.models.explain import Explainer
from barcast.models.kernels import (
    FeatureBatch,
    Condition,
    SymmetricTree,
    sum_losses_by_stage,
    staged_scores,
)
from barcast.models.tasks import TASKS, Task
from barcast.sources import files
from barcast.sources.schemas import MODEL_TREES, SAVED_MODELS, TableSpec
from barcast.sources.tables import read_table, get_table_path

# The full model is sent to every Spark task, so these limits are enforced at load time.
MAX_STORED_BYTES = 256 * 2**20
MAX_TREES = 10_000
MAX_DEPTH = 10


@dataclass(frozen=True)
class SavedModel:
    """A tree ensemble whose raw score is its bias plus one leaf value from each tree."""

    task: Task
    bias: float
    trees: tuple[SymmetricTree, ...]

    def raw_score(self) -> Column:
        """Return the raw score: the log return (regressor) or log odds of class 1 (classifier)."""
        bias = self.bias
        trees = self.trees
        features = self.task.features

        @F.arrow_udf("double")
        def score(*columns: pa.Array) -> pa.Array:
            stage_scores = staged_scores(
                bias, trees, FeatureBatch(dict(zip(features, columns)))
            )
            return pa.array(deque(stage_scores, maxlen=1).pop())

        return score(*features)

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add ``predicted_log_return``, or ``p_high_volatility`` and ``predicted_class``."""
        if not self.task.is_classifier:
            return rows.withColumn("predicted_log_return", self.raw_score())
        output_cols = {
            "p_high_volatility": logistic("_odds"),
            "predicted_class": above("_odds", 0.0),
        }
        return (
            rows.withColumn("_odds", self.raw_score())
            .withColumns(output_cols)
            .drop("_odds")
        )

    def loss_curve(self, rows: DataFrame) -> DataFrame:
        """Compute the model's ``loss`` per ``split`` after each ``iteration``.

        Losses are pre-aggregated within each batch to avoid exploding every input row by tree.
        """
        bias = self.bias
        trees = self.trees
        features = self.task.features
        target = self.task.target
        is_classifier = self.task.is_classifier

        def sum_losses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for split in batch["split"].unique().to_pylist():
                    split_batch = batch.filter(pc.equal(batch["split"], split))
                    stage_scores = staged_scores(
                        bias, trees, FeatureBatch({f: split_batch[f] for f in features})
                    )
                    loss_sums = sum_losses_by_stage(
                        stage_scores, split_batch[target].to_numpy(), is_classifier
                    )
                    yield pa.record_batch(
                        {
                            "split": [split],
                            "size": [len(split_batch)],
                            "sums": [loss_sums],
                        }
                    )

        input_df = rows.select("split", target, *features)
        partial_sums_df = input_df.mapInArrow(
            sum_losses, "split string, size bigint, sums array<double>"
        )
        exploded_df = partial_sums_df.select(
            "split", "size", F.posexplode("sums").alias("iteration", "total")
        )
        mean_loss = F.expr("sum(total) / sum(size)")
        loss = mean_loss if is_classifier else F.sqrt(mean_loss)
        return exploded_df.groupBy("split", "iteration").agg(loss.alias("loss"))

    def explainer(self) -> Explainer:
        """Return an explainer for the raw score."""
        return Explainer(self.task.features, self.bias, self.trees)


def has_tree_tables(spark: SparkSession, model_dir: str) -> bool:
    """Return whether either model table exists in ``model_dir``."""
    tables = (SAVED_MODELS, MODEL_TREES)
    return any(
        files.exists(spark, get_table_path(model_dir, table)) for table in tables
    )


def copy_tree_tables(spark: SparkSession, model_dir: str, new_dir: str) -> None:
    """Copy both model tables from ``model_dir`` to ``new_dir``."""
    for table in (SAVED_MODELS, MODEL_TREES):
        read_table(spark, model_dir, table).write.parquet(
            get_table_path(new_dir, table)
        )


def load_saved_threshold(spark: SparkSession, model_dir: str) -> float:
    """Load the volatility threshold saved with the models."""
    return _threshold(
        _collect_model_rows(spark, model_dir, SAVED_MODELS, TASKS), model_dir
    )


def load_tree_tables(
    spark: SparkSession, model_dir: str, tasks: Sequence[Task]
) -> tuple[float, list[SavedModel]]:
    """Load the threshold and each task's model, raising if any is missing, corrupt or too large."""
    rows_by_table = [
        _collect_model_rows(spark, model_dir, table, tasks)
        for table in (SAVED_MODELS, MODEL_TREES)
    ]

    def build_model(task: Task) -> SavedModel:
        metadata_rows, tree_rows = (
            [row for row in rows if row.model_name == task.name]
            for rows in rows_by_table
        )
        tree_rows.sort(key=lambda row: row.tree_no)
        if len(metadata_rows) != 1 or not tree_rows:
            raise ValueError(f"{model_dir} does not hold exactly one saved {task.name}")
        if [tree.tree_no for tree in tree_rows] != list(range(len(tree_rows))):
            raise ValueError(f"trees of the saved {task.name} are missing or repeated")
        return SavedModel(
            task, metadata_rows[0].bias, tuple(_tree(task, tree) for tree in tree_rows)
        )

    models = [build_model(task) for task in tasks]
    return _threshold(rows_by_table[0], model_dir), models


def _threshold(metadata_rows: Sequence[Row], model_dir: str) -> float:
    thresholds = {row.saved_threshold for row in metadata_rows}
    if len(thresholds) != 1:
        raise ValueError(f"the models in {model_dir} do not name exactly one threshold")
    return thresholds.pop()


def _collect_model_rows(
    spark: SparkSession, model_dir: str, table: TableSpec, tasks: Sequence[Task]
) -> list[Row]:
    path = get_table_path(model_dir, table)
    if not files.exists(spark, path):
        raise FileNotFoundError(f"{model_dir} holds no table {table.name}")
    if files.size(spark, path) > MAX_STORED_BYTES:
        raise ValueError(
            f"{table.name} in {model_dir} is too large to send to every task"
        )
    table_df = spark.read.schema(table.ddl).parquet(path)
    max_rows = MAX_TREES * len(tasks)
    rows = table_df.filter(
        F.col("model_name").isin([task.name for task in tasks])
    ).take(max_rows + 1)
    if len(rows) > max_rows:
        raise ValueError(
            f"{table.name} in {model_dir} has more than {MAX_TREES} rows for a model"
        )
    if any(value is None for row in rows for value in row):
        raise ValueError(f"{table.name} in {model_dir} has missing values")
    return rows


def _tree(task: Task, row: Row) -> SymmetricTree:
    conditions = tuple(
        (
            Condition("ticker", among=tuple(split.tickers))
            if split.feature == "ticker"
            else Condition(split.feature, above=split.border)
        )
        for split in row.splits
    )
    is_valid = (
        len(conditions) <= MAX_DEPTH
        and len(row.leaf_values) == len(row.leaf_weights) == 2 ** len(conditions)
        and all(condition.feature in task.features for condition in conditions)
    )
    if not is_valid:
        raise ValueError(f"tree {row.tree_no} of the saved {task.name} is malformed")
    return SymmetricTree(
        conditions, np.array(row.leaf_values), np.array(row.leaf_weights)
    )
