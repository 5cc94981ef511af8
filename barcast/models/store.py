"""Versioned model storage, the only interface between training and serving.

Every save publishes one numbered *release* with a single commit marker, so it becomes visible to
serving atomically. A release stores only the artifacts it replaces (any of the threshold and the
two models) and inherits the rest from earlier releases. Tree tables at the root of the model
directory are treated as release 0. Published releases are immutable.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from barcast.concurrency import map_concurrently
from barcast.models.boosting import BoostedModel
from barcast.models.saved import (
    SavedModel,
    copy_tree_tables,
    has_tree_tables,
    load_saved_threshold,
    load_tree_tables,
)
from barcast.models.tasks import TASKS, Task
from barcast.sources import files
from barcast.sources.scratch import create_local_df
from barcast.sources.versions import VersionedFolder

THRESHOLD_ARTIFACT = "volatility_threshold"

Model = SavedModel | BoostedModel


@dataclass(frozen=True)
class Release:
    """The artifacts needed for serving; ``number`` is set when loaded from a model directory."""

    threshold: float
    regressor: Model
    classifier: Model
    number: int | None = None

    @property
    def models(self) -> tuple[Model, Model]:
        return self.regressor, self.classifier

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the prediction columns of both models."""
        return self.classifier.predict(self.regressor.predict(df))


def get_releases(spark: SparkSession, model_dir: str) -> VersionedFolder:
    """Return the versioned folder of releases under ``model_dir``."""
    return VersionedFolder(spark, f"{model_dir}/releases")


def get_latest_release_number(spark: SparkSession, model_dir: str) -> int:
    """Return the latest published release number, or 0 if there is none."""
    return max(get_releases(spark, model_dir).published(), default=0)


def get_artifact_dir(
    spark: SparkSession, model_dir: str, artifact: str, number: int | None = None
) -> str:
    """Resolve an artifact's directory for a release (default: latest); raise if it is missing."""
    published = {0: model_dir} | get_releases(spark, model_dir).published()
    for version, release_dir in reversed(published.items()):
        if number is None or version <= number:
            if files.exists(spark, f"{release_dir}/{artifact}") or has_tree_tables(
                spark, release_dir
            ):
                return release_dir
    raise FileNotFoundError(f"no {artifact} has been saved in {model_dir}")


def save_threshold(
    spark: SparkSession, model_dir: str, threshold: float | None
) -> None:
    """Publish a release that replaces only the threshold."""
    with _publish(spark, model_dir) as path:
        _write_threshold(spark, path, threshold)


def save_model(spark: SparkSession, model_dir: str, model: BoostedModel) -> str:
    """Publish a release that replaces only one model, and return the model's path."""
    with _publish(spark, model_dir) as path:
        model.save(f"{path}/{model.task.name}")
    return f"{path}/{model.task.name}"


def save_release(
    spark: SparkSession, model_dir: str, release: Release, number: int | None = None
) -> str:
    """Publish the threshold and both fitted models atomically, and return the release directory."""
    with _publish(spark, model_dir, number) as path:
        _write_threshold(spark, path, release.threshold)
        map_concurrently(
            spark, lambda model: model.save(f"{path}/{model.task.name}"), release.models
        )
    return path


def import_release(spark: SparkSession, model_dir: str, tables_dir: str) -> None:
    """Publish the tree-table models and threshold in ``tables_dir`` as a new release."""
    with _publish(spark, model_dir) as path:
        copy_tree_tables(spark, tables_dir, path)


def load_threshold(
    spark: SparkSession, model_dir: str, number: int | None = None
) -> float | None:
    """Load the threshold from a release (default: latest); raise if it is missing."""
    release_dir = get_artifact_dir(spark, model_dir, THRESHOLD_ARTIFACT, number)
    if has_tree_tables(spark, release_dir):
        return load_saved_threshold(spark, release_dir)
    reader = spark.read.schema(f"{THRESHOLD_ARTIFACT} double")
    [(threshold,)] = reader.json(
        f"{release_dir}/{THRESHOLD_ARTIFACT}", mode="FAILFAST"
    ).collect()
    return threshold


def load_model(
    spark: SparkSession, model_dir: str, task: Task, number: int | None = None
) -> Model:
    """Load a task's model from a release (default: latest); raise if it is missing."""
    release_dir = get_artifact_dir(spark, model_dir, task.name, number)
    if has_tree_tables(spark, release_dir):
        _, [model] = load_tree_tables(spark, release_dir, [task])
        return model
    return BoostedModel.load(spark, f"{release_dir}/{task.name}", task)


def load_release(
    spark: SparkSession, model_dir: str, number: int | None = None
) -> Release:
    """Load a full release (default: latest); raise if any artifact is missing."""
    number = get_latest_release_number(spark, model_dir) if number is None else number
    artifacts = (THRESHOLD_ARTIFACT, *(task.name for task in TASKS))
    release_dir, *other_dirs = {
        get_artifact_dir(spark, model_dir, name, number) for name in artifacts
    }
    if not other_dirs and has_tree_tables(spark, release_dir):
        threshold, models = load_tree_tables(spark, release_dir, TASKS)
        return Release(threshold, *models, number)
    loaders = [load_threshold, *(partial(load_model, task=task) for task in TASKS)]
    loaded = map_concurrently(
        spark, lambda load: load(spark, model_dir, number=number), loaders
    )
    return Release(*loaded, number)


def _publish(spark: SparkSession, model_dir: str, number: int | None = None):
    return get_releases(spark, model_dir).publish(
        number or get_latest_release_number(spark, model_dir) + 1
    )


def _write_threshold(
    spark: SparkSession, release_dir: str, threshold: float | None
) -> None:
    threshold_df = create_local_df(
        spark, [(threshold,)], f"{THRESHOLD_ARTIFACT} double"
    )
    threshold_df.write.json(
        f"{release_dir}/{THRESHOLD_ARTIFACT}", ignoreNullFields=False
    )
