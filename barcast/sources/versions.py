"""Versioned output directories for atomic, non-destructive overwrites."""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession

from barcast.sources import files

COMMIT_MARKER = "_PUBLISHED"


class VersionedFolder:
    """A directory with one subdirectory per version; readers see only committed versions.

    Each write attempt uses a unique path and creates a commit marker last. A failed write leaves
    an uncommitted directory that readers ignore, and readers of older versions are never
    affected. Assumes a single writer at a time.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self._spark = spark
        self._folder = base_dir

    def published(self) -> dict[int, str]:
        """Return all committed paths keyed by version, oldest first."""
        markers = files.glob_paths(self._spark, f"{self._folder}/*/{COMMIT_MARKER}")
        paths = [marker.removesuffix(f"/{COMMIT_MARKER}") for marker in markers]
        return {int(path.rpartition("/")[2].partition("-")[0]): path for path in paths}

    def latest(self) -> str:
        """Return the path of the latest committed version, failing if there is none."""
        version_paths = self.published()
        if not version_paths:
            raise FileNotFoundError(f"nothing has been saved in {self._folder}")
        return version_paths[max(version_paths)]

    @contextmanager
    def publish(self, version: int | None = None) -> Iterator[str]:
        """Yield a path to write to, and commit it if the context exits without an error."""
        if version is None:
            version = max(self.published(), default=-1) + 1
        path = f"{self._folder}/{version:010d}-{uuid4().hex[:12]}"
        yield path
        files.touch(self._spark, f"{path}/{COMMIT_MARKER}")
