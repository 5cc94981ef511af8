"""Experiment tracking: a table of runs with their parameters and metrics."""

import hashlib
import threading
from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.operators.runs import FINISHED
from barcast.sources.schemas import MODEL_RUNS, TableSpec
from barcast.sources.scratch import create_local_df
from barcast.sources.stored import StoredTable

RUNS = TableSpec(
    "runs",
    f"{MODEL_RUNS.ddl}, params map<string, string>, metrics map<string, double>",
    ("run_id",),
)


def derive_run_id(*key_parts: object) -> int:
    """Derive a deterministic, non-negative run ID, so that a retry maps to the same run."""
    digest = hashlib.blake2b(repr(key_parts).encode(), digest_size=8).digest()
    return int.from_bytes(digest, "big") >> 1


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, matching how the tables store it."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


@dataclass(frozen=True)
class Run:
    """A run record logged by a job."""

    run_id: int
    experiment: str
    run_name: str
    params: dict[str, object] = field(default_factory=dict)
    metrics: dict[str, float | None] = field(default_factory=dict)
    parent_run_id: int | None = None
    trial: int | None = None
    status: str = FINISHED
    started_at: datetime = field(default_factory=utc_now)


class RunLog:
    """A table of logged runs, with one row per ``run_id``.

    Files are sorted by experiment, so filtering on one skips the others' pages. Experiment names
    are free text that may differ only in case, so they are unsafe as partition directory names.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._table = StoredTable(spark, path, RUNS, sort_by=["experiment"])
        self._writing = threading.Lock()

    def read(self, experiment: str | None = None) -> DataFrame:
        """Read the logged runs, optionally filtered to one experiment."""
        runs_df = self._table.read()
        return (
            runs_df
            if experiment is None
            else runs_df.filter(F.col("experiment") == experiment)
        )

    def record(self, runs_df: DataFrame) -> None:
        """Upsert runs in bulk, skipping those whose status, params and metrics are unchanged."""
        with self._writing:
            if self._table.exists():
                content_hash = F.expr(
                    "xxhash64(status, sort_array(map_entries(params)), "
                    "sort_array(map_entries(metrics))) AS content"
                )
                existing_df = self.read().select("run_id", content_hash)
                runs_df = runs_df.select("*", content_hash).join(
                    existing_df, existing_df.columns, "left_anti"
                )
            self._table.merge(runs_df)

    def log(self, *runs: Run) -> None:
        """Upsert a small batch of runs by ``run_id``. Thread-safe."""
        rows = [
            (
                *(getattr(run, name) for name in MODEL_RUNS.columns),
                {name: str(value) for name, value in run.params.items()},
                {
                    name: value
                    for name, value in run.metrics.items()
                    if value is not None
                },
            )
            for run in runs
        ]
        with self._writing:
            self._table.merge(create_local_df(self._spark, rows, RUNS.ddl).coalesce(1))
