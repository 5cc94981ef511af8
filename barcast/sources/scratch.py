"""Storage for intermediate results that tolerates executor loss."""

import logging
import tempfile
from collections.abc import Iterable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barcast.sources.files import TemporaryFolder
from barcast.sources.parquet import create_parquet_writer

logger = logging.getLogger(__name__)

_scope: ContextVar[ExitStack | None] = ContextVar("staging scope", default=None)


def get_scratch_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave it unset, and then gets a temporary folder. Either way the
    context is left ready to checkpoint, which long boosting runs rely on.
    """
    sc = spark.sparkContext
    scratch_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not scratch_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        scratch_dir = tempfile.mkdtemp(prefix="barcast-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(scratch_dir)
    return scratch_dir.rstrip("/")


def resolve_output_dir(spark: SparkSession, output_dir: str | None = None) -> str:
    """Return ``output_dir`` if set, otherwise a unique path on shared storage."""
    resolved_dir = output_dir or f"{get_scratch_dir(spark)}/barcast-job-{uuid4().hex}"
    logger.info("writing to %s", resolved_dir)
    return resolved_dir


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary directory on shared storage and delete it on exit."""
    temp_dir = TemporaryFolder(spark, get_scratch_dir(spark))
    try:
        yield temp_dir.path
    finally:
        temp_dir.discard()


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame as Parquet on shared storage, truncating its lineage.

    Unlike a row-based checkpoint, this allows column pruning on later reads. The result may be
    read at any time, so the files are kept until the application exits, unless they are
    written inside a :func:`staging_scope`.
    """
    temp_dir = TemporaryFolder(rows.sparkSession, get_scratch_dir(rows.sparkSession))
    if cleanup_stack := _scope.get():
        cleanup_stack.callback(temp_dir.discard)
    return _write_and_read(rows, temp_dir.path)


@contextmanager
def staging_scope() -> Iterator[None]:
    """Delete data materialized in this context on exit. Required for continuously running jobs."""
    with ExitStack() as cleanup_stack:
        cleanup_stack.callback(_scope.reset, _scope.set(cleanup_stack))
        yield


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Stage a DataFrame as temporary Parquet files and delete them on exit."""
    with scratch_folder(rows.sparkSession) as staging_dir:
        yield _write_and_read(rows, staging_dir)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Keep a DataFrame cached within this context; lost partitions are recomputed from lineage."""
    if rows.is_cached:
        yield rows
        return
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a small DataFrame as a local relation, avoiding the Python workers a list needs."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.fieldNames(), row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def _write_and_read(rows: DataFrame, staging_dir: str) -> DataFrame:
    create_parquet_writer(rows).save(f"{staging_dir}/rows")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{staging_dir}/rows")
