"""Stage intermediate tables on shared storage so they survive executor loss."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from barcast.sources.scratch import scratch_folder

Stage = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Rows can be megabytes each. Small row groups bound reader memory and keep files splittable.
_LARGE_ROW_OPTIONS = {
    "parquet.block.size": str(4 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
}


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write the rows as Parquet to a new directory and read them back.

    This truncates the lineage, so upstream shuffle files are deleted immediately to free disk space.
    """
    spark = rows.sparkSession
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        rows.write.options(**_LARGE_ROW_OPTIONS).parquet(path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_setting)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Stage]:
    """Yield a function that stages DataFrames, and delete all staged tables on exit."""
    with scratch_folder(spark) as folder:
        yield lambda rows: write_table(rows, f"{folder}/{uuid4().hex}")
