"""Read corpus tables from a data directory."""

import math

from pyspark.sql import DataFrame, SparkSession

from barcast.sources import files

# Text is far more expensive to process than to read, so this many bytes justify a task.
TASK_BYTES = 1 << 20
# Above this size per core, a table's files and row groups already provide enough parallelism.
REPARTITION_BELOW_BYTES = 4 << 20


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet``, which can be a single file or a directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all documents, repartitioning if the table is too small for the scan to use all cores."""
    docs = read_corpus_table(spark, data_dir, "documents")
    size_bytes = files.size(spark, f"{data_dir}/documents.parquet")
    cores = spark.sparkContext.defaultParallelism
    if TASK_BYTES < size_bytes < cores * REPARTITION_BELOW_BYTES:
        return docs.repartition(min(cores, math.ceil(size_bytes / TASK_BYTES)))
    return docs
