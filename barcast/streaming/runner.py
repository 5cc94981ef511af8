"""Read tables as streams and write them to a sink."""

import hashlib
import math
from typing import Protocol
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from barcast.sources import files
from barcast.sources.parquet import create_parquet_writer
from barcast.sources.schemas import TableSpec
from barcast.sources.scratch import staging_scope
from barcast.sources.tables import read_table, get_table_path
from barcast.sources.versions import VersionedFolder

REPLAY_BATCHES = 3

# Maximum input size per micro-batch, unless a single file is larger. The session config overrides it.
BATCH_BYTES_SETTING = "spark.barcast.maxBatchBytes"
BATCH_BYTES = 16 << 30


class Sink(Protocol):
    """A streaming sink that incrementally updates a table. ``apply`` must be idempotent."""

    def apply(self, batch: DataFrame) -> None: ...

    def read(self) -> DataFrame: ...


def start_file_stream(
    spark: SparkSession,
    landing_dir: str,
    table: TableSpec,
    sink: Sink,
    output_dir: str,
    every: str | None = None,
    batch_bytes: int | None = None,
) -> StreamingQuery:
    """Stream Parquet files from a landing directory to a sink, using the table's schema.

    With a trigger interval ``every``, such as ``"1 minute"``, the query keeps running; otherwise
    it stops after processing the available files. Checkpoints are stored in ``output_dir`` per
    sink and landing directory, so a restart reads only new files.

    Each micro-batch reads up to ``batch_bytes`` (default: the session's limit) and defers the
    remaining files to later batches. Its staged data is deleted when it ends.
    """

    def process_batch(batch: DataFrame, _: int) -> None:
        with staging_scope():
            sink.apply(batch)

    reader = spark.readStream.option(
        "maxBytesPerTrigger", batch_bytes or _get_max_batch_bytes(spark)
    )
    writer = (
        reader.schema(table.ddl)
        .parquet(landing_dir)
        .writeStream.foreachBatch(process_batch)
    )
    trigger = {"processingTime": every} if every else {"availableNow": True}
    checkpoint_dir = (
        f"{output_dir}/progress/{type(sink).__name__}-{_digest(landing_dir)}"
    )
    return (
        writer.trigger(**trigger).option("checkpointLocation", checkpoint_dir).start()
    )


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table: TableSpec,
    sink: Sink,
    output_dir: str,
    batches: int,
    every: str | None = None,
) -> DataFrame:
    """Stream a stored table to a sink, and return the sink's table once the stream stops.

    Without ``every``, the query replays the table and stops. This takes about ``batches``
    micro-batches, or more if the batch size limit requires it. With ``every``, the table must be
    a directory, which is watched for new files until the query is stopped.
    """
    source_path = get_table_path(data_dir, table)
    batch_bytes = _get_max_batch_bytes(spark)
    if not every:
        df = read_table(spark, data_dir, table)
        if files.count_glob_matches(spark, f"{source_path}/[^_.]*") < max(batches, 2):
            total_bytes = sum(
                files.size(spark, unquote(uri)) for uri in df.inputFiles()
            )
            n_files = max(batches, math.ceil(total_bytes / batch_bytes))
            source_path = _split_into_files(
                df, f"{output_dir}/landing/{table.name}", n_files
            )
        batch_bytes = min(batch_bytes, files.size(spark, source_path) // batches)
    start_file_stream(
        spark, source_path, table, sink, output_dir, every, batch_bytes
    ).awaitTermination()
    return sink.read()


def _get_max_batch_bytes(spark: SparkSession) -> int:
    return int(spark.conf.get(BATCH_BYTES_SETTING, str(BATCH_BYTES)))


def _split_into_files(df: DataFrame, parent_dir: str, n_files: int) -> str:
    """Copy the rows, in order, into at least ``n_files`` files and return their directory.

    A stream reads whole files, so a table cannot produce more micro-batches than it has files.
    The copy is reused until the source files change.
    """
    spark = df.sparkSession
    source_mtimes = [
        (uri, files.get_modification_time(spark, unquote(uri)))
        for uri in sorted(df.inputFiles())
    ]
    copies = VersionedFolder(spark, f"{parent_dir}/{_digest(repr(source_mtimes))}")
    if not copies.published():
        with copies.publish() as path:
            create_parquet_writer(df).save(
                path, maxRecordsPerFile=math.ceil(df.count() / n_files)
            )
    return copies.latest()


def _digest(text: str) -> str:
    return hashlib.blake2b(text.encode(), digest_size=6).hexdigest()
