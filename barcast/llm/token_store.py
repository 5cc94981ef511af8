"""Store a corpus on disk as grammar-compressed token ids, sorted by document id.

A store is a directory with two Parquet tables. ``shards`` has one file per range partition of ids
(a *part*) and one row per shard of whole documents, with their ids, their lengths and the shard's
Re-Pair grammar. ``parts`` holds each part's global token offset and is written last.
"""

from collections.abc import Collection, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from barcast.llm.arrays import lengths_to_offsets, slice_by_weight, to_binary
from barcast.llm.grammar import Grammar, compress
from barcast.llm.staging import write_table
from barcast.llm.tokens import TOKEN_ID, TextEncoder
from barcast.llm.words import slice_by_text_size
from barcast.session import get_shuffle_partitions

SHARD_TOKENS = 400_000
# Caps the parts table, which is summed in a single task and broadcast. Part size is unbounded.
MAX_PARTS = 1 << 20

_GRAMMAR_ARRAYS = ("left", "right", "lengths", "symbols")
_SHARDS_SCHEMA = pa.schema(
    {
        "start_in_part": pa.int64(),
        "n_tokens": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "doc_tokens": pa.list_(pa.int64()),
        "terminals": pa.int32(),
        **dict.fromkeys(_GRAMMAR_ARRAYS, pa.binary()),
    }
)


def write_token_store(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    shard_tokens: int = SHARD_TOKENS,
) -> None:
    """Tokenize each text, append ``end_id``, and write the token ids to a new store.

    ``folder`` must not already contain a store. A null or empty text encodes to just ``end_id``.
    Every row is stored: null ids sort first, and duplicate ids are ordered by text hash.
    """
    spark = docs.sparkSession
    sort_keys = F.col("doc_id"), F.xxhash64("text")
    sorted_docs = (
        docs.select(F.col("doc_id").cast("long"), "text")
        .repartitionByRange(min(get_shuffle_partitions(spark), MAX_PARTS), *sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    encode = TextEncoder(spark, tokenizer_path, end_id)
    shards = sorted_docs.mapInArrow(
        partial(_compress_partition, encode, shard_tokens),
        from_arrow_schema(_SHARDS_SCHEMA),
    ).withColumns(
        {
            "part": F.spark_partition_id(),
            "first_doc_id": F.array_min("doc_ids"),
            "last_doc_id": F.array_max("doc_ids"),
        }
    )
    stored_shards = write_table(shards, f"{folder}/shards")
    part_sizes = stored_shards.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    start = F.sum("n").over(Window.orderBy("part")) - F.col("n")
    part_sizes.select("part", start.alias("part_start")).write.parquet(
        f"{folder}/parts"
    )


def read_token_store(
    spark: SparkSession, folder: str, doc_ids: Collection[int] | None = None
) -> DataFrame:
    """Read each document's ``doc_id``, global token offset (``start``), ``n_tokens`` and ``ids``.

    Token ids are little-endian 32-bit integers. Given a small set of ``doc_ids``, only their
    shards are read and only their token ranges are decoded.
    """
    shards = spark.read.parquet(f"{folder}/shards")
    if doc_ids is not None:
        doc_ids = list(doc_ids)
        predicates = (
            F.lit(doc_id).between(shards.first_doc_id, shards.last_doc_id)
            for doc_id in doc_ids
        )
        shards = shards.where(reduce(Column.__or__, predicates, F.lit(False)))
    schema = "part int, doc_id long, start_in_part long, n_tokens long, ids binary"
    parts = F.broadcast(spark.read.parquet(f"{folder}/parts"))
    start = F.col("part_start") + F.col("start_in_part")
    decoded = shards.mapInArrow(partial(_decompress_shards, doc_ids), schema).join(
        parts, "part"
    )
    return decoded.select("doc_id", start.alias("start"), "n_tokens", "ids")


def _compress_partition(
    encode: TextEncoder, shard_tokens: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    batch_offset = 0
    for docs in (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_by_text_size(batch["text"])
    ):
        ids, offsets = encode(docs["text"])
        for shard_slice in slice_by_weight(np.diff(offsets), shard_tokens):
            start = offsets[shard_slice.start]
            end = offsets[shard_slice.stop]
            grammar = compress(ids[start:end])
            shard = {
                "start_in_part": batch_offset + start,
                "n_tokens": end - start,
                "doc_ids": docs["doc_id"][shard_slice].to_pylist(),
                "doc_tokens": np.diff(offsets)[shard_slice],
                "terminals": grammar.terminals,
                **{
                    name: _compress_array(getattr(grammar, name))
                    for name in _GRAMMAR_ARRAYS
                },
            }
            yield pa.RecordBatch.from_pylist([shard], _SHARDS_SCHEMA)
        batch_offset += len(ids)


def _decompress_shards(
    wanted: list[int] | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for shard in (shard for batch in batches for shard in batch.to_pylist()):
        grammar = Grammar(
            shard["terminals"],
            *(_decompress_array(shard[name]) for name in _GRAMMAR_ARRAYS),
        )
        doc_ids, offsets = shard["doc_ids"], lengths_to_offsets(shard["doc_tokens"])
        doc_ranges = [(0, len(doc_ids))]
        if wanted is not None:
            doc_ranges = [
                (i, i + 1) for i, doc_id in enumerate(doc_ids) if doc_id in wanted
            ]
        for low, high in doc_ranges:
            range_offsets = offsets[low : high + 1]
            ids = grammar.decode(range_offsets[0], range_offsets[-1]).astype(TOKEN_ID)
            yield pa.record_batch(
                {
                    "part": np.full(high - low, shard["part"], np.int32),
                    "doc_id": pa.array(doc_ids[low:high], pa.int64()),
                    "start_in_part": shard["start_in_part"] + range_offsets[:-1],
                    "n_tokens": np.diff(range_offsets),
                    "ids": to_binary(ids, range_offsets - range_offsets[0]),
                }
            )


def _compress_array(values: np.ndarray) -> bytes:
    """Encode 32-bit values as a count followed by Zstandard-compressed byte planes, lowest first."""
    planes = values.astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes()
    return len(values).to_bytes(4, "little") + pa.compress(planes, "zstd", asbytes=True)


def _decompress_array(data: bytes) -> np.ndarray:
    planes = pa.decompress(data[4:], 4 * int.from_bytes(data[:4], "little"), "zstd")
    return (
        np.column_stack([*np.frombuffer(planes, np.uint8).reshape(4, -1)])
        .ravel()
        .view("<i4")
    )
