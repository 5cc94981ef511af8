"""First-fit-decreasing bin packing of documents into fixed-length token sequences."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barcast.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    to_binary,
)
from barcast.llm.tokens import TOKEN_ID, TextEncoder
from barcast.llm.words import slice_by_text_size
from barcast.sources.scratch import materialize

SEQUENCE_TOKENS = 2048


def chunk_documents(
    docs: DataFrame, tokenizer_path: str, eos_id: int, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Tokenize each text, append ``eos_id`` and split into chunks of ``capacity`` tokens.

    The last chunk may be shorter. Each chunk has ``doc_id``, ``start`` (token offset in the
    document), ``length``, ``doc_tokens`` (the document's token count) and ``ids`` (little-endian
    32-bit token ids). A null or empty text yields only ``eos_id``. Document ids are passed
    through and may be null.
    """
    encode = TextEncoder(docs.sparkSession, tokenizer_path, eos_id)

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_text_size(batch["text"]):
                ids, offsets = encode(batch["text"][row_slice])
                n_tokens = np.diff(offsets)
                n_chunks = -(-n_tokens // capacity)
                doc_idx = parent_indices(n_chunks)
                start = concat_ranges(0, n_chunks) * capacity
                length = np.minimum(n_tokens[doc_idx] - start, capacity)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][row_slice].take(doc_idx),
                        "start": start,
                        "length": length,
                        "doc_tokens": n_tokens[doc_idx],
                        "ids": to_binary(ids, lengths_to_offsets(length)),
                    }
                )

    schema = "doc_id long, start long, length long, doc_tokens long, ids binary"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        chunk_batches, schema
    )


def pack_chunks(
    chunks: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    group_pieces: int = 8192,
    seed: int = 0,
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset`` within that sequence.

    A seeded hash partitions the chunks into groups of about ``group_pieces``, so no source or long
    document can skew a group. Each group is packed independently using first-fit decreasing, with
    ties broken by ``doc_id`` and ``start``. ``sequence_id`` stores the group in its high bits and
    the index within the group in its low 32 bits, and depends only on the rows and the seed.

    Other columns are passed through; drop ``ids`` to plan the packing without shuffling tokens.
    Identical rows are deduplicated, and existing ``sequence_id`` and ``offset`` columns are
    overwritten.
    """
    chunks = materialize(chunks.drop("sequence_id", "offset"))
    n_groups = max(1, math.ceil(chunks.count() / group_pieces))
    row_hash = F.xxhash64(F.lit(seed), F.struct("*"))
    # Reuse the output columns for the group key and tie-breaker to avoid temporary column names.
    bucketed = chunks.distinct().select(
        "*", F.pmod(row_hash, n_groups).alias("sequence_id"), row_hash.alias("offset")
    )

    def pack_group(group: pa.Table) -> pa.Table:
        tie_breakers = [(name, "ascending") for name in ("doc_id", "start", "offset")]
        group = group.sort_by([("length", "descending"), *tie_breakers])
        bins = TournamentTree(len(group), capacity)
        bin_idx, offset = np.array([*map(bins.place, group["length"].to_pylist())]).T
        sequence_id = group["sequence_id"].to_numpy() << 32 | bin_idx
        packed = group.drop_columns(["sequence_id", "offset"])
        return packed.append_column("sequence_id", [sequence_id]).append_column(
            "offset", [offset]
        )

    schema = StructType(bucketed.schema.fields).toNullable()
    return bucketed.groupBy("sequence_id").applyInArrow(pack_group, schema)


def assemble_sequences(
    packed_chunks: DataFrame, pad_id: int = 0, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Return one row per sequence with ``n_tokens``, ``doc_ids``, ``offsets`` and token ``ids``.

    Token ids are padded to ``capacity`` unless the token count is a power of two.
    """
    chunks = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences = packed_chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), chunks.alias("pieces")
    )
    pad_length = F.when(F.bit_count("n_tokens") == 1, 0).otherwise(
        capacity - F.col("n_tokens")
    )
    pad_buffer = F.lit(np.full(capacity, pad_id, TOKEN_ID).tobytes())
    padding = F.substr(
        pad_buffer, F.lit(1), (pad_length * TOKEN_ID.itemsize).cast("int")
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, chunk: F.concat(acc, chunk))
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
        F.concat(ids, padding).alias("ids"),
    )


class TournamentTree:
    """A binary tree with bins as leaves; each node stores the max free capacity in its subtree."""

    def __init__(self, bins: int, capacity: int):
        self._capacity = capacity
        self._leaves = 1 << (bins - 1).bit_length()
        self._room = [capacity] * (2 * self._leaves)

    def place(self, size: int) -> tuple[int, int]:
        """Place an item in the first bin that fits it, and return the bin index and item offset."""
        remaining, node = self._room, 1
        if size > remaining[node]:
            raise ValueError(
                f"a piece of {size} tokens fits no sequence of {self._capacity}"
            )
        while node < self._leaves:
            node = 2 * node + (remaining[2 * node] < size)
        placement = node - self._leaves, self._capacity - remaining[node]
        remaining[node] -= size
        while node := node // 2:
            remaining[node] = max(remaining[2 * node], remaining[2 * node + 1])
        return placement
