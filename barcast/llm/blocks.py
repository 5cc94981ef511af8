"""Corpus-wide aggregation for keys whose cardinality is comparable to the corpus word count.

This is equivalent to a group-by on the key followed by a join back to the documents, with two
optimisations. First, documents are pre-aggregated in blocks of a few megabytes, so even a heavily
skewed key has only one entry per block. Second, a block's entries for each key range are shuffled
as a single row with sorted, delta-encoded keys, at a few bytes per entry.

When the number of blocks exceeds the fan-in limit of a task, tree aggregation is used. Blocks are
hashed into groups (the ``team`` column), and each group emits its partial aggregates as if it were
one block. As a result, neither a hot key's entries per task nor the bytes per entry grow with the
corpus.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barcast.llm.arrays import (
    from_varints,
    parent_indices,
    configure_allocator,
    run_offsets,
    sort_keys,
    to_lists,
    to_varints,
)
from barcast.llm.staging import Stage
from barcast.llm.words import BLOCK_BYTES, slice_by_text_size

ENTRIES_PER_RANGE = 1 << 20
# Key bits added to the bit length of the corpus size, so fewer than 1 in 100,000 keys collide.
SPARE_KEY_BITS = 16
# Maximum input blocks per task. Up to this limit, small rows cost less than tree aggregation.
FAN_IN = 1 << 16

_ENTRIES = "key_range long, block long, keys binary, values binary"
_REPLIES = "key_range long, block long, replies binary, sums array<long>"


class BlockAggregate(NamedTuple):
    """A block's partial aggregate: sorted distinct keys and one row of integers per key."""

    keys: np.ndarray
    values: np.ndarray


class MergeSpec(NamedTuple):
    """Functions that merge partial aggregates and compute the results returned to each block.

    Attributes:
        combine: Reduces rows sorted by key to one total per key, given each key's row offsets.
            Must be associative and commutative, since totals may be combined again.
        reply: Maps the blocks' local rows and their global totals to one result per row.
        start: Maps the partial aggregate values and their block ids to the rows to combine.
    """

    combine: Callable[[np.ndarray, np.ndarray], np.ndarray]
    reply: Callable[[np.ndarray, np.ndarray], np.ndarray] = (
        lambda local_rows, totals: totals
    )
    start: Callable[[np.ndarray, np.ndarray], np.ndarray] = (
        lambda values, block_ids: values
    )


def reduce_by_column(
    *ufuncs: np.ufunc,
) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Build a combiner with one ufunc per column, such as ``np.add`` or ``np.minimum``."""

    def combine(rows: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        columns = zip(ufuncs, rows.T, strict=True)
        return np.column_stack(
            [ufunc.reduceat(column, offsets[:-1]) for ufunc, column in columns]
        )

    return combine


class Blocks:
    """Documents with ``doc_id`` and ``text``, staged as compressed blocks sorted by id."""

    def __init__(
        self,
        docs_df: DataFrame,
        stage: Stage,
        block_bytes: int = BLOCK_BYTES,
        fan_in: int = FAN_IN,
    ):
        if fan_in < 2:
            raise ValueError("a team needs at least two blocks")
        blocks_df = docs_df.mapInArrow(
            partial(_serialize_blocks, block_bytes), "size long, documents binary"
        )
        self._stage, self._fan_in = stage, fan_in
        self._blocks = stage(
            blocks_df.withColumn("block", F.monotonically_increasing_id())
        )
        total_bytes, num_blocks = self._blocks.agg(F.sum("size"), F.count("*")).first()
        self._bytes = total_bytes or 0
        self._count = num_blocks
        self.key_bits = min(64, max(40, self._bytes.bit_length() + SPARE_KEY_BITS))

    def pool(
        self,
        report: Callable[[pa.Table], BlockAggregate],
        spec: MergeSpec,
        key_bits: int,
        keys_per_byte: float,
    ) -> DataFrame:
        """Pre-aggregate each block with ``report``, merge by key, and stage the per-block results.

        ``keys_per_byte`` is the expected number of keys per byte of text, used only to size tasks.
        The ``sums`` output column holds the column-wise sums of each row's ``replies``.
        """
        group_bytes = self._bytes / self._teams(self._count)
        range_bits = math.ceil(
            math.log2(max(16, group_bytes * keys_per_byte / ENTRIES_PER_RANGE))
        )
        low_bits = key_bits - range_bits
        blocks_df = self._blocks.select("block", "documents")
        entries_df = blocks_df.mapInArrow(
            partial(_map_blocks, report, low_bits), _ENTRIES
        )
        return self._replies(entries_df, spec, self._count, low_bits)

    def finish(
        self, func: Callable[..., pa.Table], schema: str, *pool_dfs: DataFrame
    ) -> DataFrame:
        """Apply ``func`` to each block and its aggregation results.

        ``func`` receives the block's documents and one flat array per DataFrame in ``pool_dfs``,
        in the order the block emitted its keys.
        """
        results_df = reduce(
            DataFrame.unionByName,
            (
                pool_df.select(
                    "block", "key_range", "replies", F.lit(pool_id).alias("pool")
                )
                for pool_id, pool_df in enumerate(pool_dfs)
            ),
        )
        pool_ids = range(len(pool_dfs))

        def process_block(block: pa.Table, results: pa.Table) -> pa.Table:
            results = results.sort_by("key_range")
            pool_col = results["pool"].to_numpy()
            decoded = [
                from_varints(results["replies"].filter(pool_col == i))[0]
                for i in pool_ids
            ]
            return func(_deserialize_block(block["documents"][0]), *decoded)

        grouped_blocks = self._blocks.select("block", "documents").groupBy("block")
        return grouped_blocks.cogroup(results_df.groupBy("block")).applyInArrow(
            process_block, schema
        )

    def _teams(self, num_inputs: int) -> int:
        """Return the number of tree aggregation groups, or 1 if the inputs fit the fan-in limit.

        Using at least the square root of the input count avoids small rows at every level.
        """
        if num_inputs <= self._fan_in:
            return 1
        return max(math.isqrt(num_inputs), math.ceil(num_inputs / self._fan_in))

    def _replies(
        self, entries_df: DataFrame, spec: MergeSpec, num_inputs: int, low_bits: int
    ) -> DataFrame:
        """Aggregate key ranges spanning ``low_bits`` and stage one result row per input row."""
        if (num_groups := self._teams(num_inputs)) > 1:
            return self._replies_by_team(entries_df, spec, num_groups, low_bits)

        def aggregate_range(rows: pa.Table) -> pa.Table:
            entries = _KeyRangeEntries(spec, rows)
            return entries.replies(entries.totals().values)

        return self._stage(
            entries_df.groupBy("key_range").applyInArrow(aggregate_range, _REPLIES)
        )

    def _replies_by_team(
        self, entries_df: DataFrame, spec: MergeSpec, num_groups: int, low_bits: int
    ) -> DataFrame:
        """Merge group subtotals over narrower key ranges and propagate totals to each input."""
        split_bits = (min(num_groups, self._fan_in) - 1).bit_length()

        def aggregate_group(rows: pa.Table) -> pa.Table:
            group_id = rows["team"][0].as_py()
            first_range = rows["key_range"][0].as_py() << split_bits
            totals = _KeyRangeEntries(spec, rows).totals()
            return pa.table(
                _partition_by_key_range(
                    group_id, totals, low_bits - split_bits, first_range
                )
            )

        def propagate_totals(rows: pa.Table, results: pa.Table) -> pa.Table:
            totals, _ = from_varints(results.sort_by("part")["replies"])
            return _KeyRangeEntries(spec, rows).replies(totals)

        salted_df = self._stage(
            entries_df.withColumn("team", F.pmod(F.xxhash64("block"), num_groups))
        )
        grouped_entries = salted_df.groupBy("key_range", "team")
        subtotals_df = grouped_entries.applyInArrow(aggregate_group, _ENTRIES)
        totals_df = self._replies(
            subtotals_df, MergeSpec(spec.combine), num_groups, low_bits - split_bits
        ).select(
            F.shiftright("key_range", split_bits).alias("key_range"),
            F.col("block").alias("team"),
            F.col("key_range").alias("part"),
            "replies",
        )
        cogrouped = grouped_entries.cogroup(totals_df.groupBy("key_range", "team"))
        return self._stage(cogrouped.applyInArrow(propagate_totals, _REPLIES))


def _serialize_blocks(
    block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    for batch in batches:
        for block_slice in slice_by_text_size(batch["text"], block_bytes):
            block = batch[block_slice].sort_by("doc_id")
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, block.schema, options=options) as writer:
                writer.write(block)
            yield pa.record_batch(
                {"size": [block.nbytes], "documents": [bytes(sink.getvalue())]}
            )


def _deserialize_block(documents: pa.BinaryScalar) -> pa.Table:
    configure_allocator()
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return pa.ipc.open_stream(documents.as_py(), options=options).read_all()


def _map_blocks(
    report: Callable[[pa.Table], BlockAggregate],
    low_bits: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block_id, documents in zip(batch["block"].to_pylist(), batch["documents"]):
            yield _partition_by_key_range(
                block_id, report(_deserialize_block(documents)), low_bits
            )


def _partition_by_key_range(
    block_id: int, report: BlockAggregate, low_bits: int, first_range: int = 0
) -> pa.RecordBatch:
    """Encode a partial aggregate as one row per range of keys differing only in ``low_bits``."""
    keys, values = report
    key_range = keys >> low_bits
    local_keys = keys & (1 << low_bits) - 1
    offsets = run_offsets(key_range)
    range_starts = offsets[:-1]
    deltas = local_keys - np.roll(local_keys, 1)
    deltas[range_starts] = local_keys[range_starts]
    return pa.record_batch(
        {
            "key_range": first_range + key_range[range_starts].astype(np.int64),
            "block": np.full(len(range_starts), block_id),
            "keys": to_varints(deltas, offsets),
            "values": to_varints(values.ravel(), offsets * values.shape[1]),
        }
    )


class _KeyRangeEntries:
    """Decoded partial aggregates shuffled to a task for one key range."""

    def __init__(self, spec: MergeSpec, rows: pa.Table):
        configure_allocator()
        self._merge, self._rows = spec, rows
        deltas, self._offsets = from_varints(rows["keys"])
        prefix_sums = np.cumsum(deltas)
        sizes = np.diff(self._offsets)
        keys = prefix_sums - np.repeat(
            (prefix_sums - deltas)[self._offsets[:-1]], sizes
        )
        values = from_varints(rows["values"])[0].reshape(len(keys), -1)
        self._own = spec.start(values, np.repeat(rows["block"].to_numpy(), sizes))
        self._order, sorted_keys = sort_keys(keys)
        self._runs = run_offsets(sorted_keys)
        self._keys = sorted_keys[self._runs[:-1]]

    def totals(self) -> BlockAggregate:
        """Return the per-key totals over these entries only."""
        sorted_rows = self._own.take(self._order, axis=0)
        return BlockAggregate(self._keys, self._merge.combine(sorted_rows, self._runs))

    def replies(self, totals: np.ndarray) -> pa.Table:
        """Build one result row per input block from corpus-wide totals in ascending key order."""
        key_indices = np.empty_like(self._order)
        key_indices[self._order] = parent_indices(np.diff(self._runs))
        totals = totals.reshape(len(self._keys), -1)
        results = self._merge.reply(self._own, totals.take(key_indices, axis=0))
        width = results.shape[1]
        sums = np.add.reduceat(results, self._offsets[:-1])
        return pa.table(
            {
                "key_range": self._rows["key_range"],
                "block": self._rows["block"],
                "replies": to_varints(results.ravel(), self._offsets * width),
                "sums": to_lists(sums.ravel(), np.arange(len(self._offsets)) * width),
            }
        )
