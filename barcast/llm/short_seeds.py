"""Find near-duplicate passages using word n-gram seeds short enough to match despite edits.

Seeds are bucketed by the first document that contains them, so all occurrences of a seed land in
the same bucket. Each document contributes regions: clusters of nearby seeds plus their surrounding
words. Lower bounds on shared seeds, bigrams and words prune most candidates before alignment.
"""

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barcast.llm.arrays import (
    DistinctKeys,
    from_binary,
    mix64,
    lengths_to_offsets,
    parent_indices,
    slice_by_weight,
    concat_ranges,
    configure_allocator,
    run_offsets,
    to_binary,
    to_lists,
)
from barcast.llm.blocks import Blocks, MergeSpec, BlockAggregate, reduce_by_column
from barcast.llm.chaining import Alignment
from barcast.llm.extension import best_extensions
from barcast.llm.staging import Stage
from barcast.llm.words import NGramHasher, split_words
from barcast.session import get_shuffle_partitions

WORD_CODE = np.dtype("<u4")
SEEDS_PER_BYTE = 0.17
# Buckets with more words than this are split into chunks; each chunk pair is one unit of work.
CHUNK_WORDS = 1 << 21

_HIT_BATCH_SIZE = 1 << 20
_CELL_BATCH_SIZE = 1 << 22
_ALIGNMENT_BATCH_SIZE = 1024
# Prefix filter: a region skips its most frequent bigrams, leaving this many required matches.
_RARE_PAIRS = 3
_VOCABULARY_SLOTS = 1 << 12
_TEXTS_DDL = (
    "doc_id long, digest long, words binary,"
    " regions array<struct<bucket long, offset long, length long, seeds array<int>>>"
)
_PASSAGE_COLUMNS = (
    "doc_id",
    "digest",
    "source_doc_id",
    "source_digest",
    "seed",
    *Alignment._fields,
)


class PassageBounds:
    """Pruning bounds derived from a minimum passage length and similarity.

    An alignment column is a match or an edit. Every passage contains a passage with fewer than
    ``2 * min_words`` matches, which ends within ``reach`` words of any of its seeds. That in turn
    contains a window of ``min_words`` to ``2 * min_words`` columns that meets the same similarity
    threshold, and each edit breaks at most n of the window's n-grams.

    Attributes:
        seed_words: Length of the longest exact word match guaranteed in every window.
        spans: Maps each minimum seed count of a window to the maximum span of those seeds in words.
        pairs: Minimum number of bigrams a window shares within ``pair_reach`` words of any seed.
    """

    def __init__(self, min_words: int, similarity: float):
        self.min_words = min_words
        self.similarity = Fraction(similarity).limit_denominator()
        edits = {
            n: int(n * (1 - self.similarity)) for n in range(min_words, 2 * min_words)
        }
        self.seed_words = width = min(n // (count + 1) for n, count in edits.items())
        self.spans = {n + 1 - width * (count + 1): n for n, count in edits.items()}
        self.pairs = min(n - 1 - 2 * count for n, count in edits.items())
        self.pair_reach = self.pairs + 1 + 2 * max(edits.values()) - width
        self.reach = int((2 * min_words - 1) / self.similarity) - width
        if self.pairs < 1:
            raise ValueError(
                "passages this short or dissimilar need not share two adjacent words"
            )


def texts_with_regions(blocks: Blocks, bounds: PassageBounds) -> DataFrame:
    """Return the ``words`` and ``regions`` of each text that has at least one region.

    The blocks must also contain each text's ``digest`` and the ``starts`` and ``ends`` of its known
    passages. A seed is open if it occurs in an earlier document and no known passage covers it.
    Regions encode each seed as ``2 * position + is_open``.
    """
    seed = partial(_Seeds, bounds.seed_words, blocks.key_bits)
    merge = MergeSpec(reduce_by_column(np.minimum, np.maximum), _build_reply, _id_range)
    seed_replies = blocks.pool(
        partial(_aggregate_seeds, seed), merge, blocks.key_bits, SEEDS_PER_BYTE
    )
    return blocks.finish(partial(_find_regions, seed, bounds), _TEXTS_DDL, seed_replies)


def find_seeded_passages(
    texts: DataFrame, bounds: PassageBounds, stage: Stage
) -> DataFrame:
    """Extend the open seeds of staged texts into passages within ``bounds.reach`` of each seed."""
    regions = texts.select("doc_id", "digest", "words", F.inline("regions"))
    last_open_id = F.max(
        F.when(F.exists("seeds", lambda seed: seed % 2 == 1), F.col("doc_id"))
    )
    buckets = regions.groupBy("bucket").agg(
        F.sum("length").alias("size"), last_open_id.alias("last")
    )
    num_chunks = F.ceil(F.col("size") / CHUNK_WORDS)
    buckets = stage(buckets.dropna(subset="last").withColumn("chunks", num_chunks))
    shuffle_words = buckets.agg(F.sum(F.col("size") * F.col("chunks"))).first()[0] or 1
    input_words = (
        texts.agg(F.sum(F.length("words") / WORD_CODE.itemsize)).first()[0] or 1
    )

    offset, length = (F.col(name) * WORD_CODE.itemsize for name in ("offset", "length"))
    batch = F.pmod(F.xxhash64("bucket"), math.ceil(2 * shuffle_words / CHUNK_WORDS))
    tile_keys = {
        "batch": F.when(F.col("chunks") > 1, F.col("bucket")).otherwise(batch),
        "low": F.least("chunk", "other"),
        "high": F.greatest("chunk", "other"),
    }
    schema = ", ".join(f"{name} long" for name in _PASSAGE_COLUMNS)

    candidate_regions = (
        regions.drop("words")
        .join(buckets, "bucket")
        .filter(F.col("doc_id") <= F.col("last"))
    )
    region_list = F.collect_list(
        F.struct("bucket", "offset", "length", "seeds", "chunks")
    )
    regions_by_text = candidate_regions.groupBy("doc_id", "digest").agg(
        region_list.alias("wanted")
    )
    candidate_texts = texts.drop("regions").join(regions_by_text, ["doc_id", "digest"])
    # Regions overlap, so shuffle them in several passes, each about the size of the input texts.
    num_passes = math.ceil(shuffle_words / max(input_words, 64 * CHUNK_WORDS))
    if num_passes > 1:
        # The pass count grows with the corpus; without staging, each pass would reshuffle all texts.
        candidate_texts = stage(candidate_texts)

    def run_pass(pass_index: int) -> DataFrame:
        return (
            candidate_texts.select("doc_id", "digest", "words", F.inline("wanted"))
            .filter(batch % num_passes == pass_index)
            .withColumn("words", F.substr("words", offset + 1, length))
            .withColumn(
                "chunk", F.pmod(F.xxhash64("doc_id", "offset"), F.col("chunks"))
            )
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
            .withColumns(tile_keys)
            .repartition(
                get_shuffle_partitions(texts.sparkSession), "chunks", *tile_keys
            )
            .groupBy("chunks", *tile_keys)
            .applyInArrow(lambda rows: _Tile(bounds, rows).passages(), schema)
        )

    return reduce(
        DataFrame.union,
        [stage(run_pass(pass_index)) for pass_index in range(num_passes)],
    )


class _Seeds:
    """All n-grams of ``width`` words in a block, with their document index (``doc``) and id."""

    def __init__(self, width: int, key_bits: int, block: pa.Table):
        self.words = split_words(block["text"])
        counts = np.maximum(self.words.counts - width + 1, 0)
        self.starts = concat_ranges(self.words.offsets[:-1], counts)
        self.doc = parent_indices(counts)
        self.ids = block["doc_id"].to_numpy()[self.doc]
        keys = NGramHasher(self.words.hashes).at(self.starts, width)
        self.distinct = DistinctKeys(keys >> 64 - key_bits)


def _aggregate_seeds(seed, block: pa.Table) -> BlockAggregate:
    seeds = seed(block)
    first_ids = seeds.ids[seeds.distinct.first]
    key_index = seeds.distinct.numbers
    has_later = np.zeros(len(first_ids), np.int64)
    has_later[key_index[seeds.ids != first_ids[key_index]]] = 1
    return BlockAggregate(seeds.distinct.keys, np.column_stack([first_ids, has_later]))


def _id_range(reported: np.ndarray, blocks: np.ndarray) -> np.ndarray:
    """Return each seed's first document id and a value that is larger only if a later one has it."""
    return np.column_stack([reported[:, 0], reported[:, 0] + reported[:, 1]])


def _build_reply(own: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Return each seed's local minus global first id, and whether multiple documents share it."""
    return np.column_stack([own[:, 0] - totals[:, 0], totals[:, 1] > totals[:, 0]])


def _find_regions(
    seed, bounds: PassageBounds, block: pa.Table, replies: np.ndarray
) -> pa.Table:
    seeds, width = seed(block), bounds.seed_words
    words = seeds.words
    key_index = seeds.distinct.numbers
    id_delta, is_shared = replies.reshape(-1, 2).T
    selected = np.flatnonzero(is_shared[key_index])
    selected = selected[
        _dense_seed_mask(seeds.starts[selected] + (seeds.doc[selected] << 32), bounds)
    ]
    bucket = (seeds.ids[seeds.distinct.first] - id_delta)[key_index[selected]]
    order = np.lexsort((bucket, seeds.doc[selected]))
    selected, bucket = selected[order], bucket[order]
    doc = seeds.doc[selected]
    start = seeds.starts[selected]

    base = words.offsets[pc.list_parent_indices(block["starts"]).to_numpy()]
    starts, ends = (
        base + pc.list_flatten(block[name]).to_numpy() for name in ("starts", "ends")
    )
    is_known = _range_mask(starts, ends - width + 1, len(words.hashes))[start]
    is_open = (bucket < seeds.ids[selected]) & ~is_known

    position = start - words.offsets[doc]
    runs = run_offsets(
        doc, bucket, np.cumsum(np.diff(position, prepend=0) > bounds.pair_reach)
    )
    first, last = runs[:-1], runs[1:] - 1
    offset = np.maximum(position[first] - bounds.reach, 0)
    end = np.minimum(position[last] + width + bounds.reach, words.counts[doc[first]])
    encoded_seeds = (
        2 * (position - np.repeat(offset, np.diff(runs))) + is_open
    ).astype(np.int32)
    regions = pa.StructArray.from_arrays(
        [bucket[first], offset, end - offset, to_lists(encoded_seeds, runs)],
        ["bucket", "offset", "length", "seeds"],
    )
    region_counts = np.bincount(doc[first], minlength=len(block))
    texts = {
        "doc_id": block["doc_id"],
        "digest": block["digest"],
        "words": to_binary(words.hashes.astype(WORD_CODE), words.offsets),
        "regions": to_lists(regions, lengths_to_offsets(region_counts)),
    }
    return pa.table(texts).filter(region_counts > 0)


def _dense_seed_mask(positions: np.ndarray, bounds: PassageBounds) -> np.ndarray:
    """Return a mask of the shared seeds with enough nearby seeds to form a passage window."""
    ends = np.zeros(len(positions), np.int64)
    for count, span in sorted(bounds.spans.items()):
        last = positions[count - 1 :]
        window_starts = np.flatnonzero(
            last - positions[: len(last)] + bounds.seed_words <= span
        )
        ends[window_starts] = window_starts + count
    return np.maximum.accumulate(ends) > np.arange(len(positions))


def _range_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of the indices below ``size`` that fall in any of the half-open ranges."""
    start_counts, end_counts = (
        np.bincount(indices, minlength=size + 1) for indices in (starts, ends)
    )
    return np.cumsum(start_counts - end_counts)[:size] > 0


class _Tile:
    """A group of regions to compare with each other, sorted by bucket and document id."""

    def __init__(self, bounds: PassageBounds, rows: pa.Table):
        configure_allocator()
        sort_keys = ("bucket", "doc_id", "digest", "offset")
        rows = rows.sort_by([(name, "ascending") for name in sort_keys])
        self.bounds, self.size = bounds, len(rows)
        self.bucket, self.ids, self.digest, self.offset = (
            rows[name].to_numpy() for name in sort_keys
        )
        self.chunk = rows["chunk"].to_numpy()
        self.one_chunk = rows["low"][0] == rows["high"][0]
        words, self.edges = from_binary(rows["words"], WORD_CODE)
        # Codes 0 and 1 are reserved as out-of-bounds padding for the source and target respectively.
        self.words = np.maximum(words, 2)
        encoded_seeds = pc.list_flatten(rows["seeds"]).to_numpy()
        counts = pc.list_value_length(rows["seeds"]).to_numpy()
        self.seed_edges = lengths_to_offsets(counts)
        self.region = parent_indices(counts)
        self.seeds = self.edges[self.region] + encoded_seeds // 2
        self.is_open = encoded_seeds % 2 == 1

        keys = np.zeros(len(encoded_seeds), np.uint64)
        for step in range(bounds.seed_words):
            keys = mix64(keys + self.words[self.seeds + step])
        self.keys = DistinctKeys(keys).numbers.astype(np.int64) * self.size
        self.by_key = np.argsort(self.keys + self.region, kind="stable")
        self.holders = (self.keys + self.region)[self.by_key]

        fingerprints = mix64(self.bucket)
        for column in (
            rows["words"].combine_chunks(),
            to_binary(encoded_seeds // 2, self.seed_edges),
        ):
            fingerprints = mix64(
                fingerprints
                + column.dictionary_encode().indices.to_numpy().astype(np.uint64)
            )
        self.is_original = np.zeros(self.size, bool)
        self.is_original[DistinctKeys(fingerprints).first] = True

    def passages(self) -> pa.Table:
        results = [np.empty((0, len(_PASSAGE_COLUMNS)), np.int64)]
        for regions, sources in self._candidates():
            target_seeds, source_seeds = self._shared_runs(regions, sources)
            for start in range(0, len(target_seeds), _ALIGNMENT_BATCH_SIZE):
                batch = slice(start, start + _ALIGNMENT_BATCH_SIZE)
                results.append(self._settle(target_seeds[batch], source_seeds[batch]))
        return pa.table(dict(zip(_PASSAGE_COLUMNS, np.concatenate(results).T.copy())))

    def _candidates(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield regions with open seeds, paired with earlier regions that may share enough bigrams.

        Sources are scanned in rounds of increasing size, earliest first, until no open seeds or
        sources remain. Only the first of a set of duplicate regions is used as a source.
        """
        min_hits = min(_RARE_PAIRS, self.bounds.pairs)
        index, region, key, low, stop = self._rare_pairs(self.bounds.pairs - min_hits)
        entry_region = index % self.size
        bucket_offsets = run_offsets(self.bucket)
        bucket_start = np.repeat(bucket_offsets[:-1], np.diff(bucket_offsets))
        scan_limit = 2
        while len(region):
            high = np.minimum(
                np.searchsorted(index, key + bucket_start[region] + scan_limit), stop
            )
            offsets, counts = run_offsets(region), high - low
            for batch in slice_by_weight(
                np.add.reduceat(counts, offsets[:-1]), _HIT_BATCH_SIZE
            ):
                lookups = slice(offsets[batch.start], offsets[batch.stop])
                hits = np.repeat(region[lookups] * self.size, counts[lookups])
                hits += entry_region[concat_ranges(low[lookups], counts[lookups])]
                hits.sort()
                runs = run_offsets(hits)
                targets, sources = np.divmod(
                    hits[runs[:-1][np.diff(runs) >= min_hits]], self.size
                )
                in_tile = self.one_chunk | (self.chunk[targets] != self.chunk[sources])
                targets = targets[in_tile]
                sources = sources[in_tile]
                for sub_batch in slice_by_weight(
                    np.diff(self.edges)[targets] + _VOCABULARY_SLOTS, _CELL_BATCH_SIZE
                ):
                    yield self._with_enough_words(
                        targets[sub_batch], sources[sub_batch]
                    )
            is_active = (high < stop) & self._has_open()[region]
            region, key, low, stop = (
                values[is_active] for values in (region, key, high, stop)
            )
            scan_limit *= 4

    def _rare_pairs(self, num_skipped: int) -> tuple[np.ndarray, ...]:
        """Build an inverted index of bigrams near seeds, plus lookups for regions with open seeds.

        An entry is a bigram key plus a region index. A lookup is a region, a key and the range of
        entries from earlier documents. Each region omits its ``num_skipped`` longest ranges.
        """
        reach = self.bounds.pair_reach
        width = self.bounds.seed_words
        starts = np.maximum(self.seeds[self.seed_edges[:-1]] - reach, self.edges[:-1])
        ends = np.minimum(
            self.seeds[self.seed_edges[1:] - 1] + width + reach, self.edges[1:]
        )
        positions = concat_ranges(starts, ends - starts - 1)
        region = parent_indices(ends - starts - 1)
        entries = mix64(self.bucket)[region] + self.words[positions + 1]
        entries = mix64(entries + (self.words[positions].astype(np.uint64) << 32))
        entries = (entries >> self.size.bit_length() + 2).view(
            np.int64
        ) * self.size + region
        entries.sort()
        # Give each repeat of a bigram in a region its own key, since each needs a separate match.
        entries += concat_ranges(0, np.diff(run_offsets(entries))) * self.size
        entries.sort()
        key_counts = np.diff(run_offsets(entries // self.size))
        entries = entries[np.repeat(key_counts > 1, key_counts)]
        region = entries % self.size
        index = entries[self.is_original[region]]
        index = index[run_offsets(index)[:-1]]

        needs_lookup = self._has_open()[region]
        key = (entries - region)[needs_lookup]
        region = region[needs_lookup]
        doc_offsets = run_offsets(self.bucket, self.ids)
        doc_start = np.repeat(doc_offsets[:-1], np.diff(doc_offsets))[region]
        low = np.searchsorted(index, key)
        stop = np.searchsorted(index, key + doc_start)
        order = np.argsort(region * self.size - (stop - low))
        selected = order[
            (concat_ranges(0, np.bincount(region)) >= num_skipped) & (stop > low)[order]
        ]
        return index, region[selected], key[selected], low[selected], stop[selected]

    def _with_enough_words(
        self, own: np.ndarray, sources: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Keep the region pairs that share enough words for a passage, ignoring word order."""
        sizes = np.diff(self.edges)
        span = self.bounds.min_words
        similarity = self.bounds.similarity

        def get_slots(regions: np.ndarray) -> np.ndarray:
            words = self.words[concat_ranges(self.edges[regions], sizes[regions])]
            return parent_indices(sizes[regions]) * _VOCABULARY_SLOTS + (
                words & _VOCABULARY_SLOTS - 1
            )

        vocabularies = np.zeros(len(sources) * _VOCABULARY_SLOTS, bool)
        vocabularies[get_slots(sources)] = True
        matches = vocabularies[get_slots(own)]
        pair = parent_indices(sizes[own])
        scores = matches * similarity.denominator - similarity.numerator
        # Offset each pair far below the previous one so a single running minimum works for all.
        prefix_sums = np.cumsum(scores) - (pair << 50)
        running_min = np.minimum.accumulate(
            np.where(matches, prefix_sums - scores, 1 << 50)
        )
        ends = np.flatnonzero(matches[span - 1 :]) + span - 1
        selected = np.unique(
            pair[ends[prefix_sums[ends] >= running_min[ends - span + 1]]]
        )
        return own[selected], sources[selected]

    def _has_open(self) -> np.ndarray:
        return np.logical_or.reduceat(self.is_open, self.seed_edges[:-1])

    def _shared_runs(
        self, regions: np.ndarray, sources: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the target and source seeds at the midpoint of each shared run of open seeds."""
        counts = np.diff(self.seed_edges)[regions]
        seeds = concat_ranges(self.seed_edges[regions], counts)
        source = np.repeat(sources, counts)
        seeds, source = seeds[self.is_open[seeds]], source[self.is_open[seeds]]
        lookup_keys = self.keys[seeds] + source
        low, high = (
            np.searchsorted(self.holders, lookup_keys, side)
            for side in ("left", "right")
        )
        offsets, counts = run_offsets(self.region[seeds], source), high - low
        midpoints = [np.empty((2, 0), np.int64)]
        for batch in slice_by_weight(
            np.add.reduceat(counts, offsets[:-1]), _HIT_BATCH_SIZE
        ):
            lookups = np.arange(offsets[batch.start], offsets[batch.stop])
            # Only periodic text produces enough hits between two regions to need a further split.
            for sub_batch in (
                lookups[part]
                for part in slice_by_weight(counts[lookups], 2 * _HIT_BATCH_SIZE)
            ):
                target_seeds = np.repeat(seeds[sub_batch], counts[sub_batch])
                source_seeds = self.by_key[
                    concat_ranges(low[sub_batch], counts[sub_batch])
                ]
                pair = self.region[target_seeds] * self.size + self.region[source_seeds]
                diagonal = self.seeds[source_seeds] - self.seeds[target_seeds]
                order = np.lexsort((diagonal, pair))
                run_key = self.seeds[target_seeds[order]] - np.arange(len(order))
                runs = run_offsets(pair[order], diagonal[order], run_key)
                midpoint = order[(runs[:-1] + runs[1:]) // 2]
                midpoints.append(
                    np.stack([target_seeds[midpoint], source_seeds[midpoint]])
                )
        return tuple(np.concatenate(midpoints, axis=1))

    def _settle(self, own: np.ndarray, source_seeds: np.ndarray) -> np.ndarray:
        """Align seed pairs and return the passages that cover an open seed, closing those seeds."""
        bounds = self.bounds
        width = self.bounds.seed_words
        is_active = self._has_open()[self.region[own]]
        own, source_seeds, steps = (
            own[is_active],
            source_seeds[is_active],
            np.arange(bounds.reach)[:, None],
        )
        left, right = (
            (self._around(own, offsets, 1), self._around(source_seeds, offsets, 0))
            for offsets in (-1 - steps, width + steps)
        )
        pairs, extensions = best_extensions(
            left, right, width, bounds.min_words, bounds.similarity
        )
        own, source_seeds = own[pairs], source_seeds[pairs]
        lows = np.searchsorted(self.seeds, self.seeds[own] - extensions[:, 0])
        highs = np.searchsorted(self.seeds, self.seeds[own] + extensions[:, 1], "right")
        is_new = np.zeros(len(own), bool)
        for i, (low, high) in enumerate(zip(lows.tolist(), highs.tolist())):
            is_new[i] = self.is_open[low:high].any()
            self.is_open[low:high] = False
        (*target, target_pos), (*source, source_pos) = self._origin(own), self._origin(
            source_seeds
        )
        spans = np.column_stack(
            [target_pos, target_pos + width, source_pos, source_pos + width]
        )
        spans += extensions[:, :4] * [-1, 1, -1, 1]
        return np.column_stack(
            [*target, *source, target_pos, spans, extensions[:, 4:]]
        )[is_new]

    def _around(
        self, seeds: np.ndarray, steps: np.ndarray, fill_value: int
    ) -> np.ndarray:
        positions = self.seeds[seeds] + steps
        region = self.region[seeds]
        in_bounds = (positions >= self.edges[region]) & (
            positions < self.edges[region + 1]
        )
        return np.where(in_bounds, self.words.take(positions, mode="clip"), fill_value)

    def _origin(self, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        region = self.region[seeds]
        position = self.seeds[seeds] - self.edges[region] + self.offset[region]
        return self.ids[region], self.digest[region], position
