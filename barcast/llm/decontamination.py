"""Benchmark contamination detection using a prefix-filtered join of shingle sets."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barcast.llm.arrays import (
    DistinctKeys,
    lengths_to_offsets,
    parent_indices,
    slice_by_weight,
    concat_ranges,
    to_lists,
)
from barcast.llm.staging import workspace
from barcast.llm.window_join import WindowJoin, extract_words
from barcast.llm.words import (
    ASCII_NON_ALPHANUMERIC,
    ROW_OVERHEAD_BYTES,
    NGramHasher,
    HashedWords,
    apply_to_texts,
    split_words,
    slice_by_text_size,
)
from barcast.sources.scratch import materialize as stage_result

_OVERLAP = "struct<n_words: long, hit_words: array<int>, items: array<string>>"
_CANDIDATE_BATCH_SIZE = 1 << 19


@dataclass(frozen=True)
class OverlapRules:
    """Settings for matching benchmark text in documents.

    Each item is split into sliding windows of ``window_words`` words; a shorter item is a single
    window. A window is represented as a set of positional shingles of ``shingle_words`` words.
    It matches a document span of the same length that contains at least the fraction
    ``containment`` of that set; 1 requires the same words in the same order.

    A benchmark of up to ``broadcast_chars`` characters is sent to the tasks as an index of about
    ten times that size, and no text is shuffled. A larger benchmark uses a shuffle join.
    """

    window_words: int = 10
    shingle_words: int = 3
    containment: float = 1.0
    broadcast_chars: int = 8_000_000


def benchmark_overlap(
    docs: DataFrame, benchmark: DataFrame, rules: OverlapRules = OverlapRules()
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``hit_words`` positions and matched ``items`` for each row.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. The
    benchmark must have ``item_id`` and ``text`` columns. Item ids are returned as sorted strings.

    A null text in either table has no words. Duplicate item ids are listed once, and a null item
    id is listed as the empty string. Document ids are only passed through, so rows with null ids
    and duplicate rows are processed like any other.
    """
    return _with_overlap(docs.select("doc_id", "text"), benchmark, rules).select(
        "row.doc_id",
        "overlap.n_words",
        F.sort_array("overlap.hit_words").alias("hit_words"),
        F.sort_array("overlap.items").alias("items"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rules: OverlapRules = OverlapRules()
) -> DataFrame:
    """Drop rows that match a benchmark window; keep the rest unchanged, including null texts."""
    annotated = _with_overlap(docs, benchmark, rules)
    return annotated.where(F.size("overlap.hit_words") == 0).select("row.*")


def _with_overlap(
    docs: DataFrame, benchmark: DataFrame, rules: OverlapRules
) -> DataFrame:
    items = benchmark.select(F.col("item_id").cast("string"), "text").fillna("")
    size = items.agg(
        F.sum(F.length("item_id") + F.length("text") + ROW_OVERHEAD_BYTES)
    ).first()[0]
    strategy = (
        _overlap_by_index
        if (size or 0) <= rules.broadcast_chars
        else _overlap_by_shuffle
    )
    return strategy(docs, items, rules)


def _overlap_by_index(
    docs: DataFrame, items: DataFrame, rules: OverlapRules
) -> DataFrame:
    index = WindowIndex(items.toArrow(), rules)
    counts = docs.select("text").mapInArrow(
        index.count_shingles, "shingle long, count long"
    )
    totals = counts.groupBy("shingle").agg(F.sum("count").alias("count")).toArrow()
    frequency = np.zeros(index.n_shingles, np.int64)
    frequency[totals["shingle"].to_numpy()] = totals["count"].to_numpy()
    search = partial(index.search, index.prefixes(frequency))
    overlap = apply_to_texts(search, F.col("text"), _OVERLAP)
    return docs.select(F.struct("*").alias("row"), overlap.alias("overlap"))


def _overlap_by_shuffle(
    docs: DataFrame, items: DataFrame, rules: OverlapRules
) -> DataFrame:
    row_id = F.monotonically_increasing_id().alias("number")
    rows = stage_result(docs.select(F.struct("*").alias("row"), row_id))
    with workspace(docs.sparkSession) as stage:
        join = WindowJoin(
            items, rules.window_words, rules.shingle_words, rules.containment, stage
        )
        matches = stage_result(join.overlaps(rows.select("number", "row.text")))
    overlap = F.struct(
        F.size(extract_words(F.col("row.text"))),
        *(F.coalesce(name, F.array()) for name in ("hit_words", "items")),
    )
    return rows.join(matches, "number", "left").select(
        "row", overlap.cast(_OVERLAP).alias("overlap")
    )


class WindowIndex:
    """An index of distinct benchmark windows, represented as sets of shingle ids."""

    def __init__(self, items: pa.Table, rules: OverlapRules):
        words = split_words(items["text"], ASCII_NON_ALPHANUMERIC)
        hasher = NGramHasher(words.hashes)
        shingle_words = min(rules.shingle_words, rules.window_words)
        starts, widths, _ = words.windows(shingle_words)
        shingles = DistinctKeys(hasher.at(starts, widths))
        self.n_shingles = len(shingles.keys)
        self._shingles = pd.Index(shingles.keys)
        self._widths = np.unique(widths).tolist()
        self._shingle_at = np.zeros(len(words.hashes), np.int32)
        self._shingle_at[starts] = shingles.numbers

        starts, lengths, windows_per_item = words.windows(rules.window_words)
        windows = DistinctKeys(hasher.at(starts, lengths))
        self._start = starts[windows.first].astype(np.int32)
        self._length = lengths[windows.first].astype(np.int32)
        self._size = np.maximum(self._length - shingle_words + 1, 1)
        min_matches = np.ceil(np.round(rules.containment * self._size, 9))
        self._needed = np.maximum(min_matches, 1).astype(np.int32)

        encoded_ids = items["item_id"].combine_chunks().dictionary_encode()
        self._item_ids = encoded_ids.dictionary
        item_indices = np.repeat(encoded_ids.indices.to_numpy(), windows_per_item)
        pairs = np.unique(windows.numbers.astype(np.int64) << 32 | item_indices)
        self._items = pairs.astype(np.int32)
        self._item_offsets = lengths_to_offsets(
            np.bincount(pairs >> 32, minlength=len(self._start))
        )

    def count_shingles(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Count the occurrences of each indexed shingle in a partition."""
        counts = np.zeros(self.n_shingles, np.int64)
        for batch in batches:
            for chunk in slice_by_text_size(batch["text"]):
                words = split_words(batch["text"][chunk], ASCII_NON_ALPHANUMERIC)
                for shingles in self._look_up(words):
                    np.add.at(counts, shingles[shingles >= 0], 1)
        seen = np.flatnonzero(counts)
        yield pa.record_batch({"shingle": seen, "count": counts[seen]})

    def prefixes(
        self, frequency: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Build posting lists by shingle, as offsets, window ids and positions in the window.

        Prefix filter: a span missing at most m of a window's shingles must contain one of the
        m + 1 rarest.
        """
        window = parent_indices(self._size)
        position = concat_ranges(0, self._size)
        shingle = self._shingle_at[self._start[window] + position]
        rarest_first = np.lexsort((frequency[shingle], window))
        prefix = rarest_first[position <= (self._size - self._needed)[window]]
        prefix = prefix[np.argsort(shingle[prefix])]
        offsets = lengths_to_offsets(
            np.bincount(shingle[prefix], minlength=self.n_shingles)
        )
        return (
            offsets,
            window[prefix].astype(np.int32),
            position[prefix].astype(np.int32),
        )

    def search(self, prefixes: tuple[np.ndarray, ...], texts: pa.Array) -> pa.Array:
        """Return the word count, matched word positions and matched item ids of each text."""
        words = split_words(texts, ASCII_NON_ALPHANUMERIC)
        is_hit = np.zeros(len(words.hashes), bool)
        text_items = np.empty(0, np.int64)
        for text_idx, start, window in self._occurrences(prefixes, words):
            is_hit[concat_ranges(start, self._length[window])] = True
            text_idx, window = np.divmod(np.unique(text_idx << 32 | window), 1 << 32)
            first = self._item_offsets[window]
            count = np.diff(self._item_offsets)[window]
            pairs = (
                np.repeat(text_idx, count) << 32
                | self._items[concat_ranges(first, count)]
            )
            text_items = np.union1d(text_items, pairs)

        hits = np.flatnonzero(is_hit)
        hit_offsets = np.searchsorted(hits, words.offsets)
        positions = hits - np.repeat(words.offsets[:-1], np.diff(hit_offsets))
        item_offsets = lengths_to_offsets(
            np.bincount(text_items >> 32, minlength=len(texts))
        )
        columns = {
            "n_words": words.counts,
            "hit_words": to_lists(positions.astype(np.int32), hit_offsets),
            "items": to_lists(
                self._item_ids.take(text_items.astype(np.int32)), item_offsets
            ),
        }
        return pa.record_batch(columns).to_struct_array()

    def _look_up(self, words: HashedWords) -> Iterator[np.ndarray]:
        """For each shingle width, yield the shingle id starting at each word (-1 if none)."""
        hasher = NGramHasher(words.hashes)
        for width in self._widths:
            starts = concat_ranges(
                words.offsets[:-1], np.maximum(words.counts - width + 1, 0)
            )
            shingles = np.full(len(words.hashes), -1, np.int32)
            shingles[starts] = self._shingles.get_indexer(hasher.at(starts, width))
            yield shingles

    def _occurrences(self, prefixes: tuple[np.ndarray, ...], words: HashedWords):
        """Yield batches of verified matches as text indices, start positions and window ids."""
        offsets, posting_windows, posting_positions = prefixes
        for shingles in self._look_up(words):
            pos = np.flatnonzero(shingles >= 0)
            first = offsets[shingles[pos]]
            counts = offsets[shingles[pos] + 1] - offsets[shingles[pos]]
            for chunk in slice_by_weight(counts, _CANDIDATE_BATCH_SIZE):
                posting = concat_ranges(first[chunk], counts[chunk])
                word_idx = np.repeat(pos[chunk], counts[chunk])
                text_idx = np.searchsorted(words.offsets, word_idx, "right") - 1
                window = posting_windows[posting]
                start = word_idx - posting_positions[posting]
                # Discard candidates whose window extends past either end of the text.
                in_bounds = start >= words.offsets[text_idx]
                in_bounds &= start + self._length[window] <= words.offsets[text_idx + 1]
                text_idx = text_idx[in_bounds]
                start = start[in_bounds]
                window = window[in_bounds]
                is_match = (
                    self._contained(shingles, start, window) >= self._needed[window]
                )
                yield text_idx[is_match], start[is_match], window[is_match]

    def _contained(
        self, shingles: np.ndarray, start: np.ndarray, window: np.ndarray
    ) -> np.ndarray:
        match_counts = np.zeros(len(window), np.int32)
        size = self._size[window]
        for position in range(size.max(initial=0)):
            active = np.flatnonzero(size > position)
            expected = self._shingle_at[self._start[window[active]] + position]
            match_counts[active] += shingles[start[active] + position] == expected
        return match_counts
