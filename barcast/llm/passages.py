"""Detect exact and near-duplicate passages across documents using seed-chain-align."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from barcast.llm.arrays import DistinctKeys, concat_ranges, run_offsets
from barcast.llm.blocks import Blocks, MergeSpec, BlockAggregate
from barcast.llm.chaining import (
    MAX_GAP_WORDS,
    Alignment,
    Anchor,
    align,
    build_chains,
    find_anchors,
)
from barcast.llm.expressions import bind
from barcast.llm.short_seeds import (
    SEEDS_PER_BYTE,
    WORD_CODE,
    PassageBounds,
    find_seeded_passages,
    texts_with_regions,
)
from barcast.llm.skew import salted_join
from barcast.llm.staging import Stage, workspace
from barcast.llm.words import NGramHasher, split_words
from barcast.session import get_shuffle_partitions
from barcast.sources.scratch import materialize as stage_result

# A seed's reply code is one of these two sentinels, or its source position plus _PLACE_BASE.
_UNSHARED, _IS_SOURCE, _PLACE_BASE = 0, 1, 2

# Each row holds a chain with its surrounding words or, if anchors is null, a source's full text.
_CHAINS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "digest": pa.int64(),
        "words": pa.binary(),
        "offset": pa.int32(),
        "source_doc_id": pa.int64(),
        "source_offset": pa.int32(),
        "source_length": pa.int32(),
        "anchors": pa.list_(pa.list_(pa.int32())),
    }
)
_PASSAGES_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "digest": pa.int64(),
        "start_word": pa.int32(),
        "end_word": pa.int32(),
        "source_doc_id": pa.int64(),
        "source_start_word": pa.int32(),
        "source_end_word": pa.int32(),
        "edits": pa.int32(),
        "similarity": pa.float64(),
    }
)


@dataclass(frozen=True)
class PassageRules:
    """Thresholds that define a repeated passage.

    A passage has at least ``min_words`` words, its first and last words match the source, and
    ``matches / (matches + edits)`` is at least ``similarity``. Seed lengths are derived from these
    thresholds.
    """

    min_words: int = 50
    similarity: float = 0.8


def repeated_passages(
    docs: DataFrame, rules: PassageRules = PassageRules()
) -> DataFrame:
    """Return one row per passage that a document shares with a source document with a lower id.

    Each row has ``doc_id`` and ``source_doc_id``, the word range in each (0-based, end exclusive),
    the number of word ``edits`` and the ``similarity``. Words are split on whitespace and compared
    after ASCII lowercasing. Passages within a document may overlap.

    Every n-gram of ``min_words`` words is matched to its first occurrence in the corpus, so a
    passage in n documents yields n - 1 rows, with the earliest document as their source. Outside
    these passages, each short n-gram is checked against the earlier documents that contain it until
    one yields a passage. A passage ends where the texts stop matching, even if the thresholds
    would allow additional unrelated words. Passages nested in another passage are dropped.

    Null, blank and short texts yield no rows, nor does text repeated within a single id. Duplicate
    rows count once, and rows with a null id are ignored.
    """
    keyed_docs = docs.select(F.col("doc_id").cast("long"), "text").dropna(
        subset="doc_id"
    )
    # The digest distinguishes different texts that share an id.
    keyed_docs = keyed_docs.withColumn("digest", F.xxhash64("text"))
    spark = docs.sparkSession
    bounds = PassageBounds(rules.min_words, rules.similarity)
    with workspace(spark) as stage:
        with workspace(spark) as temp_stage:
            long_seed_df = stage(
                _find_long_seed_passages(keyed_docs, rules, temp_stage)
            )
        covered_ranges = long_seed_df.groupBy("doc_id", "digest").agg(
            F.collect_list("start_word").alias("starts"),
            F.collect_list("end_word").alias("ends"),
        )
        with workspace(spark) as temp_stage:
            blocks = Blocks(
                keyed_docs.join(covered_ranges, ["doc_id", "digest"], "left"),
                temp_stage,
            )
            texts = stage(texts_with_regions(blocks, bounds))
        short_seed_df = _find_short_seed_passages(texts, rules, bounds, stage)
        return stage_result(
            _drop_nested_passages(long_seed_df.union(short_seed_df))
            .drop("digest")
            .distinct()
        )


def remove_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """Remove each passage's words, and their trailing whitespace, from its document.

    The source occurrence is kept. All rows and columns are preserved, and null text stays null.
    """
    cuts = passages.groupBy("doc_id").agg(
        F.collect_list(F.struct("start_word", "end_word")).alias("cuts")
    )
    joined = docs.select("doc_id", F.struct("*").alias("row")).join(
        cuts, "doc_id", "left"
    )
    text, cuts = F.col("row.text"), F.col("cuts")

    def remove_word_ranges(words: Column) -> Column:
        removed_indices = F.transform(
            cuts, lambda cut: F.sequence(cut.start_word, cut.end_word - 1)
        )
        retained_indices = F.array_except(
            F.transform(words, lambda _, i: i), F.flatten(removed_indices)
        )
        return F.array_join(F.transform(retained_indices, lambda i: words[i]), "")

    cleaned_text = bind(
        F.regexp_extract_all(text, F.lit(r"\G\s*+\S++\s*+"), 0), remove_word_ranges
    )
    row = F.col("row").withField(
        "text", F.when(cuts.isNull(), text).otherwise(cleaned_text)
    )
    return joined.select(row.alias("row")).select("row.*")


def _find_long_seed_passages(
    keyed_docs: DataFrame, rules: PassageRules, stage: Stage
) -> DataFrame:
    """Find passages that contain an exact match of at least ``min_words`` words.

    The join is salted to spread frequently quoted sources across tasks.
    """
    blocks = Blocks(keyed_docs, stage)
    seed = partial(_Seeds, rules, blocks.key_bits)
    merge_spec = MergeSpec(_first_occurrences, _build_reply, _occurrence_rows)
    firsts = blocks.pool(
        partial(_aggregate_seeds, seed), merge_spec, blocks.key_bits, SEEDS_PER_BYTE
    )
    chain_rows = stage(
        blocks.finish(
            partial(_chain_seeds, seed), from_arrow_schema(_CHAINS_SCHEMA), firsts
        )
    )
    is_chain = F.col("source_doc_id").isNotNull()
    sources = (
        chain_rows.where(~is_chain)
        .select("doc_id", "words")
        .toDF("source_doc_id", "source")
    )
    offset, length = (
        F.col(f"source_{n}") * WORD_CODE.itemsize for n in ("offset", "length")
    )
    pairs = salted_join(chain_rows.where(is_chain), sources, "source_doc_id")
    pairs = pairs.withColumn("source", F.substr("source", offset + 1, length))
    align_partition = partial(_align_batches, partial(_align_chain, rules))
    return pairs.mapInArrow(align_partition, from_arrow_schema(_PASSAGES_SCHEMA))


def _find_short_seed_passages(
    texts: DataFrame, rules: PassageRules, bounds: PassageBounds, stage: Stage
) -> DataFrame:
    """Find passages from short seeds in unmatched regions, and extend each in both directions."""
    doc_keys = ["doc_id", "digest"]
    source_keys = ["source_doc_id", "source_digest"]
    seed_alignments = F.collect_set(F.array("seed", *Alignment._fields)).alias("seeded")
    pairs = (
        find_seeded_passages(texts, bounds, stage)
        .groupBy(*doc_keys, *source_keys)
        .agg(seed_alignments)
    )
    words = texts.select(*doc_keys, "words")
    pairs = pairs.join(words.toDF(*source_keys, "source"), source_keys)
    pairs = pairs.repartition(
        get_shuffle_partitions(texts.sparkSession), *doc_keys
    ).join(words, doc_keys)
    align_partition = partial(
        _align_batches, partial(_align_seeded_passages, rules, bounds.seed_words)
    )
    return pairs.mapInArrow(align_partition, from_arrow_schema(_PASSAGES_SCHEMA))


def _drop_nested_passages(passages: DataFrame) -> DataFrame:
    """Drop passages nested in another of the same text, breaking ties by lowest source id."""
    tiebreakers = (
        "source_doc_id",
        "edits",
        "source_start_word",
        "source_end_word",
        F.desc("similarity"),
    )
    window = Window.partitionBy("doc_id", "digest").orderBy(
        "start_word", F.desc("end_word"), *tiebreakers
    )
    prev_max_end = F.max("end_word").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_max_end = passages.withColumn("reached", F.coalesce(prev_max_end, F.lit(0)))
    return with_max_end.where(F.col("end_word") > F.col("reached")).drop("reached")


class _Seeds:
    """A block's long seeds, each with a ``doc`` index, word position (``place``) and ``length``."""

    def __init__(self, rules: PassageRules, key_bits: int, block: pa.Table):
        self.rules = rules
        self.ids = block["doc_id"].to_numpy()
        self.digests = block["digest"].to_numpy()
        self.words = split_words(block["text"])
        hasher = NGramHasher(self.words.hashes)
        counts = np.maximum(self.words.counts - rules.min_words + 1, 0)
        starts = concat_ranges(self.words.offsets[:-1], counts)
        self.length = np.full(len(starts), rules.min_words)
        self.doc = np.searchsorted(self.words.offsets, starts, "right") - 1
        self.place = starts - self.words.offsets[self.doc]
        self.distinct = DistinctKeys(hasher.at(starts, self.length) >> 64 - key_bits)

    def codes(self, doc_idx: int) -> np.ndarray:
        start, end = self.words.offsets[doc_idx : doc_idx + 2]
        return self.words.hashes[start:end].astype(WORD_CODE)


def _aggregate_seeds(seed, block: pa.Table) -> BlockAggregate:
    seeds = seed(block)
    first_idx = seeds.distinct.first
    occurrences = np.column_stack(
        [seeds.ids[seeds.doc[first_idx]], seeds.place[first_idx]]
    )
    return BlockAggregate(seeds.distinct.keys, occurrences)


def _occurrence_rows(occurrences: np.ndarray, blocks: np.ndarray) -> np.ndarray:
    """Build a (document id, word position, block, block count) row for each seed occurrence."""
    return np.column_stack([occurrences, blocks, np.ones_like(blocks)])


def _first_occurrences(holders: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For each seed the holder with the smallest id, and the smallest block if that id repeats."""
    (ids, _, blocks, counts), starts, sizes = holders.T, offsets[:-1], np.diff(offsets)

    def is_group_min(values: np.ndarray) -> np.ndarray:
        return values == np.repeat(np.minimum.reduceat(values, starts), sizes)

    is_first = is_group_min(np.where(is_group_min(ids), blocks, np.iinfo(np.int64).max))
    firsts = holders.compress(is_first, axis=0)
    firsts[:, -1] = np.add.reduceat(counts, starts)
    return firsts


def _build_reply(own: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Encode each seed's first occurrence as a document id delta and a position or sentinel."""
    (ids, _, blocks, _), (first_id, first_pos, first_block, n_blocks) = own.T, firsts.T
    code = np.where(ids == first_id, _UNSHARED, first_pos + _PLACE_BASE)
    code[(blocks == first_block) & (n_blocks > 1)] = _IS_SOURCE
    return np.column_stack([ids - first_id, code])


def _chain_seeds(seed, block: pa.Table, replies: np.ndarray) -> pa.Table:
    seeds = seed(block)
    id_delta, code = replies.reshape(-1, 2).T
    first_idx = seeds.distinct.first
    key_idx = seeds.distinct.numbers
    source_id = seeds.ids[seeds.doc[first_idx]] - id_delta
    source_pos = np.where(id_delta == 0, seeds.place[first_idx], code - _PLACE_BASE)

    matched = np.flatnonzero(source_id[key_idx] != seeds.ids[seeds.doc])
    matched_keys = key_idx[matched]
    is_source = code == _IS_SOURCE
    is_source[matched_keys[id_delta[matched_keys] == 0]] = True
    rows = [
        {"doc_id": seeds.ids[doc_idx], "words": seeds.codes(doc_idx).tobytes()}
        for doc_idx in np.unique(seeds.doc[first_idx[is_source]])
    ]
    pos = seeds.place[matched]
    length = seeds.length[matched]
    matches = _merge_adjacent_seeds(
        seeds.doc[matched],
        source_id[matched_keys],
        pos,
        source_pos[matched_keys],
        length,
    )
    for start, end in pairwise(run_offsets(matches[:, 0], matches[:, 1])):
        anchors = sorted(map(Anchor._make, matches[start:end, 2:].tolist()))
        rows += _chain_rows(seeds, *matches[start, :2], anchors)
    return pa.Table.from_pylist(rows, _CHAINS_SCHEMA)


def _merge_adjacent_seeds(doc_idx, source_id, pos, source_pos, length) -> np.ndarray:
    """Merge overlapping or adjacent seeds on each diagonal into rows of the same five fields."""
    order = np.lexsort((pos, pos - source_pos, source_id, doc_idx))
    matches = np.column_stack([doc_idx, source_id, pos, source_pos, length])[order]
    doc_idx, source_id, pos, source_pos, length = matches.T
    diagonals = run_offsets(doc_idx, source_id, pos - source_pos)
    # Shift each diagonal into a disjoint range so a single running maximum handles all of them.
    start = pos + (np.repeat(diagonals[:-1], np.diff(diagonals)) << 32)
    max_ends = np.maximum.accumulate(start + length)
    group_starts = np.flatnonzero(start > np.append(-1, max_ends)[:-1])
    merged = matches[group_starts]
    merged[:, 4] = np.maximum.reduceat(max_ends, group_starts) - start[group_starts]
    return merged


def _chain_rows(
    seeds: _Seeds, doc_idx: int, source_id: int, anchors: list[Anchor]
) -> Iterator[dict]:
    """Yield one row per chain, padded with surrounding words so its alignment can be extended."""
    margin = seeds.rules.min_words
    for chain in build_chains(_drop_redundant_anchors(anchors, seeds.rules.min_words)):
        first, last = chain[0], chain[-1]
        offset, source_offset = max(first.start - margin, 0), max(
            first.source_start - margin, 0
        )
        yield {
            "doc_id": seeds.ids[doc_idx],
            "digest": seeds.digests[doc_idx],
            "words": seeds.codes(doc_idx)[offset : last.end + margin].tobytes(),
            "offset": offset,
            "source_doc_id": source_id,
            "source_offset": source_offset,
            "source_length": last.source_end + margin - source_offset,
            "anchors": [
                [pos - offset, source_pos - source_offset, size]
                for pos, source_pos, size in chain
            ],
        }


def _drop_redundant_anchors(anchors: list[Anchor], min_words: int) -> list[Anchor]:
    """Drop full-length anchors covered by other anchors; periodic text produces one per period."""
    covering: list[Anchor] = []
    for anchor in anchors:
        if anchor.length >= min_words and (
            not covering or anchor.end > covering[-1].end
        ):
            while len(covering) > 1 and covering[-2].end >= anchor.start:
                covering.pop()
            covering.append(anchor)
    return sorted(
        covering + [anchor for anchor in anchors if anchor.length < min_words]
    )


def _align_batches(find, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        passages = [row for pair in batch.to_pylist() for row in find(pair)]
        yield pa.RecordBatch.from_pylist(passages, _PASSAGES_SCHEMA)


def _align_chain(rules: PassageRules, chain: dict) -> Iterator[dict]:
    text, source = (
        np.frombuffer(chain[field], WORD_CODE).tolist() for field in ("words", "source")
    )
    for alignment in align(
        text, source, [*map(Anchor._make, chain["anchors"])], rules.similarity
    ):
        if alignment.end - alignment.start >= rules.min_words:
            yield _passage_row(
                chain, alignment, chain["offset"], chain["source_offset"]
            )


def _align_seeded_passages(
    rules: PassageRules, width: int, pair: dict
) -> Iterator[dict]:
    """Yield aligned chains around a pair's seeded passages, plus any passages left uncovered."""
    text, source = (
        np.frombuffer(pair[field], WORD_CODE).tolist() for field in ("words", "source")
    )
    seeded = [Alignment(*fields) for _, *fields in sorted(pair["seeded"])]
    positions, covered = set(), set()
    for alignment in seeded:
        end = min(alignment.end + MAX_GAP_WORDS, len(text) - width + 1)
        positions.update(range(max(alignment.start - MAX_GAP_WORDS, 0), end))
    anchors = _drop_redundant_anchors(
        find_anchors(text, source, width, positions), rules.min_words
    )
    chained = [
        a
        for chain in build_chains(anchors)
        for a in align(text, source, chain, rules.similarity)
    ]
    for alignment in sorted(chained + seeded, key=lambda a: (a.start - a.end, a.edits)):
        word_range = range(alignment.start, alignment.end)
        if len(word_range) >= rules.min_words and not covered.issuperset(word_range):
            covered.update(word_range)
            yield _passage_row(pair, alignment)


def _passage_row(
    pair: dict, alignment: Alignment, offset: int = 0, source_offset: int = 0
) -> dict:
    return {
        "doc_id": pair["doc_id"],
        "digest": pair["digest"],
        "start_word": offset + alignment.start,
        "end_word": offset + alignment.end,
        "source_doc_id": pair["source_doc_id"],
        "source_start_word": source_offset + alignment.source_start,
        "source_end_word": source_offset + alignment.source_end,
        "edits": alignment.edits,
        "similarity": alignment.matches / (alignment.matches + alignment.edits),
    }
