"""Document scoring with an n-gram language model trained on the corpus itself."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barcast.llm.arrays import DistinctKeys, lengths_to_offsets, concat_ranges
from barcast.llm.automaton import BackoffAutomaton, NGrams, Smoothing
from barcast.llm.blocks import Blocks, MergeSpec, BlockAggregate, reduce_by_column
from barcast.llm.staging import workspace
from barcast.llm.words import NGramHasher, split_words
from barcast.sources.scratch import materialize as stage_result

# Sentinel word hash used as both the end-of-text token and the start-of-text context.
_BOUNDARY_HASH = 0x5851F42D4C957F2D
_WORDS_PER_BYTE = 0.16
_DISTINCT_WORDS_PER_BYTE = 0.04
_SCORES_DDL = "doc_id long, trained boolean, n_tokens long, n_known long, unigram_score double, score double"


def score_documents(
    docs: DataFrame,
    is_training: Column,
    order: int = 3,
    smoothing: Smoothing = Smoothing(),
) -> DataFrame:
    """Compute each text's log10 probability under a model fit on the ``is_training`` rows.

    Texts are split on whitespace, ASCII-lowercased and terminated with an end-of-text token.
    Returns ``doc_id``, ``trained``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``unigram_score``, the n-gram model's ``score`` and ``perplexity``, and ``train_tokens``.

    N-grams are not pruned, so the model is as large as the corpus and always stays distributed.
    Each block of documents receives the counts for its own n-grams, then builds and traverses
    the reachable part of the backoff automaton.

    A null or blank text consists of only the end-of-text token. Ids are passed through, so null
    ids and duplicate rows are counted and scored normally. A null ``is_training`` is treated as
    false. With no training rows, every token is out of vocabulary and all scores are 0.
    """
    if order < 2:
        raise ValueError("a backoff model needs an order of 2 or more")
    input_df = docs.select(
        F.col("doc_id").cast("long"),
        "text",
        F.coalesce(is_training, F.lit(False)).alias("trained"),
    )
    with workspace(docs.sparkSession) as stage:
        blocks = Blocks(input_df, stage)
        read = partial(_TokenStream, order, blocks.key_bits)
        ngram_stats = blocks.pool(
            partial(_count_ngrams, read),
            MergeSpec(reduce_by_column(np.add), _other_block_counts),
            blocks.key_bits,
            _WORDS_PER_BYTE * (order - 1),
        )
        word_stats = blocks.pool(
            partial(_count_words, read),
            MergeSpec(
                reduce_by_column(np.add, np.minimum), _word_totals, _append_block_ids
            ),
            64,
            _DISTINCT_WORDS_PER_BYTE,
        )
        totals = word_stats.agg(
            F.sum(F.col("sums")[1]), F.sum(F.col("sums")[2])
        ).first()
        train_tokens, vocab_size = (total or 0 for total in totals)
        score_fn = partial(_score_block, read, smoothing, train_tokens, vocab_size)
        scores = stage_result(
            blocks.finish(score_fn, _SCORES_DDL, word_stats, ngram_stats)
        )
    return scores.withColumns(
        {
            "perplexity": F.pow(10, -F.col("score") / F.col("n_tokens")),
            "train_tokens": F.lit(train_tokens).cast("long"),
        }
    )


class _TokenStream:
    """A block's texts as one token stream, with a boundary token before and after each text."""

    def __init__(self, order: int, key_bits: int, block: pa.Table):
        words = split_words(block["text"])
        sizes = words.counts + 2
        self.offsets = lengths_to_offsets(sizes)
        self.depth = concat_ranges(0, sizes)
        self.hashes = np.full(self.offsets[-1], _BOUNDARY_HASH, np.uint64)
        self.hashes[concat_ranges(self.offsets[:-1] + 1, words.counts)] = words.hashes
        self.trained = np.repeat(block["trained"].to_numpy(), sizes) & (self.depth > 0)
        self._order, self._key_bits = order, key_bits

    def phrases(self) -> tuple[DistinctKeys, list[np.ndarray]]:
        """Return the distinct n-grams (n >= 2) and, for each n, the end positions of all n-grams."""
        hasher = NGramHasher(self.hashes)
        lengths = range(2, self._order + 1)
        ends = [np.flatnonzero(self.depth >= length - 1) for length in lengths]
        keys = [
            hasher.at(end - length + 1, length) for length, end in zip(lengths, ends)
        ]
        return DistinctKeys(np.concatenate(keys) >> 64 - self._key_bits), ends

    def phrase_counts(self, ngrams: DistinctKeys, ends: list[np.ndarray]) -> np.ndarray:
        is_training = np.concatenate([self.trained[end] for end in ends])
        return np.bincount(ngrams.numbers[is_training], minlength=len(ngrams.keys))


def _count_words(read, block: pa.Table) -> BlockAggregate:
    tokens = read(block)
    words = DistinctKeys(tokens.hashes)
    counts = np.bincount(words.numbers[tokens.trained], minlength=len(words.keys))
    return BlockAggregate(words.keys, counts[:, None])


def _count_ngrams(read, block: pa.Table) -> BlockAggregate:
    tokens = read(block)
    ngrams, ends = tokens.phrases()
    return BlockAggregate(ngrams.keys, tokens.phrase_counts(ngrams, ends)[:, None])


def _append_block_ids(counts: np.ndarray, blocks: np.ndarray) -> np.ndarray:
    return np.column_stack([counts, blocks])


def _word_totals(own: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Return global word counts, plus columns that sum to training tokens and vocabulary size."""
    (local_count, block_id), (total, first_block_id) = own.T, totals.T
    return np.column_stack(
        [total, local_count, (block_id == first_block_id) & (total > 0)]
    )


def _other_block_counts(own: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Return each n-gram's count across all other blocks."""
    return totals - own


def _index_ngrams(
    words: DistinctKeys, ngrams: DistinctKeys, ends: list[np.ndarray]
) -> NGrams:
    n_words = len(words.keys)
    total = len(words.keys) + len(ngrams.keys)
    index = NGrams(np.ones(total, np.int8), *np.full((3, total), total, np.int32))
    index.word[:n_words] = np.arange(n_words)
    lower_order_ids, offset = words.numbers, 0
    for length, end in enumerate(ends, 2):
        key_idx = np.flatnonzero(
            (ngrams.first >= offset) & (ngrams.first < offset + len(end))
        )
        ids = n_words + key_idx
        pos = end[ngrams.first[key_idx] - offset]
        index.length[ids], index.word[ids] = length, words.numbers[pos]
        index.context[ids], index.suffix[ids] = (
            lower_order_ids[pos - 1],
            lower_order_ids[pos],
        )
        lower_order_ids = np.zeros_like(lower_order_ids)
        lower_order_ids[end] = n_words + ngrams.numbers[offset : offset + len(end)]
        offset += len(end)
    return index


def _score_block(
    read,
    smoothing: Smoothing,
    train_tokens: int,
    vocabulary: int,
    block: pa.Table,
    word_replies: np.ndarray,
    counts_elsewhere: np.ndarray,
) -> pa.Table:
    tokens = read(block)
    words, (ngrams, ends) = DistinctKeys(tokens.hashes), tokens.phrases()
    word_counts = word_replies.reshape(len(words.keys), -1)[:, 0]
    counts = np.concatenate(
        [word_counts, tokens.phrase_counts(ngrams, ends) + counts_elsewhere]
    )
    unigram = smoothing.word_probability(word_counts, train_tokens, vocabulary)
    automaton = BackoffAutomaton(
        _index_ngrams(words, ngrams, ends), counts, unigram, smoothing
    )
    is_start = tokens.depth == 0

    def sum_by_document(token_values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(np.where(is_start, 0, token_values), tokens.offsets[:-1])

    return pa.table(
        {
            "doc_id": block["doc_id"],
            "trained": block["trained"],
            "n_tokens": np.diff(tokens.offsets) - 1,
            "n_known": sum_by_document(word_counts[words.numbers] > 0),
            "unigram_score": sum_by_document(np.log10(unigram)[words.numbers]),
            "score": sum_by_document(automaton.traverse(words.numbers, is_start)),
        }
    )
