"""Tests for per-word tokenisation, sequence packing and the compressed token store."""

import random
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer, pre_tokenizers

from barcast.llm.grammar import MIN_PAIR_COUNT, compress
from barcast.llm.packing import (
    TournamentTree,
    assemble_sequences,
    chunk_documents,
    pack_chunks,
)
from barcast.llm.token_store import read_token_store, write_token_store
from barcast.llm.tokens import WordCache, tokenizer_file
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    create_documents_df,
    generate_words,
)

BYTES = "byte_bpe_50k.json"
WORDS = "word_bpe_49k.json"
FRAGMENTS = [*"aZ9.,!'éßİΣ中😀\u0301\u00a0\u2003\u3000\x85\x1c\x00\t\r", *"  \n\n"]
FRAGMENTS += ["'s", "'Re", "the", "<|endoftext|>", "<|Endoftext|>"]
TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join)
ROWS = [
    *EDGE_CASE_ROWS,
    *((n, " ".join(generate_words(n, 3 * n))) for n in range(40)),
    (40, "ab " * 30_000),
]


@cache
def tokenizer(name):
    return Tokenizer.from_file(tokenizer_file(name))


@cache
def word_cache(name):
    return WordCache(tokenizer(name))


def encode_text(name, text, suffix_ids=()):
    return [
        *tokenizer(name).encode(text or "", add_special_tokens=False).ids,
        *suffix_ids,
    ]


def unpack_token_ids(packed_ids):
    return np.frombuffer(packed_ids, "<u4").tolist()


@pytest.mark.parametrize("name", [BYTES, WORDS])
@settings(deadline=None, max_examples=300)
@given(texts=st.lists(st.none() | TEXTS | st.text(), min_size=1))
def test_per_word_encoding_matches_full_text_encoding(name, texts):
    ids, offsets = word_cache(name).encode(pa.array(texts, pa.string()), b"")
    assert word_cache(name).by_word
    assert [ids[start:stop].tolist() for start, stop in pairwise(offsets)] == [
        encode_text(name, t) for t in texts
    ]


def test_unsupported_tokenizer_falls_back_to_full_text_encoding():
    prefix_space_tokenizer = Tokenizer.from_file(tokenizer_file(BYTES))
    prefix_space_tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(
        add_prefix_space=True
    )
    ids, _ = WordCache(prefix_space_tokenizer).encode(
        pa.array(["", "One.\nTwo, three"]), b""
    )
    assert ids.tolist() == prefix_space_tokenizer.encode("One.\nTwo, three").ids


@settings(deadline=None)
@given(st.lists(st.integers(1, 20), min_size=1))
def test_tournament_tree_selects_first_fit_bin(sizes):
    tree = TournamentTree(len(sizes), 20)
    bin_loads = [0] * len(sizes)
    for size in sizes:
        expected_bin = next(
            index for index, load in enumerate(bin_loads) if load + size <= 20
        )
        assert tree.place(size) == (expected_bin, bin_loads[expected_bin])
        bin_loads[expected_bin] += size


def test_sequences_contain_every_token_once_without_gaps(spark):
    chunks_df = chunk_documents(
        create_documents_df(spark, ROWS), tokenizer_file(BYTES), 1, capacity=128
    )
    packed_df = pack_chunks(chunks_df, capacity=128, group_pieces=100)
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df, 7, 128).collect()
    }
    assert len({sequence_id >> 32 for sequence_id in sequences}) > 1

    chunks_by_doc = defaultdict(list)
    token_counts = Counter()
    for chunk in packed_df.orderBy("offset").collect():
        assert chunk.offset == token_counts[chunk.sequence_id]
        token_counts[chunk.sequence_id] += chunk.length
        ids = unpack_token_ids(sequences[chunk.sequence_id].ids)[chunk.offset :][
            : chunk.length
        ]
        chunks_by_doc[chunk.doc_id, chunk.doc_tokens].append((chunk.start, ids))
    rebuilt = [
        (key[0], sum((ids for _, ids in sorted(chunks)), []))
        for key, chunks in chunks_by_doc.items()
    ]
    assert to_multiset(rebuilt) == to_multiset(
        (doc_id, encode_text(BYTES, text, [1])) for doc_id, text in set(ROWS)
    )

    for sequence_id, row in sequences.items():
        padding = 0 if row.n_tokens.bit_count() == 1 else 128 - row.n_tokens
        assert (
            unpack_token_ids(row.ids)[token_counts[sequence_id] :] == [7] * padding
            and token_counts[sequence_id] <= 128
        )
    assert sum(token_counts.values()) > 0.97 * 128 * len(sequences)


def test_packing_is_independent_of_row_order(spark):
    def get_placements(rows, partitions):
        docs_df = create_documents_df(spark, rows, partitions)
        return to_multiset(
            pack_chunks(chunk_documents(docs_df, tokenizer_file(BYTES), 1).drop("ids"))
        )

    rows = [(n, "the same length") for n in range(30)]
    assert get_placements(rows, 1) == get_placements(rows[::-1], 4)
    assert get_placements([], 2) == to_multiset([])


@settings(deadline=None)
@given(
    st.lists(st.lists(st.integers(0, 3), max_size=6).map(lambda ids: ids * 5)),
    st.data(),
)
def test_grammar_decodes_any_slice_to_original_ids(segments, data):
    ids = sum(segments, [])
    grammar = compress(np.array(ids, np.uint32))
    start = data.draw(st.integers(0, len(ids)))
    stop = data.draw(st.integers(start, len(ids)))
    assert grammar.decode().tolist() == ids
    assert grammar.decode(start, stop).tolist() == ids[start:stop]
    assert max(Counter(pairwise(grammar.symbols)).values(), default=0) < MIN_PAIR_COUNT


@pytest.mark.parametrize(
    "ids", [[5] * 100_000, random.Random(0).choices(range(50_000), k=500) * 64]
)
def test_repetitive_input_compresses_to_small_grammar(ids):
    grammar = compress(np.array(ids))
    assert len(grammar.symbols) + 3 * len(grammar.left) < len(ids) / 15
    assert grammar.decode().tolist() == ids


def test_token_store_round_trips_documents_in_id_order(spark, tmp_path):
    write_token_store(
        create_documents_df(spark, ROWS), str(tmp_path), tokenizer_file(WORDS), 2, 600
    )
    stored_rows = read_token_store(spark, str(tmp_path)).orderBy("start").collect()
    expected = [(doc_id, encode_text(WORDS, text, [2])) for doc_id, text in ROWS]
    assert to_multiset(
        (row.doc_id, unpack_token_ids(row.ids)) for row in stored_rows
    ) == to_multiset(expected)
    sorted_doc_ids = sorted(doc_id for doc_id, _ in ROWS if doc_id is not None)
    assert [row.doc_id for row in stored_rows] == [None, None, *sorted_doc_ids]
    assert [row.start for row in stored_rows] == [
        0,
        *accumulate(row.n_tokens for row in stored_rows[:-1]),
    ]

    subset_df = read_token_store(spark, str(tmp_path), [3, 40, 777])
    assert to_multiset(subset_df) == to_multiset(
        row for row in stored_rows if row.doc_id in (3, 40)
    )
    with pytest.raises(AnalysisException):
        write_token_store(
            create_documents_df(spark, []), str(tmp_path), tokenizer_file(WORDS), 2
        )


def test_empty_token_store_returns_no_rows(spark, tmp_path):
    write_token_store(
        create_documents_df(spark, []), str(tmp_path), tokenizer_file(WORDS), 2
    )
    assert read_token_store(spark, str(tmp_path)).collect() == []
