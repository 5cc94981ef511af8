import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barcast.llm.arrays import (
    DistinctKeys,
    from_varints,
    mix64,
    lengths_to_offsets,
    sort_keys,
    to_varints,
)
from barcast.llm.components import connected_components
from barcast.llm.staging import workspace
from barcast.llm.words import NGramHasher, split_words
from barcast.sources import files
from barcast.sources.scratch import get_scratch_dir, create_local_df
from tests.llm.corpus import split_on_whitespace


@settings(deadline=None)
@given(st.lists(st.lists(st.integers(-(2**63), 2**63 - 1))))
def test_varints_round_trip(lists):
    values = np.array([value for sublist in lists for value in sublist], np.int64)
    offsets = lengths_to_offsets(
        np.array([len(sublist) for sublist in lists], np.int64)
    )
    decoded, decoded_offsets = from_varints(to_varints(values, offsets))
    assert (decoded.tolist(), decoded_offsets.tolist()) == (
        values.tolist(),
        offsets.tolist(),
    )


@settings(deadline=None)
@given(
    st.lists(
        st.none() | st.text("aAb\x00é \n", max_size=40) | st.text("ab", min_size=15)
    )
)
def test_word_hashes_match_iff_words_are_equal(texts):
    words = split_words(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [split_on_whitespace(text) for text in texts]
    all_words = [word for doc_words in expected for word in doc_words]
    assert words.counts.tolist() == [len(doc_words) for doc_words in expected]
    assert (
        len(set(zip(all_words, words.hashes)))
        == len(set(all_words))
        == len(set(words.hashes))
    )


def test_ngram_hash_depends_on_word_order_not_position():
    hasher = NGramHasher(split_words(pa.array(["a b c x", "a b c b a c"])).hashes)
    first, repeated, reordered = hasher.at(np.array([0, 4, 7]), 3)
    assert first == repeated != reordered


def test_connected_components_of_shuffled_path_star_and_self_loop(spark):
    path = np.random.default_rng(1).permutation(40).tolist()
    edges = [
        *zip(path, path[1:]),
        *((200, leaf) for leaf in range(100, 130)),
        (300, 300),
    ]
    scratch_glob = f"{get_scratch_dir(spark)}/barcast-scratch-*"
    paths_before = files.glob_paths(spark, scratch_glob)
    with workspace(spark) as stage:
        components = connected_components(
            create_local_df(spark, edges, "a long, b long"), stage
        )
        actual = dict(components.collect())
    assert actual == dict.fromkeys(range(1, 40), 0) | dict.fromkeys(
        [*range(101, 130), 200], 100
    )
    assert files.glob_paths(spark, scratch_glob) == paths_before


@pytest.mark.parametrize("kind", [np.int64, np.uint64])
@settings(deadline=None)
@given(st.lists(st.integers(-(2**63), 2**63 - 1) | st.integers(-3, 3)))
def test_sort_keys_is_stable_for_large_and_adjacent_values(kind, values):
    keys = np.array(values, np.int64).view(kind)
    order, sorted_keys = sort_keys(keys)
    assert order.tolist() == sorted(range(len(keys)), key=keys.tolist().__getitem__)
    assert sorted_keys.tolist() == sorted(keys.tolist())


def test_hash_grouping_avoids_slow_argsort(monkeypatch):
    hashes = mix64(np.arange(5000) % 1000)
    monkeypatch.setattr(np, "argsort", None)
    distinct = DistinctKeys(hashes)
    assert distinct.keys[distinct.numbers].tolist() == hashes.tolist()
    assert sorted(distinct.first) == list(range(1000)) and set(distinct.counts) == {5}
