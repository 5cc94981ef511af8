import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from barcast.llm.arrays import mix64, lengths_to_offsets
from barcast.llm.near_duplicates import (
    drop_near_duplicates,
    link_counts,
    near_duplicate_groups,
    find_similar_pairs,
)
from barcast.llm.partenum import ShingleSets, Signatures, cluster_similar_sets
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    create_documents_df,
    apply_random_edits,
    generate_words,
    shingles,
)


def components(sets, threshold):
    """Map each key to the smallest key in its connected component, comparing all pairs."""
    labels = {key: key for key in sets}
    for a, b in combinations(sets, 2):
        if sets[a] and len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b]):
            low, high = sorted((labels[a], labels[b]))
            labels = {
                key: low if label == high else label for key, label in labels.items()
            }
    return labels


def to_hashed_sets(collections):
    hashes = [
        np.sort(mix64(np.array(list(elements), np.uint64))) for elements in collections
    ]
    return ShingleSets(
        np.concatenate(hashes),
        lengths_to_offsets([len(set_hashes) for set_hashes in hashes]),
    )


def compute_candidate_signatures(collections, threshold):
    signatures = Signatures(to_hashed_sets(collections), threshold, 60)
    set_ids, signature_ids = signatures.shared_prefixes(signatures.distinct.counts)
    return [set(signature_ids[set_ids == set_id]) for set_id in range(len(collections))]


@pytest.mark.parametrize(
    "threshold", [Fraction(percent, 100) for percent in (40, 80, 95, 100)]
)
def test_sets_at_the_threshold_always_share_a_signature(threshold):
    rng = random.Random(0)
    for union_size in [*range(1, 140), 255, 256, 300, 1023, 1200]:
        elements = rng.sample(range(10**9), union_size)
        n_different = int(union_size * (1 - threshold))
        for n_right_only in {0, n_different // 2, n_different}:
            left = elements[n_right_only:]
            right = elements[: union_size - n_different + n_right_only]
            left_signatures, right_signatures = compute_candidate_signatures(
                [left, right], threshold
            )
            assert left_signatures & right_signatures


def test_shared_boilerplate_produces_few_candidates():
    pages = [{*range(60), *range(1000 * n, 1000 * n + 140)} for n in range(1, 301)]
    assert sum(map(bool, compute_candidate_signatures(pages, Fraction(4, 5)))) <= 3


def test_local_clustering_matches_brute_force():
    rng = random.Random(3)
    sets = [
        {*rng.sample(range(60), rng.randint(45, 58)), 100 + n % 9} for n in range(80)
    ]
    expected = components(dict(enumerate(sets)), Fraction(9, 10))
    assert 1 < len(set(expected.values())) < 80
    assert cluster_similar_sets(to_hashed_sets(sets), Fraction(9, 10)).tolist() == list(
        expected.values()
    )


@pytest.mark.parametrize("chunk_shingles", [1 << 19, 700])
def test_groups_match_brute_force(spark, chunk_shingles):
    variants = [
        apply_random_edits(generate_words("crowd", 120), n, n % 7) for n in range(60)
    ]
    chain = [generate_words("chain", 700)[9 * n : 9 * n + 100] for n in range(45)]
    boundary_texts = [
        generate_words("edge", 104),
        generate_words("edge", 84),
        generate_words("edge", 67),
    ]
    long_texts = [
        generate_words("long", 30_000),
        apply_random_edits(generate_words("long", 30_000), 0, 100),
    ]
    texts = [
        *variants,
        *chain,
        *boundary_texts,
        *long_texts,
        *(generate_words(n, n) for n in range(1, 20)),
        ["a"],
        ["a"],
    ]
    random.Random(0).shuffle(texts)
    sets = {n: shingles(words) for n, words in enumerate(texts)}
    expected = components(sets, Fraction(4, 5))

    actual = near_duplicate_groups(
        create_documents_df(spark, enumerate(texts)), chunk_shingles=chunk_shingles
    )
    assert to_multiset(actual) == to_multiset(
        (n, len(sets[n]), expected[n]) for n in sets
    )


def test_finds_all_similar_pairs_of_distinct_sets_and_one_pair_per_exact_duplicate(
    spark,
):
    texts = [
        apply_random_edits(generate_words("crowd", 120), n, n % 5) for n in range(40)
    ] + [generate_words("alone", 50)]
    first_id_by_set, expected = {}, []
    for n, words in enumerate(texts):
        if (first_id := first_id_by_set.setdefault(frozenset(shingles(words)), n)) != n:
            expected.append((n, first_id, 1.0))
    for (a, id_a), (b, id_b) in combinations(first_id_by_set.items(), 2):
        if 5 * len(a & b) >= 4 * len(a | b):
            expected.append((id_b, id_a, len(a & b) / len(a | b)))
    docs = create_documents_df(spark, [*enumerate(texts), *EDGE_CASE_ROWS])
    assert to_multiset(find_similar_pairs(docs, chunk_shingles=900)) == to_multiset(
        expected
    )


def test_link_counts_match_brute_force(spark):
    texts = [
        apply_random_edits(generate_words("crowd", 120), n % 30, n % 5)
        for n in range(40)
    ] + [generate_words("alone", 50)]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    sets = [(n, shingles(text)) for n, text in rows if n is not None]
    group_ids = components(dict(sets), Fraction(4, 5))
    expected = [
        (
            n,
            sum(5 * len(a & b) >= 4 * len(a | b) for _, b in sets) - 1 if a else 0,
            group_ids[n],
        )
        for n, a in sets
    ]
    assert to_multiset(
        link_counts(create_documents_df(spark, rows), chunk_shingles=900)
    ) == to_multiset(expected)


def test_grouping_handles_edge_case_rows(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (1, "ONE\tid"),
        (2, "with another text"),
        (3, "The largest  id"),
    ]
    group_ids = {9005: 1, 2: 1, 2**63 - 1: 3}
    expected = [
        (n, len(shingles(text)), group_ids.get(n, n))
        for n, text in rows
        if n is not None
    ]
    assert to_multiset(
        near_duplicate_groups(create_documents_df(spark, rows))
    ) == to_multiset(expected)


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    docs = create_documents_df(
        spark,
        [
            *EDGE_CASE_ROWS,
            (7, generate_words(1, 90)),
            (5, generate_words(1, 88)),
            (6, generate_words(1, 90)),
        ],
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    expected_ids = [5, None, None, *{doc_id for doc_id, _ in EDGE_CASE_ROWS} - {None}]
    assert to_multiset(deduplicated.select("doc_id")) == to_multiset(
        (doc_id,) for doc_id in expected_ids
    )


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(create_documents_df(spark, [])).collect() == []
