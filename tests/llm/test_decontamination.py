import random
from dataclasses import replace

import pytest

from barcast.llm.decontamination import (
    OverlapRules,
    benchmark_overlap,
    drop_contaminated,
)
from barcast.sources.scratch import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    extract_alphanumeric_words,
    to_multiset,
    create_documents_df,
    generate_words,
)

ITEMS_DDL = "item_id long, text string"


@pytest.fixture(
    params=[OverlapRules(), OverlapRules(broadcast_chars=-1)], ids=["index", "shuffle"]
)
def rules(request):
    return request.param


def compute_expected_overlap(doc_id, text, items):
    words = extract_alphanumeric_words(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item_text in items:
        item_words = extract_alphanumeric_words(item_text)
        size = min(len(item_words), 10)
        ngrams = {
            tuple(item_words[i : i + size])
            for i in range(len(item_words) - size + 1)
            if size
        }
        for i in range(len(words)):
            if tuple(words[i : i + size]) in ngrams:
                matched_positions |= set(range(i, i + size))
                matched_item_ids.add("" if item_id is None else str(item_id))
    return doc_id, len(words), sorted(matched_positions), sorted(matched_item_ids)


def test_overlap_matches_brute_force(spark, rules):
    rng = random.Random(0)

    def random_text(n_words):
        return "".join(
            rng.choice("aAb") + rng.choice([" ", ", ", "_"]) for _ in range(n_words)
        )

    items = [(n, random_text(6 + n)) for n in range(12)]
    items += [(20, None), (21, "?!"), (22, "École"), (None, "largest ID")]
    items += [items[5], (23, items[5][1])]
    rows = [
        *EDGE_CASE_ROWS,
        *((n, random_text(n)) for n in range(60)),
        (60, random_text(20_000)),
    ]
    actual = benchmark_overlap(
        create_documents_df(spark, rows),
        create_local_df(spark, items, ITEMS_DDL),
        rules,
    )
    assert to_multiset(actual) == to_multiset(
        compute_expected_overlap(*row, items) for row in rows
    )


def test_match_requires_full_ngram_in_one_document_unless_containment_is_lowered(
    spark, rules
):
    item_words = generate_words("item", 10)
    benchmark = create_local_df(spark, [(1, " ".join(item_words))], ITEMS_DDL)
    rows = [
        (1, item_words[:5]),
        (2, item_words[5:]),
        (3, [*item_words[:4], "other", *item_words[5:]]),
        (4, ["x", *item_words]),
    ]
    docs = create_documents_df(spark, [*rows, (5, None)], partitions=1).orderBy(
        "doc_id"
    )
    assert to_multiset(drop_contaminated(docs, benchmark, rules)) == to_multiset(
        docs.filter("doc_id <> 4")
    )
    partial_match_result = drop_contaminated(
        docs, benchmark, replace(rules, containment=0.6)
    )
    assert sorted(row.doc_id for row in partial_match_result.collect()) == [1, 2, 5]


def test_empty_tables(spark, rules):
    no_items, one_item = (
        create_local_df(spark, items, ITEMS_DDL) for items in ([], [(1, "a")])
    )
    actual = benchmark_overlap(
        create_documents_df(spark, [(1, "a b")]), no_items, rules
    )
    assert to_multiset(actual) == to_multiset([(1, 2, [], [])])
    assert (
        benchmark_overlap(create_documents_df(spark, []), one_item, rules).collect()
        == []
    )
