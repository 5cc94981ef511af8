import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barcast.llm import short_seeds, staging
from barcast.llm.chaining import (
    GAP_COST,
    Anchor,
    score_chains,
    build_chains,
    edit_distance,
)
from barcast.llm.passages import remove_passages, repeated_passages
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    create_documents_df,
    apply_random_edits,
    generate_words,
)

WORDS = st.lists(st.integers(0, 3), max_size=14)
ANCHORS = st.lists(
    st.builds(Anchor, st.integers(0, 300), st.integers(0, 300), st.integers(1, 20))
)


def levenshtein(left, right):
    row = list(range(len(right) + 1))
    for i, left_word in enumerate(left, 1):
        diagonal, row[0] = row[0], i
        for j, right_word in enumerate(right, 1):
            min_cost = min(
                row[j] + 1, row[j - 1] + 1, diagonal + (left_word != right_word)
            )
            diagonal, row[j] = row[j], min_cost
    return row[-1]


def has_matching_passage(text, source):
    """Return whether any alignment spans 50+ words of the text with 4+ matches per edit."""
    matches = [
        (i, j)
        for i, word in enumerate(text)
        for j, source_word in enumerate(source)
        if word == source_word
    ]
    path_scores = []
    for i, j in matches:
        best_by_start = {i: 1}
        for (prev_i, prev_j), prev_scores in zip(matches, path_scores):
            if prev_i < i and prev_j < j:
                delta = 1 - 4 * (max(i - prev_i, j - prev_j) - 1)
                for start, score in prev_scores.items():
                    best_by_start[start] = max(
                        best_by_start.get(start, score + delta), score + delta
                    )
        if any(
            score >= 0 and i - start >= 49 for start, score in best_by_start.items()
        ):
            return True
        path_scores.append(best_by_start)
    return False


@settings(deadline=None)
@given(WORDS, WORDS)
def test_edit_distance_matches_reference_levenshtein(left, right):
    assert edit_distance(left, right) == levenshtein(left, right)


@settings(deadline=None)
@given(ANCHORS.map(sorted))
def test_chain_scores_match_brute_force(anchors):
    expected_scores = []
    for b in anchors:
        predecessor_scores = [
            score - GAP_COST * (b.start - a.end + b.source_start - a.source_end)
            for a, score in zip(anchors, expected_scores)
            if a.end <= b.start and a.source_end <= b.source_start
        ]
        expected_scores.append(b.length + max([0, *predecessor_scores]))
    assert score_chains(anchors)[0] == pytest.approx(expected_scores)
    assert (
        sorted(anchor for chain in build_chains(anchors) for anchor in chain) == anchors
    )


def test_detects_all_exact_repeats_without_false_positives(spark):
    rng = random.Random(0)
    parts = [generate_words(f"part {n}", 17 + 9 * n) for n in range(7)]
    texts = [
        [
            *generate_words(n, n % 20),
            *rng.choice(parts),
            *rng.choice(parts),
            *generate_words(f"tail {n}", n % 3),
        ]
        for n in range(70)
    ]
    texts += [
        ["la"] * 400,
        ["la"] * 900,
        generate_words("long", 30_000),
        generate_words("long", 30_000)[5:],
    ]
    first_doc_by_ngram, repeated_positions = {}, set()
    for doc_id, words in enumerate(texts):
        for start in range(len(words) - 49):
            if (
                first_doc_by_ngram.setdefault(tuple(words[start : start + 50]), doc_id)
                < doc_id
            ):
                repeated_positions |= {
                    (doc_id, pos) for pos in range(start, start + 50)
                }

    passages = repeated_passages(
        create_documents_df(spark, enumerate(texts), partitions=5)
    ).collect()
    assert repeated_positions <= {
        (p.doc_id, pos) for p in passages for pos in range(p.start_word, p.end_word)
    }
    assert len(passages) < 2 * len(texts)
    for p in passages:
        passage_words = texts[p.doc_id][p.start_word : p.end_word]
        source_words = texts[p.source_doc_id][p.source_start_word : p.source_end_word]
        assert (
            p.source_doc_id < p.doc_id
            and len(passage_words) >= 50
            and p.similarity >= 0.8
        )
        assert (
            passage_words == source_words
            or levenshtein(passage_words, source_words) <= p.edits
        )


def test_detects_edited_passage_as_single_match_and_ignores_short_quote(spark):
    passage = generate_words("passage", 300)
    edited = list(passage)
    for pos in range(280, 0, -20):
        edited[pos : pos + pos % 3] = ["new"]
    rows = [
        (1, generate_words(1, 30) + passage + generate_words(2, 30)),
        (2, generate_words(3, 70) + edited + generate_words(4, 9)),
        (3, generate_words(5, 40) + passage[:49] + generate_words(6, 40)),
        (4, generate_words(7, 500)),
    ]
    [actual] = repeated_passages(create_documents_df(spark, rows)).collect()
    assert actual[:7] == (
        2,
        70,
        70 + len(edited),
        1,
        30,
        330,
        levenshtein(edited, passage),
    )


def test_inserted_sentence_does_not_split_passage(spark):
    # The passage and the inserted sentence are synthetic.
    passage = generate_words("passage", 90)
    rows = [
        (1, passage),
        (2, passage[:45] + generate_words("sentence", 13) + passage[45:]),
    ]
    assert to_multiset(
        repeated_passages(create_documents_df(spark, rows))
    ) == to_multiset([(2, 0, 103, 1, 0, 90, 13, 90 / 103)])


def test_edited_passage_detection_matches_brute_force(spark):
    # The passages and their corrupted copies are synthetic.
    texts = []
    for n in range(160):
        passage = generate_words(f"passage {n}", (50, 55, 60, 80, 200)[n % 5])
        edited = apply_random_edits(
            passage, n, len(passage) * (5, 10, 15, 20, 25, 30, 35)[n % 7] // 100
        )
        texts += [
            generate_words(f"a {n}", n % 9) + passage,
            edited + generate_words(f"b {n}", n % 11),
        ]
    passages = repeated_passages(create_documents_df(spark, enumerate(texts))).collect()
    expected = {
        n
        for n in range(1, len(texts), 2)
        if has_matching_passage(texts[n], texts[n - 1])
    }
    assert 100 < len(expected) < 160
    assert {p.doc_id for p in passages} == expected
    for p in passages:
        passage_words = texts[p.doc_id][p.start_word : p.end_word]
        source_words = texts[p.source_doc_id][p.source_start_word : p.source_end_word]
        assert (
            len(passage_words) >= 50
            and p.similarity >= 0.8
            and levenshtein(passage_words, source_words) <= p.edits
        )


def test_evenly_spaced_edits_do_not_split_passage(spark):
    # The passages and their corrupted copies are synthetic.
    rows, expected = [], []
    for n, (size, step) in enumerate([(54, 5), (59, 6), (104, 7), (199, 5), (999, 5)]):
        passage = generate_words(f"passage {n}", size)
        edited = [word if pos % step else "new" for pos, word in enumerate(passage, 1)]
        rows += [(2 * n, passage), (2 * n + 1, edited)]
        expected.append((2 * n + 1, 0, size, 2 * n, 0, size, size // step))
    passages = repeated_passages(create_documents_df(spark, rows)).collect()
    assert sorted(row[:7] for row in passages) == expected


@pytest.mark.parametrize("chunk_words", [short_seeds.CHUNK_WORDS, 500])
def test_detects_passage_when_earlier_documents_contain_its_fragments(
    spark, monkeypatch, chunk_words
):
    # Synthetic data: every seed n-gram shared by the last two documents also occurs in earlier ones.
    monkeypatch.setattr(short_seeds, "CHUNK_WORDS", chunk_words)
    passage = generate_words("passage", 80)
    fragments = [passage[start : start + 12] for start in range(0, 72, 4)] * 3
    rows = [
        (n, generate_words(n, 30) + part + generate_words(f"tail {n}", 30))
        for n, part in enumerate(fragments)
    ]
    rows += [(100, passage), (101, [*passage[:40], "new", *passage[41:]])]
    passages_df = repeated_passages(create_documents_df(spark, rows))
    assert to_multiset(passages_df) == to_multiset(
        [(101, 0, 80, 100, 0, 80, 1, 79 / 80)]
    )


def test_region_batches_do_not_rejoin_documents(spark, monkeypatch, capsys):
    # Synthetic data: a boilerplate line in every document creates one bucket with many chunks.
    boilerplate = generate_words("line", 20)
    write_table = staging.write_table
    plans = []
    texts = [
        generate_words(n, 40) + boilerplate + generate_words(f"tail {n}", 40)
        for n in range(60)
    ]
    edited = [
        f"new{pos}" if pos in (30, 70) else word for pos, word in enumerate(texts[7])
    ]

    def explain_and_write(df, path):
        df.explain()
        plans.append(capsys.readouterr().out)
        return write_table(df, path)

    monkeypatch.setattr(short_seeds, "CHUNK_WORDS", 500)
    monkeypatch.setattr(staging, "write_table", explain_and_write)
    passages_df = repeated_passages(
        create_documents_df(spark, list(enumerate([*texts, edited])))
    )
    assert to_multiset(passages_df) == to_multiset(
        [(60, 0, 100, 7, 0, 100, 2, 98 / 100)]
    )
    batch_plans = [plan for plan in plans if "FlatMapGroupsInArrow [chunks" in plan]
    assert len(batch_plans) == 3 and not any("Join" in plan for plan in batch_plans)


def test_remove_passages_preserves_first_occurrence_and_edge_case_rows(spark):
    passage = " ".join(generate_words("passage", 60))
    duplicate = (2, f"  Before\n{passage.upper()}\n after ")
    rows = [
        *EDGE_CASE_ROWS,
        (1, passage),
        duplicate,
        duplicate,
        (None, passage),
        (3, " ".join(generate_words(3, 60) * 2)),
    ]
    docs_df = create_documents_df(spark, rows)
    passages_df = repeated_passages(docs_df)
    assert [row[:4] for row in passages_df.collect()] == [(2, 1, 61, 1)]
    deduplicated_df = remove_passages(docs_df, passages_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [(2, "  Before\nafter ") if row == duplicate else row for row in rows]
    assert to_multiset(deduplicated_df.select("doc_id", "text")) == to_multiset(
        expected
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_empty_input_returns_no_passages(spark, rows):
    assert repeated_passages(create_documents_df(spark, rows)).collect() == []
