import pytest
from pyspark.sql import functions as F

from barcast.llm import fingerprints as fp
from barcast.sources.scratch import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    create_documents_df,
    get_physical_plan,
    generate_words,
    shingles,
)


def estimate_similarity(spark, words_a, words_b):
    texts = create_local_df(
        spark, [(" ".join(words_a), " ".join(words_b))], "a string, b string"
    )
    a, b = F.col("a"), F.col("b")
    sketches = texts.select(
        fp.bottom_k_sketch(a).alias("a"), fp.bottom_k_sketch(b).alias("b")
    )
    estimates = fp.estimate_jaccard(a, b), fp.containment(a, b), fp.distinct_shingles(a)
    return sketches.select(*estimates).first()


@pytest.mark.parametrize(("words", "error"), [(40, 1e-12), (30_000, 0.25)])
def test_estimates_are_exact_for_small_sets_and_approximate_for_large_sets(
    spark, words, error
):
    all_words = generate_words(0, 2 * words)
    words_a = all_words[:words]
    words_b = all_words[words // 4 :]
    a, b = shingles(words_a), shingles(words_b)
    expected = (len(a & b) / len(a | b), len(a & b) / len(a), len(a))
    assert tuple(estimate_similarity(spark, words_a, words_b)) == pytest.approx(
        expected, rel=error
    )


def test_empty_set_is_similar_only_to_empty_set(spark):
    assert estimate_similarity(spark, [], []) == (1, 1, 0)
    assert estimate_similarity(spark, ["word"], []) == (0, 0, 1)


def test_sketch_contains_k_smallest_hashes_even_for_repetitive_text(spark):
    docs = create_documents_df(
        spark,
        [
            (1, generate_words(1, 3000)),
            (2, generate_words(2, 200) * 30),
            (3, ["la"] * 999),
        ],
    )
    text_col = F.col("text")
    sketches = docs.select(
        fp.bottom_k_sketch(text_col), fp.bottom_k_sketch(text_col, 9999), text_col
    )
    for sketch, all_hashes, text in sketches.collect():
        assert sketch == sorted(all_hashes)[:128] and len(all_hashes) == len(
            shingles(text)
        )


def test_merged_sketches_of_overlapping_parts_equal_full_sketch(spark):
    words = generate_words(0, 2000)
    rows = [(1, words), (2, words[:704]), (2, words[700:]), (2, None), (None, None)]
    sketches = fp.fingerprint_documents(create_documents_df(spark, rows))
    merged = dict(fp.merge_sketches_by_key(sketches, "doc_id").collect())
    assert merged[2] == merged[1] and len(merged[1]) == 128 and merged[None] == []
    partial_sketches = [
        fp.bottom_k_sketch(F.lit(" ".join(part))) for part in (words[:704], words[700:])
    ]
    assert spark.range(1).select(fp.merge(*partial_sketches)).first()[0] == merged[1]


def test_edge_case_rows_are_fingerprinted_without_python_udfs(spark):
    sketches = fp.fingerprint_documents(create_documents_df(spark, EDGE_CASE_ROWS))
    expected = [(doc_id, len(shingles(text))) for doc_id, text in EDGE_CASE_ROWS]
    assert to_multiset(sketches.select("doc_id", "distinct_shingles")) == to_multiset(
        expected
    )
    assert "Python" not in get_physical_plan(sketches)
    assert fp.fingerprint_documents(create_documents_df(spark, [])).collect() == []
