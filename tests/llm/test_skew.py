"""Tests that rows with skewed keys are distributed across multiple tasks."""

from pyspark.sql import functions as F

from barcast.llm.passages import repeated_passages
from barcast.llm.skew import SMALL_KEY_ROWS, salted_join
from tests.llm.corpus import to_multiset, create_documents_df, generate_words
from tests.support import session_settings

PLAIN_SHUFFLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.shuffle.partitions": "16",
}


def test_salted_join_distributes_hot_key_and_matches_unsalted_join(spark):
    skewed_df = spark.range(0, 6000, 1, 24).selectExpr(
        "CASE WHEN id % 2 = 0 THEN 7 WHEN id % 5 > 0 THEN id % 300 END AS key",
        "id % 11 AS value",
    )
    lookup_df = spark.range(400).selectExpr("nullif(id DIV 2, 0) AS key", "id AS found")
    with session_settings(spark, PLAIN_SHUFFLE_CONF):
        joined_df = salted_join(skewed_df, lookup_df, "key", small_key_rows=10)
        assert to_multiset(joined_df) == to_multiset(skewed_df.join(lookup_df, "key"))
        rows_per_partition = to_multiset(joined_df.select(F.spark_partition_id()))
    assert max(rows_per_partition.values()) < rows_per_partition.total() / 4


def test_salted_join_on_empty_input_returns_no_rows(spark):
    assert salted_join(spark.range(0), spark.range(5), "id").collect() == []


def test_aligns_every_copy_of_heavily_duplicated_passage(spark):
    passage = generate_words("passage", 55)
    num_copies = SMALL_KEY_ROWS + 200
    docs_df = create_documents_df(
        spark, [(n, [f"own{n}", *passage]) for n in range(num_copies + 1)]
    )
    with session_settings(spark, PLAIN_SHUFFLE_CONF):
        passages_df = repeated_passages(docs_df).select(
            "doc_id", "start_word", "end_word", "source_doc_id"
        )
    assert to_multiset(passages_df) == to_multiset(
        (n + 1, 1, 56, 0) for n in range(num_copies)
    )
