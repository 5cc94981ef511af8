"""End-to-end tests for the corpus jobs and pipeline."""

import hashlib
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from barcast.llm import queries, queries_sql
from barcast.llm.tokens import tokenizer_file
from barcast.sources.schemas import TableSpec
from tests.llm.corpus import to_multiset
from tests.support import assert_same_rows, run_sql, write_tables

DOCUMENTS = TableSpec(
    "documents", "doc_id long, text string, lang string, source string, n_chars long"
)
BENCHMARK = TableSpec("benchmark", "item_id long, text string")


def compute_token_checksum(tokenizer, text, eos_token_id):
    token_ids = [*tokenizer.encode(text, add_special_tokens=False).ids, eos_token_id]
    return len(token_ids), zlib.crc32(np.array(token_ids, "<u4").tobytes())


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (queries.near_duplicates, queries_sql.NEAR_DUPLICATE_GROUPS),
        (queries.url_verdicts, queries_sql.URL_VERDICTS),
        (queries.contamination, queries_sql.CONTAMINATION),
    ],
    ids=["near_duplicates", "url_verdicts", "contamination"],
)
def test_jobs_match_reference_sql(spark, tiny_dir, job, sql):
    assert_same_rows(job(spark, tiny_dir).toArrow(), run_sql(tiny_dir, sql))


def test_stored_tokens_match_tokenizer_output(spark, tiny_dir):
    tokenizer = Tokenizer.from_file(tokenizer_file(queries.STORE_TOKENIZER))
    offset, expected = 0, []
    for doc in (
        pq.read_table(f"{tiny_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    ):
        count, crc = compute_token_checksum(tokenizer, doc["text"], 2)
        expected.append((doc["doc_id"], offset, count, crc))
        offset += count
    assert to_multiset(queries.stored_tokens(spark, tiny_dir)) == to_multiset(expected)


def test_personal_data_reports_counts_and_spans(spark, tmp_path):
    # The addresses and the key are synthetic test data.
    text = "1.2.3.4@example.org secret: 0123456789abcdef01234567"
    rows = [(1, text, None, None, None), (2, None, None, None, None)]
    digests = [
        hashlib.sha256(spans).hexdigest() for spans in (b"email:0:19,ip:0:7", b"")
    ]
    actual = queries.personal_data(spark, write_tables(tmp_path, {DOCUMENTS: rows}))
    assert sorted(actual.collect()) == [
        (1, 1, 1, 0, 0, digests[0], "email:0:19,ip:0:7,secret:28:52"),
        (2, 0, 0, 0, 0, digests[1], ""),
    ]


def test_pipeline_applies_all_stages(spark, tmp_path):
    # The texts and the address are synthetic test data.
    story = " ".join(
        f"the {a} and the {b}" for a in ("cat", "dog", "hen") for b in ("sun", "sea")
    )
    question = "which of these ten small words would the test ask about"
    texts = {
        1: story,
        2: story.upper(),
        3: f"{story} again",
        4: f"somebody asked: {question}?",
        5: "write to the owner at jo@example.org today",
        6: "12345 67890",
        7: None,
    }
    docs = [(n, text, "en", None, None) for n, text in [*texts.items(), (1, story)]]
    data_dir = write_tables(tmp_path, {DOCUMENTS: docs, BENCHMARK: [(1, question)]})
    tokenizer = Tokenizer.from_file(tokenizer_file(queries.PACKING_TOKENIZER))
    expected_texts = {1: story, 5: "write to the owner at [EMAIL] today"}
    chunks = corpus_pipeline.run(spark, data_dir).select(
        "doc_id", "length", "ids_crc32"
    )
    assert to_multiset(chunks) == to_multiset(
        (n, *compute_token_checksum(tokenizer, text, 1))
        for n, text in expected_texts.items()
    )


def test_pipeline_handles_empty_input(spark, tmp_path):
    data_dir = write_tables(tmp_path, {DOCUMENTS: [], BENCHMARK: []})
    assert corpus_pipeline.run(spark, data_dir).collect() == []
