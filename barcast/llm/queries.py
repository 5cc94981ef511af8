"""Jobs that run each corpus operator over a full table in a data directory.

Large outputs such as token ids and spans are reduced to checksums, so that two runs can be
compared row by row.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.llm import packing, url_filter
from barcast.llm.decontamination import benchmark_overlap
from barcast.llm.language_id import LanguageIdentifier
from barcast.llm.language_model import score_documents
from barcast.llm.near_duplicates import near_duplicate_groups
from barcast.llm.passages import repeated_passages
from barcast.llm.pii import find_personal_data
from barcast.llm.tables import read_corpus_table, read_documents
from barcast.llm.token_store import read_token_store, write_token_store
from barcast.llm.tokens import tokenizer_file
from barcast.sources.scratch import resolve_output_dir, create_local_df

# Crawl site rules as (host, path, verdict). These take priority over the built-in host patterns.
SITE_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)
SITE_PRIORITY = 1

# Tokenizer files and end-of-document token ids for sequence packing and for the token store.
PACKING_TOKENIZER = "byte_bpe_50k.json"
PACKING_END_ID = 1
STORE_TOKENIZER = "word_bpe_49k.json"
STORE_END_ID = 2


def shared_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find passages of 50 or more words that exactly or nearly match an earlier document."""
    return repeated_passages(read_documents(spark, data_dir))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using a Jaccard threshold of 0.8 on 5-word shingles."""
    return near_duplicate_groups(read_documents(spark, data_dir))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's allow/block verdict and the deciding site ``rule`` or host ``pattern``."""
    site_rules = create_local_df(
        spark, [(*rule, SITE_PRIORITY) for rule in SITE_RULES], url_filter.RULES_DDL
    )
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    is_site_rule = F.col("priority") == SITE_PRIORITY
    return url_filter.apply_url_rules(
        pages, site_rules.union(url_filter.blocked_host_rules(spark))
    ).select(
        "page_id",
        "host",
        "path",
        F.when(is_site_rule, F.col("rule")).alias("rule"),
        "verdict",
        F.when(~is_site_rule, F.col("rule")).alias("pattern"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the strictly valid ones."""

    def format_spans(spans: Column) -> Column:
        span_strings = F.transform(
            spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)
        )
        return F.array_join(span_strings, ",")

    def count_valid_spans(kind: str) -> Column:
        return (
            F.size(F.filter(valid_spans, lambda s: s.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    valid_spans = F.filter("spans", lambda span: span.valid)
    return find_personal_data(read_documents(spark, data_dir)).select(
        "doc_id",
        *map(count_valid_spans, ("email", "ip", "card", "phone")),
        F.sha2(format_spans(valid_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 25% of the documents from training."""
    docs = read_documents(spark, data_dir).select(
        "doc_id", "text", "lang", _is_in_fold(2, folds=4)
    )
    identifier = LanguageIdentifier.fit(docs.filter(~F.col("held_out")))
    predictions = identifier.predict(docs.drop("lang"))
    return predictions.select("doc_id", "held_out", "lang_pred", "score")


def packed_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk within packed sequences of 2,048 tokens."""
    return packing_plan(read_documents(spark, data_dir))


def packing_plan(docs: DataFrame) -> DataFrame:
    """Chunk and pack the given documents, replacing each chunk's token ids with a checksum."""
    chunks = packing.chunk_documents(
        docs, tokenizer_file(PACKING_TOKENIZER), PACKING_END_ID
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return packing.pack_chunks(
        chunks.select("doc_id", "start", "length", checksum, "doc_tokens")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model fit on 90% of the corpus."""
    return score_documents(
        read_documents(spark, data_dir), ~_is_in_fold(0, folds=10)
    ).select(
        "doc_id",
        (~F.col("trained")).alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        F.col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's 10-gram benchmark overlap: words covered and items matched."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return benchmark_overlap(read_documents(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )


def stored_tokens(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents to a compressed token store, then read it back and list its contents."""
    store_dir = resolve_output_dir(spark, output_dir)
    tokenizer = tokenizer_file(STORE_TOKENIZER)
    docs = read_corpus_table(spark, data_dir, "documents")
    write_token_store(docs, store_dir, tokenizer, STORE_END_ID)
    stored_docs = read_token_store(spark, store_dir)
    return stored_docs.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def _is_in_fold(fold: int, folds: int) -> Column:
    """Check whether a document's id hashes to the given fold. Null ids belong to no fold."""
    return (
        (F.crc32(F.col("doc_id").cast("string")) % folds)
        .eqNullSafe(fold)
        .alias("held_out")
    )
