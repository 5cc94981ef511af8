"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output and the data directory.
All but the last preserve their input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.llm.decontamination import drop_contaminated
from barcast.llm.language_id import LanguageIdentifier
from barcast.llm.near_duplicates import drop_near_duplicates
from barcast.llm.pii import redact_personal_data
from barcast.llm.queries import packing_plan
from barcast.llm.tables import read_corpus_table, read_documents
from barcast.sources.scratch import scratch_folder, materialize, staging_scope


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that have no letters or in which no known language has a majority."""
    return LanguageIdentifier.fit(docs).keep(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Of each group of exact and near copies, keep the document with the smallest id."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a word 10-gram from a benchmark item, or all of a shorter item."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders, and recompute ``n_chars`` if present."""
    redacted = redact_personal_data(docs)
    if "n_chars" not in docs.columns:
        return redacted
    return redacted.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split tokenized documents into chunks and pack them into 2,048-token sequences."""
    return packing_plan(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing intermediate results to Parquet."""
    docs = read_documents(spark, sf_dir)
    *cleaning_stages, (_, final_stage) = STAGES
    with scratch_folder(spark) as scratch_dir:
        for name, stage in cleaning_stages:
            with staging_scope():
                stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
            docs = spark.read.parquet(f"{scratch_dir}/{name}")
        return materialize(final_stage(spark, docs, sf_dir))
