"""Bottom-k sketches of documents (Broder, 1997), as Spark column expressions.

A sketch is the ascending array of the k smallest distinct hashes of a text's shingles. A sketch
with fewer than k values holds the whole set, and estimates from such sketches are exact. Functions
that take two sketches must be given the k that both were built with.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barcast.llm.expressions import bind

SKETCH_SIZE = 128
_HASH_LIMIT = (1 << 63) - 1


def bottom_k_sketch(text: Column, k: int = SKETCH_SIZE, width: int = 5) -> Column:
    """Build a case-insensitive sketch from shingles of ``width`` whitespace-separated words.

    A text with fewer words is a single shingle. A null or blank text yields an empty sketch.
    """

    def sketch_words(words: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(words) - width + 1, F.lit(1)))
        hashes = F.transform(
            starts,
            lambda start: F.shiftrightunsigned(
                F.xxhash64(F.slice(words, start, width)), 1
            ),
        )
        smallest = bind(hashes, lambda values: _bottom_k(values, k))
        return F.when(F.size(words) > 0, smallest).otherwise(
            F.array().cast("array<long>")
        )

    return bind(F.regexp_extract_all(F.lower(text), F.lit(r"\S+"), 0), sketch_words)


def _bottom_k(hashes: Column, k: int) -> Column:
    """Return the k smallest distinct hashes.

    Only the roughly 2k values below a threshold are sorted, falling back to all values if fewer
    than k of those are distinct.
    """
    threshold = F.least(F.lit(2.0 * k) / F.size(hashes), F.lit(1.0)) * float(
        _HASH_LIMIT
    )
    filtered = bind(
        threshold,
        lambda limit: F.array_distinct(F.filter(hashes, lambda h: h <= limit)),
    )
    candidates = bind(
        filtered,
        lambda values: F.when(F.size(values) >= k, values).otherwise(
            F.array_distinct(hashes)
        ),
    )
    return F.slice(F.sort_array(candidates), 1, k)


def merge(left: Column, right: Column, k: int = SKETCH_SIZE) -> Column:
    """Merge two sketches into the sketch of the union of their sets.

    Merging chunks of a text that overlap by ``width - 1`` words gives the sketch of the full text.
    """
    return F.slice(F.sort_array(F.array_union(left, right)), 1, k)


def estimate_jaccard(left: Column, right: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the Jaccard similarity, defined as 1 for two empty sets."""
    union_size = _count_comparable(F.array_union(left, right), left, right, k)
    return F.coalesce(
        F.try_divide(F.size(F.array_intersect(left, right)), union_size), F.lit(1.0)
    )


def containment(query: Column, reference: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the fraction of ``query`` shingles found in ``reference``; 1 for an empty query.

    Returns null when the reference is so much larger that no query hash is in its sketch's range.
    """
    n_comparable = _count_comparable(query, query, reference, k)
    fraction = F.try_divide(F.size(F.array_intersect(query, reference)), n_comparable)
    return F.when(F.size(query) == 0, 1.0).otherwise(fraction)


def _count_comparable(hashes: Column, left: Column, right: Column, k: int) -> Column:
    """Count the hashes within the range that both sketches fully cover."""
    max_hash = F.least(F.get(left, k - 1), F.get(right, k - 1), F.lit(_HASH_LIMIT))
    return bind(
        max_hash, lambda limit: F.size(F.filter(hashes, lambda value: value <= limit))
    )


def distinct_shingles(sketch: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the cardinality of the shingle set from its k-th smallest hash."""
    estimate = F.try_divide(F.lit((k - 1) * float(_HASH_LIMIT)), F.get(sketch, k - 1))
    return F.coalesce(estimate, F.size(sketch).cast("double"))


def to_hex(sketch: Column) -> Column:
    """Encode a sketch as a string with 16 hexadecimal digits per hash."""
    return F.lower(
        F.array_join(
            F.transform(sketch, lambda value: F.lpad(F.hex(value), 16, "0")), ""
        )
    )


def fingerprint_documents(
    docs: DataFrame, k: int = SKETCH_SIZE, width: int = 5
) -> DataFrame:
    """Return ``doc_id``, ``sketch`` and ``distinct_shingles`` for every row, regardless of id."""
    sketches = docs.select(
        "doc_id", bottom_k_sketch(F.col("text"), k, width).alias("sketch")
    )
    return sketches.withColumn(
        "distinct_shingles", distinct_shingles(F.col("sketch"), k)
    )


def merge_sketches_by_key(
    sketches: DataFrame, key: str, k: int = SKETCH_SIZE
) -> DataFrame:
    """Merge the ``sketch`` column by ``key``, such as a source; null keys form their own group.

    Each task keeps only its k smallest hashes per key before the shuffle by key, however many
    rows a key has.
    """
    hashes = sketches.select(
        F.col(key).alias("key"), F.explode_outer("sketch").alias("hash")
    )
    rank = F.row_number().over(
        Window.partitionBy("key").orderBy(F.asc_nulls_last("hash"))
    )
    smallest = hashes.distinct().withColumn("rank", rank).filter(F.col("rank") <= k)
    return (
        smallest.groupBy("key")
        .agg(F.sort_array(F.collect_list("hash")))
        .toDF(key, "sketch")
    )
