"""Helpers for testing with small synthetic corpora."""

import random
import re
from collections import Counter

from barcast.sources.scratch import create_local_df

DOCS_DDL = "doc_id long, text string"

# Column names the operators use internally, added to inputs to test for name collisions.
CONFLICTING_COLUMNS = (
    "row block words digest group count score spans overlap host ids start offset range chunk guess"
).split()

# Nulls, blanks, a duplicate row, a duplicate ID, boundary IDs and unusual characters.
EDGE_CASE_ROWS = [
    (-(2**63), "the smallest id"),
    (2**63 - 1, "the largest id"),
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n "),
    (9004, "a repeated row"),
    (9004, "a repeated row"),
    (9005, "one id"),
    (9005, "with another text"),
    (None, "no id at all"),
    (None, None),
    (9006, "ÉCOLE École école\u00a0İ 中文 😀 nul\x00byte \ufeffmark"),
]


def generate_words(seed, n_words):
    """Generate random words. Different seeds are unlikely to share a 5-gram."""
    rng = random.Random(seed)
    return [f"w{rng.randrange(5000):x}" for _ in range(n_words)]


def apply_random_edits(words, seed, n_edits):
    """Return a copy of ``words`` with random substitutions, insertions and deletions."""
    rng, words = random.Random(seed), list(words)
    for _ in range(n_edits):
        i = rng.randrange(len(words))
        words[i : i + rng.randrange(2)] = [f"x{rng.randrange(10**6)}"] * rng.randrange(
            2
        )
    return words


def create_documents_df(spark, rows, partitions=3):
    """Create a DataFrame from (ID, text or word list) pairs, adding columns with conflicting names."""
    text_rows = [
        (doc_id, " ".join(t) if isinstance(t, list) else t) for doc_id, t in rows
    ]
    extra_columns = [f"'extra' AS `{name}`" for name in (*CONFLICTING_COLUMNS, "a.b")]
    return (
        create_local_df(spark, text_rows, DOCS_DDL)
        .repartition(partitions)
        .selectExpr("*", *extra_columns)
    )


def split_on_whitespace(text):
    return [word.decode() for word in (text or "").encode().lower().split()]


def extract_alphanumeric_words(text):
    return re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())


def shingles(text, width=5):
    words = text if isinstance(text, list) else split_on_whitespace(text)
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def to_multiset(rows):
    """Return the rows as a multiset, converting lists to tuples so they are hashable."""
    rows = rows.collect() if hasattr(rows, "collect") else rows
    return Counter(
        tuple(tuple(v) if isinstance(v, list) else v for v in row) for row in rows
    )


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
