"""Brute-force DuckDB SQL reference implementations of three corpus jobs."""

from barcast.llm.queries import SITE_RULES
from barcast.llm.url_filter import BLOCKED_HOST_WORDS


def _lower(expr: str) -> str:
    return (
        f"translate({expr}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    )


def _words(pattern: str) -> str:
    return f"""regexp_extract_all({_lower("coalesce(text, '')")}, '{pattern}')"""


_SPACED_WORDS = _words(r"[^\x20\x09-\x0D]+")
_ALPHANUMERIC_WORDS = _words(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE
words AS (SELECT doc_id, {_SPACED_WORDS} AS w FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        generate_series(1, greatest(len(w) - 4, 1)), lambda i: array_to_string(w[i:i + 4], ' ')
    )) AS shingle
    FROM words WHERE len(w) > 0
),
sizes AS (
    SELECT doc_id, count(shingle) AS n FROM words LEFT JOIN shingles USING (doc_id) GROUP BY ALL
),
shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
),
links AS (
    SELECT one, other FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared.n >= 80 * (a.n + b.n - shared.n)
),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM sizes
    UNION SELECT doc_id, links.other FROM reached JOIN links ON links.one = reached.other
)
SELECT doc_id, n AS n_shingles, min(other) AS component_id
FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
"""

URL_VERDICTS = f"""
WITH urls AS (
    SELECT page_id,
        {_lower("coalesce(regexp_extract(url, '://([^/?#]*)', 1), '')")} AS host,
        coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '') AS path
    FROM pages
),
sites(site, prefix, verdict) AS (VALUES {", ".join(map(str, SITE_RULES))}),
judged AS (
    SELECT *,
        (SELECT max_by({{'rule': site || prefix, 'verdict': verdict}}, length(site || prefix))
         FROM sites
         WHERE ends_with('.' || host, '.' || site) AND starts_with(path, prefix)) AS best,
        (SELECT max_by(word, (length(word), word))
         FROM unnest({list(BLOCKED_HOST_WORDS)}) AS unwanted(word)
         WHERE list_contains(regexp_extract_all(host, '[a-z0-9]+'), word)) AS word
    FROM urls
)
SELECT page_id, host, path, best.rule AS rule,
    coalesce(best.verdict, if(word IS NULL, 'allow', 'block')) AS verdict,
    if(best.rule IS NULL, '*^' || word || '^*', NULL) AS pattern
FROM judged
"""

CONTAMINATION = f"""
WITH docs AS (SELECT doc_id, {_ALPHANUMERIC_WORDS} AS w FROM documents),
items AS (SELECT item_id::VARCHAR AS item, {_ALPHANUMERIC_WORDS} AS w FROM benchmark),
windows AS (
    SELECT item, least(len(w), 10) AS n, unnest(list_transform(
        generate_series(1, greatest(len(w) - 9, 1)), lambda i: array_to_string(w[i:i + 9], ' ')
    )) AS words
    FROM items WHERE len(w) > 0
),
stretches AS (
    SELECT doc_id, n, unnest(generate_series(1, len(w))) AS place, unnest(list_transform(
        generate_series(1, len(w)), lambda i: array_to_string(w[i:i + n - 1], ' ')
    )) AS words
    FROM docs, (SELECT DISTINCT n FROM windows)
),
hits AS (
    SELECT doc_id, item, unnest(range(place, place + n)) AS word
    FROM stretches JOIN windows USING (n, words)
)
SELECT doc_id, n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    count(word) > 0 AS contaminated
FROM (SELECT doc_id, len(w) AS n_words FROM docs) LEFT JOIN hits USING (doc_id) GROUP BY ALL
"""
