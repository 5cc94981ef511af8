"""Match URLs against allow and block rules, each indexed by its rarest literal token."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.llm.staging import workspace
from barcast.sources.scratch import create_local_df
from barcast.sources.scratch import materialize as stage_result

RULES_DDL = "host string, path string, verdict string, priority int"
ALLOW, BLOCK = "allow", "block"
BROADCAST_BYTES = 16 << 20

# Hostname keywords that indicate adult content, gambling, drug sales, advertising or spam.
BLOCKED_HOST_WORDS = (
    "ads",
    "adult",
    "bets",
    "betting",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "xxx",
)

_TOKEN = "[A-Za-z0-9]"
# Catch-all token added to every URL. Rules with no literal token are indexed under it.
_ANY_URL = ""


def blocked_host_rules(spark: SparkSession, priority: int = 0) -> DataFrame:
    """Build rules that block hosts containing any of ``BLOCKED_HOST_WORDS`` as a whole word."""
    rules = [(f"*^{word}^*", "", BLOCK, priority) for word in BLOCKED_HOST_WORDS]
    return create_local_df(spark, rules, RULES_DDL)


def split_url(url: Column) -> tuple[Column, Column]:
    """Extract the ASCII-lowercased host and the path after the first ``://``; empty if absent."""
    host, path = (
        F.coalesce(F.regexp_extract(url, "://([^/?#]*)([^?#]*)", group), F.lit(""))
        for group in (1, 2)
    )
    return F.translate(host, ascii_uppercase, ascii_lowercase), path


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Annotate each page with the ``host`` and ``path`` of its ``url`` and the best matching rule.

    A rule has a ``host``, a ``path``, a ``verdict`` and a ``priority``. It matches its host and all
    subdomains, and matches the path by prefix. In both, ``*`` is a wildcard and ``^`` a word
    boundary. The highest priority wins, then the longest rule, then block over allow, then the
    lexicographically last. The output has its text as ``rule``, its ``priority`` and its
    ``verdict``, or two nulls and ``default`` if no rule matches. Existing columns with any of these
    five names are overwritten.

    Candidate rules are found by joining on URL tokens, and only their regexes are evaluated. The
    index is broadcast up to ``broadcast_bytes``; larger ones use a shuffle join. Each distinct
    address is evaluated once, and every input row is returned. A null URL has an empty host and
    path. In a rule, a null path defaults to empty and a null priority to 0; rules with a null host
    or verdict are ignored.
    """
    host, path = split_url(F.col("url"))
    rows = pages.select(
        F.struct("*").alias("row"), host.alias("host"), path.alias("path")
    )
    rows = rows.withColumn("address", F.concat("host", "path"))
    with workspace(pages.sparkSession) as stage:
        compiled_rules = stage(_compile_rules(rules))
        size_bytes = (
            compiled_rules.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[
                0
            ]
            or 0
        )
        maybe_broadcast = (
            F.broadcast if size_bytes <= broadcast_bytes else lambda df: df
        )

        tokens = F.array_distinct(
            F.regexp_extract_all("address", F.lit(f"{_TOKEN}+"), 0)
        )
        addresses = stage(rows.select("address").distinct())
        url_tokens = addresses.withColumn(
            "token", F.explode(F.array_append(tokens, _ANY_URL))
        )
        rule_tokens = compiled_rules.withColumn("token", F.explode("tokens")).drop(
            "tokens"
        )
        matched_tokens = url_tokens.join(
            maybe_broadcast(rule_tokens.select("token").distinct()), "token", "semi"
        )
        rule_index = stage(
            rule_tokens.join(
                stage(matched_tokens.groupBy("token").count()), "token", "left"
            )
            .groupBy("rule", "pattern", "verdict", "priority")
            .agg(F.min_by("token", F.struct("count", "token")).alias("token"))
        )
        candidates = url_tokens.join(maybe_broadcast(rule_index), "token")
        precedence = F.struct(
            "priority", F.length("rule").alias("length"), "verdict", "rule"
        )
        best_matches = stage_result(
            candidates.filter(F.regexp_like("address", "pattern"))
            .groupBy("address")
            .agg(F.max(precedence).alias("winner"))
        )
    output_columns = {
        "host": F.col("host"),
        "path": F.col("path"),
        "rule": F.col("winner.rule"),
        "priority": F.col("winner.priority"),
        "verdict": F.coalesce("winner.verdict", F.lit(default)),
    }
    row = F.col("row")
    for name, value in output_columns.items():
        row = row.withField(name, value)
    return (
        rows.join(best_matches, "address", "left")
        .select(row.alias("row"))
        .select("row.*")
    )


def _compile_rules(rules: DataFrame) -> DataFrame:
    """Compile each rule into its text, its regex and the whole tokens any match must contain."""
    host = F.translate("host", ascii_uppercase, ascii_lowercase)
    path = F.coalesce("path", F.lit(""))
    subdomains = F.when(host.startswith("*"), "").otherwise(r"(?:[^/]*\.)?")
    pattern = F.concat(
        F.lit("(?s)^"),
        subdomains,
        _pattern_to_regex(host, "[^/]*"),
        F.lit(r"(?=/|\z)"),
        _pattern_to_regex(path, ".*"),
    )
    # Skip tokens next to a wildcard or ending the path prefix, as they may be part of a longer one.
    whole_token = rf"(?<!{_TOKEN}|\*){_TOKEN}++(?!\*)"
    prefix_pattern = F.concat(host, F.lit("/"), path, F.lit("*"))
    tokens = F.regexp_extract_all(prefix_pattern, F.lit(whole_token), 0)
    return rules.dropna(subset=["host", "verdict"]).select(
        F.concat(host, path).alias("rule"),
        pattern.alias("pattern"),
        "verdict",
        F.coalesce("priority", F.lit(0)).alias("priority"),
        F.when(F.size(tokens) > 0, tokens)
        .otherwise(F.array(F.lit(_ANY_URL)))
        .alias("tokens"),
    )


def _pattern_to_regex(pattern: Column, wildcard_regex: str) -> Column:
    escaped = F.regexp_replace(pattern, r"[\p{Punct}&&[^*^]]", r"\\$0")
    with_boundaries = F.replace(
        escaped, F.lit("^"), F.lit(f"(?:(?<!{_TOKEN})|(?!{_TOKEN}))")
    )
    return F.replace(with_boundaries, F.lit("*"), F.lit(wildcard_regex))
