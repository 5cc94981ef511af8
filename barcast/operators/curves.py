"""Parse boosting loss curves from training logs and find early stopping points."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barcast.functions.numbers import finite
from barcast.operators.runs import DECIMAL_PATTERN

# Stop after this many iterations without an improvement in validation loss.
EARLY_STOPPING_PATIENCE = 10

TSV_HEADER_PATTERN = r"\Aiter\t([^\t\n]*?)\r?\n"
TSV_POINT_PATTERN = rf"(?<=\n)[0-9]++\t{DECIMAL_PATTERN}(?=\r?\n)"

# Declare only the required fields and parse each element separately, so that a type mismatch or
# a duplicate key does not invalidate the whole log. For duplicate keys, the last value is used.
JSON_LOG_SCHEMA = "struct<iterations: array<string>, end_of_log: string>"
JSON_META_SCHEMA = "struct<meta: struct<learn_metrics: array<string>>>"
JSON_POINT_SCHEMA = "struct<iteration: variant, learn: array<variant>>"
STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_fit_logs(logs: DataFrame) -> DataFrame:
    """Parse logs into one row per log and iteration, keeping the last if a restart repeats one.

    Logs are repartitioned once, before parsing. This distributes the work across the cluster and
    co-locates each log's lines, so deduplicating them needs no further shuffle.
    """

    def parse_curves(log_format: str, parser) -> DataFrame:
        points_df = parser(
            logs.filter(F.col("log_format") == log_format).repartition("log_id")
        )
        valid_df = points_df.filter(
            "metric <> '' AND iteration IS NOT NULL AND loss IS NOT NULL"
        )
        by_iteration = valid_df.groupBy("log_id", "run_id", "metric", "iteration")
        return by_iteration.agg(F.max_by("loss", "pos").alias("loss"))

    return parse_curves("tsv", _parse_tsv_points).unionByName(
        parse_curves("json", _parse_json_points)
    )


def find_early_stopping_points(
    curves_df: DataFrame, patience: int = EARLY_STOPPING_PATIENCE
) -> DataFrame:
    """Find the early stopping iteration and the best iteration up to it for each ``model_name``."""
    window = Window.partitionBy("model_name").orderBy("iteration")
    running_best_df = curves_df.withColumns(
        {
            "best": F.min(F.struct("loss", "iteration")).over(window),
            "stopped_early": F.lead("iteration").over(window).isNotNull(),
        }
    )
    candidates_df = running_best_df.filter(
        f"iteration - best.iteration >= {patience} OR NOT stopped_early"
    )
    stop_sql = """struct(best.iteration AS best_iteration, best.loss AS best_loss,
                        iteration AS stop_iteration, stopped_early)"""
    first_stop = F.expr(f"min_by({stop_sql}, iteration) AS stop")
    return (
        candidates_df.groupBy("model_name")
        .agg(first_stop)
        .select("model_name", "stop.*")
    )


def _parse_tsv_points(logs: DataFrame) -> DataFrame:
    with_metric_df = logs.withColumn(
        "metric", F.regexp_extract("body", TSV_HEADER_PATTERN, 1)
    )
    lines = F.posexplode(
        F.regexp_extract_all("body", F.lit(TSV_POINT_PATTERN), 0)
    ).alias("pos", "line")
    return with_metric_df.select("log_id", "run_id", "metric", lines).withColumns(
        {
            "iteration": F.expr("try_cast(substring_index(line, '\\t', 1) AS int)"),
            "loss": finite("double(substring_index(line, '\\t', -1))"),
        }
    )


def _parse_json_points(logs: DataFrame) -> DataFrame:
    # Nested values are returned as raw JSON, but strings are unquoted. Replace escaped quotes so
    # that a string containing JSON cannot be mistaken for a data point.
    sanitised_body = F.regexp_replace("body", r'\\(?:["\\]|u0022)', "_")
    # Spark's parser ignores trailing content and returns partial results on error. Append a sentinel
    # that is reached only if the body is one complete value; a body cannot contain its own hash.
    sentinel = F.sha2("body", 256)
    wrapped_body = F.concat(
        F.lit("["), sanitised_body, F.lit(', {"end_of_log": "'), sentinel, F.lit('"}]')
    )
    parsed_df = logs.withColumn(
        "values",
        F.from_json(wrapped_body, f"array<{JSON_LOG_SCHEMA}>", STRICT_JSON_OPTIONS),
    )
    is_complete = (F.size("values") == 2) & (F.get("values", 1).end_of_log == sentinel)
    metrics = F.from_json(
        "body", JSON_META_SCHEMA, STRICT_JSON_OPTIONS
    ).meta.learn_metrics
    with_metric_df = parsed_df.select(
        "log_id",
        "run_id",
        F.from_json(F.get(metrics, 0), "name string")["name"].alias("metric"),
        F.when(is_complete, F.get("values", 0).iterations).alias("iterations"),
    )
    exploded_df = with_metric_df.select(
        "*", F.posexplode_outer("iterations").alias("pos", "text")
    )
    points_df = exploded_df.drop("iterations").withColumn(
        "point", F.from_json("text", JSON_POINT_SCHEMA)
    )

    def cast_number(variant_sql: str) -> str:
        """Build SQL that casts only JSON numbers to double; strings stay quoted and become null."""
        return f"try_cast(to_json({variant_sql}) AS double)"

    numeric_df = points_df.selectExpr(
        "*",
        f"{cast_number('point.iteration')} AS step",
        f"{cast_number('get(point.learn, 0)')} AS value",
    )
    return numeric_df.withColumns(
        {
            "iteration": F.expr("if(step = rint(step), try_cast(step AS int), null)"),
            "loss": finite("value"),
        }
    )
