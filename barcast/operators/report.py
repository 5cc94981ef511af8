"""Conversion of model outputs into rankings, signals and report text."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barcast.functions.numbers import finite, percent_change
from barcast.functions.signals import (
    FAILURE_REPLY,
    REPORT_HEADER,
    direction,
    format_report_line,
    volatility_warning,
)
from barcast.operators.ordered import SLICE_COLUMN, assign_range_slices, with_row_number

FORECAST_COLUMNS = ("ticker", "bar_date", "predicted_change_pct", "p_high_volatility")


def deduplicate_scores(scores: DataFrame) -> DataFrame:
    """Deduplicate served model outputs by batch and ticker, setting non-finite values to null."""
    finite_outputs = {
        name: finite(name) for name in ("predicted_log_return", "p_high_volatility")
    }
    # Duplicates share a model version; adding it to the key lets Spark hash instead of sort.
    return scores.withColumns(finite_outputs).dropDuplicates(
        ["batch_id", "ticker", "model_version"]
    )


def to_forecasts(scores: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Convert log returns to percent changes and select the ``keep`` and forecast columns."""
    forecasts = scores.withColumn(
        "predicted_change_pct", percent_change("predicted_log_return")
    )
    return forecasts.select(*keep, *FORECAST_COLUMNS)


def rank_order() -> list[Column]:
    """Return the sort order: highest gain, then lowest risk, then ticker, with null outputs last."""
    return [
        F.desc_nulls_last("predicted_change_pct"),
        F.asc_nulls_last("p_high_volatility"),
        F.asc("ticker"),
    ]


def with_rank(
    forecasts: DataFrame, keys: Sequence[str] = (), slices: int = 1
) -> DataFrame:
    """Add each ticker's 1-based ``rank`` within its group, or globally if there are no keys."""
    return with_row_number(forecasts, keys, rank_order(), "rank", slices)


def with_signals(forecasts: DataFrame) -> DataFrame:
    """Add the direction ``signal`` and the volatility ``warning``."""
    return forecasts.withColumns(
        {
            "signal": direction("predicted_change_pct"),
            "warning": volatility_warning("p_high_volatility"),
        }
    )


def with_report_line(forecasts: DataFrame) -> DataFrame:
    """Add the report ``line``."""
    line = format_report_line("ticker", "predicted_change_pct", "p_high_volatility")
    return forecasts.withColumn("line", line)


def build_reports(forecasts: DataFrame, keys: Sequence[str], slices: int) -> DataFrame:
    """Build each group's ``report`` (a header followed by ranked lines) and its ``line_count``.

    Large groups are sorted and formatted in slices, leaving only the concatenation to one task.
    The text must still fit in a single value; :func:`paginate_reports` has no such limit.
    """
    lines = with_report_line(assign_range_slices(forecasts, keys, rank_order(), slices))
    order_clause = "ORDER BY predicted_change_pct DESC, p_high_volatility, ticker"
    slice_texts = lines.groupBy(*keys, SLICE_COLUMN).agg(
        F.expr("count(line) AS line_count"),
        F.expr(f"listagg(line || '\\n') WITHIN GROUP ({order_clause}) AS text"),
    )
    body = F.expr(f"listagg(text) WITHIN GROUP (ORDER BY {SLICE_COLUMN})")
    return slice_texts.groupBy(*keys).agg(
        F.expr("int(sum(line_count)) AS line_count"),
        F.concat_ws("", F.lit(REPORT_HEADER), body).alias("report"),
    )


def paginate_reports(
    forecasts: DataFrame, lines_per_page: int, keys: Sequence[str] = (), slices: int = 1
) -> DataFrame:
    """Build numbered pages of bounded length that concatenate to each group's full report."""
    has_null_output = F.expr(
        "predicted_change_pct IS NULL OR p_high_volatility IS NULL"
    )
    numbered = with_row_number(
        forecasts, keys, [has_null_output, *rank_order()], "place", slices
    )
    page = F.expr(
        f"if(line IS NULL, 1, int((place - 1) DIV {lines_per_page}) + 1) AS page"
    )
    pages = (
        with_report_line(numbered)
        .groupBy(*keys, page)
        .agg(
            F.expr("int(count(line)) AS line_count"),
            F.expr("listagg(line || '\\n') WITHIN GROUP (ORDER BY place) AS text"),
        )
    )
    header = F.when(F.col("page") == 1, REPORT_HEADER)
    return pages.withColumn("text", F.concat_ws("", header, "text"))


def replies(requests: DataFrame, reports: DataFrame) -> DataFrame:
    """Return one reply per request: its report, or the failure reply if nothing could be scored."""
    request_chats = requests.select("request_id", "chat_id").distinct()
    return request_chats.join(reports, "request_id", "left").select(
        "request_id",
        "chat_id",
        F.coalesce("line_count", F.lit(0)).alias("ticker_count"),
        F.coalesce("report", F.lit(FAILURE_REPLY)).alias("reply"),
    )
