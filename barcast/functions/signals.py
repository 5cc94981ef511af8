"""Column expressions for trading signals and report formatting."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Thresholds for classifying a forecast as up or down and for flagging high volatility.
FLAT_THRESHOLD_PCT = 0.1
WARNING_THRESHOLD = 0.6

# User-facing report text, in the format existing readers expect.
REPORT_HEADER = "📊 Прогноз на завтра\n\n"
LINE_FORMAT = "%s %s %s%%   probability of high vol: %s%%%s"
MARKERS = {"up": "🟢", "down": "🔴", "flat": "🟡"}
WARNING_MARK = " ⚠️ "
FAILURE_REPLY = "ooops"


def direction(change_pct: str) -> Column:
    """Return 'up' or 'down' beyond the flat threshold, otherwise 'flat' (including for null)."""
    return F.expr(f"""CASE WHEN {change_pct} > {FLAT_THRESHOLD_PCT}d THEN 'up'
                 WHEN {change_pct} < -{FLAT_THRESHOLD_PCT}d THEN 'down'
                 ELSE 'flat' END""")


def volatility_warning(probability: str) -> Column:
    """Return whether the probability exceeds the warning threshold, or false if it is null."""
    return F.expr(f"coalesce({probability} > {WARNING_THRESHOLD}d, false)")


def format_signed_two_decimals(value: str) -> Column:
    """Format the value with a sign and two decimals, exactly matching C and Python.

    Java's formatter rounds the shortest decimal representation half up, so it prints 2.675
    (stored as 2.67499...) as 2.68 and 0.125 as 0.13. To avoid this, round to the nearest hundredth
    before formatting. When ``value * 100`` is a rounding tie, the product's floating-point error
    gives the direction. Summing 64, 32 and 4 times the value recovers that error exactly.
    """
    scaled = f"({value} * 100)"
    error = f"(64 * {value} - {scaled} + 32 * {value} + 4 * {value})"
    tie_breaker = f"if(abs({scaled} - rint({scaled})) = 0.5d, signum({error}) / 4, 0d)"
    formatted = f"format_string('%+.2f', rint({scaled} + {tie_breaker}) / 100)"
    return F.expr(f"replace({formatted}, 'Infinity', 'inf')")


def format_report_line(ticker: str, change_pct: str, probability: str) -> Column:
    """Format a ticker's report line, or return null if either model output is null."""
    markers = F.create_map(*(F.lit(text) for pair in MARKERS.items() for text in pair))
    line = F.format_string(
        LINE_FORMAT,
        F.element_at(markers, direction(change_pct)),
        ticker,
        format_signed_two_decimals(change_pct),
        F.expr(f"bigint(rint({probability} * 100))"),
        F.when(volatility_warning(probability), WARNING_MARK).otherwise(""),
    )
    return F.when(
        F.expr(f"{change_pct} IS NOT NULL AND {probability} IS NOT NULL"), line
    )
