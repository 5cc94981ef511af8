import math
import random
from datetime import date

from barcast.functions.signals import REPORT_HEADER, format_signed_two_decimals
from barcast.operators import report
from barcast.sources.scratch import create_local_df


def create_forecasts_df(spark, rows):
    ddl = "ticker string, predicted_change_pct double, p_high_volatility double, bar_date date"
    return create_local_df(spark, [(*row, date(2025, 1, 1)) for row in rows], ddl)


def test_signal_thresholds_are_exclusive(spark):
    changes = [0.11, 0.1, 0.0, -0.1, -0.11, None]
    probabilities = [0.6, 0.61, 1.0, 0.0, None, 0.59]
    rows = report.with_signals(
        create_forecasts_df(spark, zip("ABCDEF", changes, probabilities))
    ).collect()
    assert [row.signal for row in rows] == [
        "up",
        "flat",
        "flat",
        "flat",
        "down",
        "flat",
    ]
    assert [row.warning for row in rows] == [False, True, True, False, False, False]


def test_rank_orders_by_highest_gain_then_lowest_risk_then_ticker(spark):
    rows = [("A", 1.0, 0.9), ("B", 1.0, 0.2), ("C", 2.0, 0.9), ("D", 1.0, 0.2)]
    rows += [("E", None, 0.0), ("F", 1.0, None)]
    ranked_df = report.with_rank(
        create_forecasts_df(spark, rows), [], slices=1
    ).orderBy("rank")
    assert "".join(row.ticker for row in ranked_df.collect()) == "CBDAFE"


def test_two_decimal_format_matches_python_at_and_near_rounding_ties(spark):
    rng = random.Random(0)
    ties = [
        (n + 0.5) / 100 for n in [*range(-1200, 1200), *rng.sample(range(10**9), 500)]
    ]
    values = [
        math.nextafter(tie, toward)
        for tie in ties
        for toward in (-math.inf, tie, math.inf)
    ]
    values += [0.0, -1e-9, 1e-9, 0.125, 2.675, -100.0, 123456789012.125, math.inf]
    df = create_local_df(spark, [(value,) for value in values], "x double")
    formatted = [
        text for (text,) in df.select(format_signed_two_decimals("x")).collect()
    ]
    assert formatted == [f"{value:+.2f}" for value in values]


def test_report_text_format(spark):
    rows = [
        ("DN", -2.675, 0.125),
        ("UP", 0.125, 0.605),
        ("NO", None, 0.5),
        ("100%", -0.001, 0.0),
    ]
    [result] = report.build_reports(
        create_forecasts_df(spark, rows), ["bar_date"], slices=1
    ).collect()
    assert result.line_count == 3
    assert result.report == REPORT_HEADER + (
        "🟢 UP +0.12%   probability of high vol: 60% ⚠️ \n"
        "🟡 100% -0.00%   probability of high vol: 0%\n"
        "🔴 DN -2.67%   probability of high vol: 12%\n"
    )


def test_concatenated_pages_match_full_report(spark):
    rng = random.Random(0)
    rows = [
        (f"T{n}", rng.choice([0.0, 1.5, None]), rng.choice([0.7, None]))
        for n in range(90)
    ]
    df = create_forecasts_df(spark, rows)
    [unpaginated] = report.build_reports(df, ["bar_date"], slices=5).collect()
    pages = (
        report.paginate_reports(df, 7, ["bar_date"], slices=5).orderBy("page").collect()
    )
    assert "".join(page.text for page in pages) == unpaginated.report
    assert {page.line_count for page in pages[:-1]} == {7}
