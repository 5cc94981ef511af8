"""Test jobs against hand-calculated expected values on a small synthetic dataset.

Ticker A has 28 bars from 8 May 2025. Its close doubles on 28 May and is otherwise flat, so its
only non-zero log return is JUMP_LOG_RETURN, and its rolling standard deviation is JUMP_VOLATILITY
for the next seven days. Its complete feature rows start on 23 May: nine training rows and four
validation rows. Ticker b has 16 flat bars in July, yielding one complete feature row. Of the 28
rolling standard deviations, 21 are zero, so the volatility threshold is JUMP_VOLATILITY / 4.
"""

from datetime import date, datetime
from math import log, nan, sqrt

import pytest

from barcast.plans import (
    diagnostics,
    experiments,
    features,
    ingest,
    monitoring,
    profiling,
    serving,
    streams,
)
from barcast.sources import schemas
from tests.support import make_daily_bars, write_tables

JUMP_LOG_RETURN = log(2)
JUMP_VOLATILITY = JUMP_LOG_RETURN / sqrt(7)
PREDICTED_LOG_RETURN = log(1.5)


def may_date(day):
    return date(2025, 5, day)


JUNE_4 = date(2025, 6, 4)
JULY_16 = date(2025, 7, 16)
EARLY = datetime(2025, 5, 30, 8)
LATE = datetime(2025, 5, 30, 9)

A = make_daily_bars("A", [1.0] * 20 + [2.0] * 8, may_date(8))
BARS = [
    *A,
    A[20],
    *make_daily_bars("b", [5.0] * 16, date(2025, 7, 1)),
    ("C", date(2022, 12, 31), 1.0, 1.0, 1.0, 1.0, 1.0),
    ("C", date(2023, 1, 1), 1.0, nan, 1.0, 1.0, 1.0),
    ("C", date(2023, 1, 2), None, None, None, None, None),
    ("C", date(2023, 1, 5), 1.0, 1.0, 1.0, 1.0, 1.0),
]

REQUESTS = [
    (1, 70, LATE, ["A", "a", "A", None]),
    (1, 70, LATE, ["A", "a", "A", None]),
    (2, 71, datetime(2023, 3, 2), ["C", "B"]),
    (3, 72, LATE, None),
]

# Request 1 fetched A's 16 bars up to 29 May, the last with a volume of 3 instead of 1.
FEED = [
    *((10 + n, 1, LATE, *bar) for n, bar in enumerate(A[6:21])),
    (30, 1, LATE, "A", may_date(29), 2.0, 3.0, 1.0, 1.0, 1.0),
    (31, 1, EARLY, "A", may_date(29), 8.0, 1.0, 1.0, 1.0, 1.0),
    (31, 1, EARLY, "A", may_date(29), 8.0, 1.0, 1.0, 1.0, 1.0),
    (40, 9, LATE, None, may_date(31), None, None, None, None, None),
    (41, 9, LATE, "V", may_date(31), None, None, None, None, None),
    (42, 9, LATE, "V", may_date(30), nan, None, None, None, None),
    (43, 9, LATE, "V", may_date(30), 0.0, None, 1.0, 1.0, 1.0),
    (44, 9, LATE, "V", may_date(30), 9.0, None, 1.0, 1.0, 1.0),
    (45, 9, LATE, "V", may_date(29), 7.0, None, 1.0, 1.0, 2.0),
    (46, 9, LATE, "V", may_date(28), 1.0, 1.0, 1.0, 1.0, 2.0),
    (47, 9, LATE, "V", may_date(27), 1.0, -1.0, 1.0, 1.0, 1.0),
]

SERVED_SCORE_ROWS = [
    (1, "A", may_date(28), EARLY, "v", PREDICTED_LOG_RETURN, 0.6),
    (1, "A", may_date(28), EARLY, "v", PREDICTED_LOG_RETURN, 0.6),
    (1, "unknown", may_date(28), EARLY, "v", 1.0, 0.9),
    (2, "A", may_date(29), LATE, "v", PREDICTED_LOG_RETURN, 0.7),
    (2, "b", JULY_16, LATE, "v", 0.0, 0.1),
    (3, "A", may_date(30), LATE, "v", nan, 0.2),
]

# The regressor adds PREDICTED_LOG_RETURN the day after the jump and subtracts it for ticker b. The
# classifier gives the correct class 3:1 odds, and its second tree resets July's odds to 1:1.
TREES = [
    ("regressor", 0, [("lag_1", 0.5, None)], [0.0, PREDICTED_LOG_RETURN], [3, 1]),
    ("regressor", 1, [("ticker", None, ["b"])], [0.0, -PREDICTED_LOG_RETURN], [1, 1]),
    ("classifier", 0, [("rolling_mean_7", 0.01, None)], [-log(3), log(3)], [2, 2]),
    ("classifier", 1, [("month", 6.5, None)], [0.0, log(3)], [2, 2]),
]

INTRADAY = [
    ("A", datetime(2025, 5, 1, 9), 3.0, 10.0, None, 4.0, 2.0),
    ("A", datetime(2025, 5, 1, 23, 59, 59), 5.0, -1.0, 3.5, nan, 3.0),
    ("A", datetime(2025, 5, 1, 9), 3.0, 10.0, None, 4.0, 2.0),
    ("A", datetime(2025, 5, 1, 8), 0.0, 99.0, 9.0, 9.0, 0.1),
    ("A", datetime(2025, 5, 2), 6.0, None, None, None, None),
]

META_JSON = '"meta": {"name": "a", "name": "b", "learn_metrics": [{"name": "RM\\"SE"}]}'
ITERATION_JSON = '{"learn": [0.5], "iteration": 0, "time": 1, "time": 2}'
ILL_TYPED_ITERATIONS_JSON = (
    '7, {"learn": ["1"], "iteration": 1}, "{\\"learn\\": [1], \\"iteration\\": 2}"'
)
FIT_LOG_JSON = (
    f'{{{META_JSON}, "iterations": [{ITERATION_JSON}, {ILL_TYPED_ITERATIONS_JSON}]}}'
)
FIT_LOG_ROWS = [
    (1, 5, "json", FIT_LOG_JSON),
    (2, 5, "json", FIT_LOG_JSON + ', {"end_of_log": true}] junk'),
]

WIDE_BARS_TABLE = schemas.TableSpec(
    "wide_bars", f"{schemas.WIDE_BARS.ddl}, close_a_usd double"
)


@pytest.fixture(scope="module")
def gives(spark, tmp_path_factory):
    """Return a helper that asserts a job's output, optionally filtered, matches the expected rows."""
    tables = {
        schemas.DAILY_BARS: BARS,
        schemas.FORECAST_REQUESTS: REQUESTS,
        schemas.BAR_FEED: FEED,
        schemas.SERVED_SCORES: SERVED_SCORE_ROWS,
        schemas.SAVED_MODELS: [("regressor", 0.0, 0.2), ("classifier", 0.0, 0.2)],
        schemas.MODEL_TREES: TREES,
        schemas.INTRADAY_BARS: INTRADAY,
        schemas.FIT_LOGS: FIT_LOG_ROWS,
        WIDE_BARS_TABLE: [
            (n, LATE, may_date(day), 1.0) for n in (2, 1, 1) for day in (3, 2, 1)
        ],
    }
    data_dir = write_tables(tmp_path_factory.mktemp("worked"), tables)

    def assert_job_output(job, *expected, where="true", columns="*"):
        rows = job(spark, data_dir).filter(where).selectExpr(*columns.split()).collect()
        actual = sorted(map(tuple, rows), key=lambda row: row[:2])
        assert actual == [pytest.approx(row, abs=1e-12) for row in expected]

    return assert_job_output


def test_scans_filter_by_ticker_and_date_range(gives):
    first_bar = ("C", date(2023, 1, 1), 1, None, 1, 1, 1)
    null_bar = ("C", date(2023, 1, 2), *[None] * 5)
    gives(ingest.scan_history, first_bar, null_bar, BARS[-1], where="ticker <> 'A'")
    # The 60-day window ending on 2 March starts on 2 January.
    recent_rows = [(2, date(2023, 1, day)) for day in (2, 5)]
    gives(
        ingest.scan_recent,
        *recent_rows,
        where="request_id > 1",
        columns="request_id bar_date",
    )
    preview_rows = [(n + 1, 1 + n // 3, may_date(1 + n % 3)) for n in range(5)]
    gives(
        ingest.preview_downloads, *preview_rows, columns="position download_id bar_date"
    )


def test_feed_validation_reports_first_failed_rule(gives):
    reject_reasons = "no_key future empty bad_close unfinished incomplete bad_range bad_range".split()
    rejected_rows = [(40 + n, 9, 1, reason) for n, reason in enumerate(reject_reasons)]
    gives(ingest.validate_feed, (31, 1, 2, "ok"), *rejected_rows, where="feed_id > 30")


def test_bar_revisions_in_fetch_order_and_download_completeness(gives):
    gives(
        ingest.bar_revisions,
        ("A", may_date(29), 2, 2, 1, 8, 2, -0.75),
        where="deliveries > 1",
    )
    gives(
        ingest.download_completeness,
        (1, 2, 1, "[a]", "short"),
        (2, 2, 0, "[B, C]", "empty"),
        (3, 0, 0, "[]", "empty"),
        columns="request_id asked delivered string(missing_tickers) outcome",
    )


def test_intraday_bars_aggregate_to_daily(gives):
    second_day = ("A", may_date(2), 6, None, None, None, None, 1)
    gives(ingest.intraday_to_daily, ("A", may_date(1), 5, 9, 3.5, 4, 2, 2), second_day)


def test_thresholds_and_labels(gives):
    gives(
        features.threshold_leakage,
        ("train", JUMP_VOLATILITY / 4, 0, 9, 3, 3, 0),
        ("validation", JUMP_VOLATILITY / 4, 0, 5, 4, 4, 0),
    )
    gives(
        features.volatility_spells,
        ("A", may_date(29), JUNE_4, 7, JUMP_VOLATILITY, 0, True),
    )
    gives(profiling.class_balance, (0, 7, 0.5, 1), (1, 7, 0.5, 2))


def test_ticker_encoding_and_next_day_dataset(gives):
    gives(
        features.encode_ticker,
        ("A", 0, 9, JUMP_LOG_RETURN / 9, 1 / 3),
        ("b", 1, 0, JUMP_LOG_RETURN / 9, 1 / 3),
    )
    gives(
        features.next_day_dataset,
        (may_date(27), "train", JUMP_LOG_RETURN, 0),
        (may_date(28), "train", 0, 1),
        (date(2025, 6, 1), "validation", 0, 1),
        where="day(bar_date) IN (27, 28, 31, 1, 4, 16)",
        columns="bar_date split next_log_return next_high_volatility",
    )


def test_data_profiling(gives):
    # 29 May 2025 is a Thursday.
    after_jump = (
        7,
        "A",
        may_date(29),
        2,
        1,
        1,
        1,
        1,
        0,
        0,
        JUMP_LOG_RETURN,
        0,
        0,
        JUMP_LOG_RETURN / 7,
        JUMP_VOLATILITY,
        1,
        3,
        5,
        1,
    )
    gives(profiling.preview_features, after_jump, where="position = 7 OR position > 10")
    gives(
        profiling.null_counts,
        ("lag_1", 46, 6, 0),
        ("lag_14", 46, 32, 14),
        ("lag_7", 46, 18, 0),
        ("volume", 46, 1, 0),
        where="column_name LIKE 'lag%' OR column_name = 'volume'",
    )
    gives(
        profiling.series_coverage,
        ("A", 28, may_date(8), JUNE_4, 0, 0, 13, JUNE_4),
        ("C", 3, date(2022, 12, 31), date(2023, 1, 5), 3, 3, 0, None),
        where="ticker <> 'b'",
    )
    gives(
        profiling.feature_profile_by_split,
        ("train", "price_change_pct", 9, 1 / 3, 0.5, 0, 0, 0, 1, 1),
        ("validation", "price_change_pct", 5, 0.8, sqrt(0.2), 0, 1, 1, 1, 1),
        where="column_name = 'price_change_pct'",
    )
    gives(
        profiling.train_serve_skew,
        ("volume", 1, 0, 1, 2, 2),
        where="differing + unmatched > 0",
    )


def test_requests_are_served_from_their_downloaded_bars(gives):
    report = "📊 Прогноз на завтра\n\n🟢 A +50.00%   probability of high vol: 75% ⚠️ \n"
    gives(
        serving.answer_requests,
        (1, 70, 1, report),
        (2, 71, 0, "ooops"),
        (3, 72, 0, "ooops"),
    )


def test_saved_classifier_predictions_and_metrics(gives):
    gives(
        diagnostics.score_volatility,
        ("A", may_date(28), "train", 0, 0.25, 0),
        ("A", may_date(29), "train", 1, 0.75, 1),
        ("b", JULY_16, "validation", 0, 0.5, 0),
        where="day(bar_date) IN (28, 29, 16)",
    )
    correct_prediction_loss = log(4 / 3)
    gives(
        diagnostics.logloss_curve,
        ("train", 0, correct_prediction_loss),
        ("train", 1, correct_prediction_loss),
        ("validation", 0, correct_prediction_loss),
        ("validation", 1, (4 * correct_prediction_loss + log(2)) / 5),
    )
    gives(
        diagnostics.saved_classifier_report,
        ("0", 1, 1, 0, 1, 1, 1, 1),
        ("1", 4, 0, 4, 1, 1, 1, 1),
        ("macro avg", 5, 1, 4, 1, 1, 1, 1),
        ("weighted avg", 5, 1, 4, 1, 1, 1, 1),
    )


def test_feature_importance_reflects_leaf_weights_and_values(gives):
    gives(
        diagnostics.saved_feature_importance,
        ("classifier", "month", 20, 2),
        ("classifier", "rolling_mean_7", 80, 1),
        ("regressor", "lag_1", 60, 1),
        ("regressor", "ticker", 40, 2),
        where="importance > 0",
    )


def test_served_scores_against_outcomes(gives):
    gives(
        monitoring.signal_hit_rate,
        ("v", "flat", 1, 1, 1, 0),
        ("v", "up", 2, 1, 0.5, 50),
    )
    gives(monitoring.rank_outcomes, (1, 1, 50, 0, 0), (2, 2, 25, 50, 0.5))
    gives(
        monitoring.warning_level_sweep,
        ("v", 55, 4, 2, 1, 0.5, 0.5, 0.5),
        ("v", 60, 4, 1, 1, 1, 0.5, 2 / 3),
        ("v", 70, 4, 0, 0, 0, 0, 0),
        where="level_pct IN (55, 60, 70)",
    )


def test_streaming_regime_and_model_errors(gives):
    gives(
        streams.stream_current_regime,
        ("A", may_date(29), 2, JUMP_VOLATILITY, 1),
        ("V", may_date(29), 7, None, 0),
    )
    rmse = sqrt(
        ((JUMP_LOG_RETURN - PREDICTED_LOG_RETURN) ** 2 + PREDICTED_LOG_RETURN**2) / 3
    )
    gives(
        streams.stream_model_errors,
        ("v", may_date(30), 3, JUMP_LOG_RETURN / 3, rmse, 2 * JUMP_LOG_RETURN / 3),
    )


def test_log_parsing_allows_duplicate_keys_but_rejects_trailing_data(gives):
    gives(experiments.learning_curves, (1, 5, 'RM"SE', 0, 0.5))
