"""Check that every job expressible in SQL matches its DuckDB reference query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from barcast.operators.ordered import SMALL_GROUP_SETTING
from barcast.plans import (
    diagnostics,
    diagnostics_sql,
    experiments,
    experiments_sql,
    features,
    features_sql,
    ingest,
    ingest_sql,
    monitoring,
    monitoring_sql,
    profiling,
    profiling_sql,
    serving,
    serving_sql,
    streams,
    streams_sql,
)
from tests.support import assert_same_rows, run_sql, session_settings

SQL_BY_JOB = {
    ingest.scan_history: ingest_sql.REQUESTED_HISTORY,
    ingest.scan_recent: ingest_sql.RECENT_BARS,
    ingest.preview_downloads: ingest_sql.FIRST_WIDE_ROWS,
    ingest.unpivot_bars_keep_empty: ingest_sql.LONG_BARS_WITH_EMPTY,
    ingest.unpivot_bars: ingest_sql.LONG_BARS,
    ingest.wide_to_daily: ingest_sql.LATEST_WIDE_BARS,
    ingest.validate_feed: ingest_sql.FEED_VALIDATION_RESULTS,
    ingest.bar_revisions: ingest_sql.CLOSE_REVISIONS,
    ingest.download_completeness: ingest_sql.DOWNLOAD_COMPLETENESS,
    ingest.intraday_to_daily: ingest_sql.DAILY_ROLL_UP,
    ingest.upsert_bars: ingest_sql.MERGED_BARS,
    streams.stream_upsert_bars: ingest_sql.LATEST_BARS,
    features.window_features: features_sql.WINDOW_FEATURES,
    features.window_features_filled: features_sql.FILLED_FEATURES,
    features.intraday_features: features_sql.INTRADAY_FEATURES,
    features.feature_table: features_sql.FEATURE_TABLE,
    features.refresh_feature_table: features_sql.REFRESHED_FEATURES,
    features.latest_features: features_sql.LATEST_FEATURES,
    features.label_with_saved_threshold: features_sql.SAVED_THRESHOLD_LABELS,
    features.volatility_threshold: features_sql.VOLATILITY_THRESHOLD,
    features.threshold_leakage: features_sql.THRESHOLD_LEAKAGE,
    features.volatility_spells: features_sql.VOLATILITY_SPELLS,
    features.regression_dataset: features_sql.REGRESSION_DATASET,
    features.classification_dataset: features_sql.CLASSIFICATION_DATASET,
    features.next_day_dataset: features_sql.NEXT_DAY_DATASET,
    features.encode_ticker: features_sql.TICKER_CATEGORIES,
    streams.stream_window_features: features_sql.INTRADAY_FEATURES,
    profiling.preview_features: profiling_sql.FIRST_FEATURE_ROWS,
    profiling.describe_returns: profiling_sql.RETURN_STATISTICS,
    profiling.describe_returns_by_ticker: profiling_sql.RETURN_STATISTICS_BY_TICKER,
    profiling.feature_profile_by_split: profiling_sql.STATISTICS_BY_SPLIT,
    profiling.null_counts: profiling_sql.NULL_COUNTS,
    profiling.class_balance: profiling_sql.CLASS_BALANCE,
    profiling.series_coverage: profiling_sql.SERIES_COVERAGE,
    profiling.train_serve_skew: profiling_sql.SERVING_SKEW,
    serving.forecast: serving_sql.RANKED_FORECAST,
    serving.forecast_messages: serving_sql.FORECAST_PAGES,
    serving.forecast_wide_downloads: serving_sql.DOWNLOAD_FORECASTS,
    serving.answer_requests: serving_sql.REPLIES,
    serving.forecast_backfill: serving_sql.PAST_FORECASTS,
    serving.rank_forecasts: serving_sql.BATCH_RANKINGS,
    serving.forecast_signals: serving_sql.BATCH_SIGNALS,
    serving.forecast_report: serving_sql.BATCH_REPORTS,
    serving.forecast_report_pages: serving_sql.BATCH_REPORT_PAGES,
    diagnostics.score_returns: diagnostics_sql.RETURN_SCORES,
    diagnostics.score_volatility: diagnostics_sql.VOLATILITY_SCORES,
    diagnostics.saved_model_metrics: diagnostics_sql.SAVED_MODEL_METRICS,
    diagnostics.persistence_baseline: diagnostics_sql.PERSISTENCE_BASELINE,
    diagnostics.majority_baseline: diagnostics_sql.MAJORITY_BASELINE,
    diagnostics.saved_feature_importance: diagnostics_sql.SPLIT_IMPORTANCE,
    diagnostics.rmse_curve: diagnostics_sql.RMSE_CURVE,
    diagnostics.logloss_curve: diagnostics_sql.LOGLOSS_CURVE,
    diagnostics.early_stopping: diagnostics_sql.STOPPING_POINTS,
    monitoring.regression_metrics: monitoring_sql.RELEASE_ERRORS,
    monitoring.baseline_improvement: monitoring_sql.IMPROVEMENT_BY_TICKER,
    monitoring.signal_hit_rate: monitoring_sql.SIGNAL_HIT_RATES,
    monitoring.rank_outcomes: monitoring_sql.OUTCOMES_BY_RANK,
    monitoring.classification_metrics: monitoring_sql.RELEASE_CLASSIFICATION_METRICS,
    monitoring.classification_report: monitoring_sql.CLASSIFICATION_REPORT,
    monitoring.confusion_matrix: monitoring_sql.CONFUSION_MATRIX,
    monitoring.warning_level_sweep: monitoring_sql.WARNING_LEVELS,
    experiments.run_log: experiments_sql.RUN_LISTING,
    experiments.best_trial: experiments_sql.BEST_TRIALS,
    experiments.search_progress: experiments_sql.SEARCH_PROGRESS,
    experiments.search_audit: experiments_sql.SEARCH_AUDIT,
    experiments.learning_curves: experiments_sql.LEARNING_CURVES,
    streams.stream_current_regime: streams_sql.CURRENT_REGIMES,
    streams.stream_request_forecasts: streams_sql.REQUEST_FORECASTS,
    streams.stream_model_errors: streams_sql.DAILY_RELEASE_ERRORS,
}

# Treat even small groups as skewed, and use a time zone with daylight saving time.
EDGE_CASE_CONF = {
    SMALL_GROUP_SETTING: "5",
    "spark.sql.session.timeZone": "America/New_York",
}

CONF_BY_DATASET = {"tiny_dir": {}, "odd_dir": EDGE_CASE_CONF, "empty_dir": {}}


@pytest.fixture(scope="module", params=CONF_BY_DATASET)
def started(request, spark):
    """Yield the data directory and a future for each selected job.

    Jobs run concurrently because they spend most of their time waiting.
    """
    data_dir = request.getfixturevalue(request.param)
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.parent is request.node
    ]
    jobs = [case["job"] for case in cases if case["started"] == request.param]
    with session_settings(spark, CONF_BY_DATASET[request.param]), ThreadPoolExecutor(
        5
    ) as pool:
        yield data_dir, {
            j: pool.submit(lambda j: j(spark, data_dir).toArrow(), j) for j in jobs
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(started, empty_dir, job):
    data_dir, futures = started
    expected = run_sql(data_dir, SQL_BY_JOB[job])
    assert expected.num_rows > 0 or data_dir == empty_dir
    assert_same_rows(futures[job].result(), expected)
