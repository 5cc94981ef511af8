"""Tests for the physical plan properties that determine how jobs scale."""

from datetime import date, datetime

import pytest

from barcast import Scope
from barcast.models.store import load_release
from barcast.models.workflows import build_scoring_inputs
from barcast.operators import runs
from barcast.operators.requests import filter_known_requests
from barcast.plans import (
    diagnostics,
    experiments,
    features,
    ingest,
    monitoring,
    profiling,
    serving,
)
from barcast.plans.inputs import raw_bars
from barcast.sources.schemas import DAILY_BARS, FORECAST_REQUESTS, SERVED_SCORES
from barcast.sources.scratch import materialize
from barcast.sources.tables import read_table
from tests.support import make_daily_bars, session_settings, write_tables

# Disable auto-broadcast joins and lower the AQE thresholds so a few thousand rows count as skew.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


@pytest.fixture
def plan_of(spark, tiny_dir, capsys):
    def explain(job, mode="simple"):
        job(spark, tiny_dir).explain(mode)
        return capsys.readouterr().out

    return explain


def test_daily_features_use_one_shuffle_one_sort_and_no_python_udfs(plan_of):
    plan = plan_of(features.window_features)
    assert plan.count("Exchange") == 1 and plan.count("Sort ") == 1
    assert "Python" not in plan


def test_serving_pushes_down_date_filter_and_scores_both_models_in_one_pass(plan_of):
    def score_bars(spark, data_dir):
        inputs = build_scoring_inputs(raw_bars(spark, data_dir, Scope()), Scope())
        return load_release(spark, data_dir).predict(inputs)

    assert "GreaterThanOrEqual(bar_date,2025-11-17)" in plan_of(score_bars, "formatted")
    assert plan_of(score_bars).count("ArrowEvalPython") == 1


def test_unused_columns_are_pruned(plan_of):
    assert "volume" not in plan_of(features.window_features_filled, "formatted")
    assert "volume" not in plan_of(ingest.bar_revisions, "formatted")


def test_exploded_requests_are_never_broadcast(plan_of):
    assert "Broadcast" not in plan_of(ingest.scan_recent)


def test_bar_served_in_many_batches_triggers_skew_join(spark, tmp_path, capsys):
    bars = make_daily_bars("HOT", [1.0] * 40)
    served_scores = [
        (
            batch,
            "HOT",
            date(2024, 2, 1),
            datetime(2024, 2, 1),
            "v1",
            1 / (batch + 1),
            0.5,
        )
        for batch in range(50_000)
    ]
    data_dir = write_tables(tmp_path, {DAILY_BARS: bars, SERVED_SCORES: served_scores})
    with session_settings(spark, LARGE_DATA_CONF):
        metrics_df = monitoring.regression_metrics(spark, data_dir)
        assert metrics_df.collect()[0].pairs == len(served_scores)
    metrics_df.explain()
    assert "skew=true" in capsys.readouterr().out


def test_ticker_in_many_requests_triggers_skew_join(spark, tmp_path, capsys):
    requests = [(n, 0, datetime(2024, 1, 2), ["HOT"]) for n in range(60_000)]
    tables = {
        DAILY_BARS: make_daily_bars("HOT", [1.0, 2.0, 4.0]) * 2,
        FORECAST_REQUESTS: requests,
    }
    with session_settings(spark, LARGE_DATA_CONF):
        bars_df = ingest.scan_recent(
            spark, write_tables(tmp_path, tables), Scope(lookback_days=2)
        )
        bars_pdf = bars_df.toArrow().to_pandas()
    close_sums = bars_pdf.groupby("request_id").close_price.sum()
    assert close_sums.to_dict() == dict.fromkeys(range(60_000), 3)
    bars_df.explain()
    assert "skew=true" in capsys.readouterr().out


def test_request_with_many_tickers_triggers_skew_join(spark, odd_dir, capsys):
    df = spark.range(100_000).selectExpr(
        "1L AS request_id", "md5(string(id)) AS ticker"
    )
    with session_settings(spark, LARGE_DATA_CONF):
        matched_df = filter_known_requests(
            materialize(df), read_table(spark, odd_dir, FORECAST_REQUESTS)
        )
        assert matched_df.toArrow().num_rows == 100_000
    matched_df.explain()
    assert "skew=true" in capsys.readouterr().out


def test_search_with_many_trials_triggers_skew_join(spark, capsys):
    runs_df = spark.range(100_000).selectExpr(
        "id AS run_id",
        "if(id > 0, 0L, null) AS parent_run_id",
        "'' AS experiment",
        "if(id > 0, null, 'search_regression') AS run_name",
        "int(id) AS trial",
        "'FINISHED' AS status",
        "map('mae', 1 / (id + 1)) AS metrics",
    )
    with session_settings(spark, LARGE_DATA_CONF):
        progress_df = runs.compute_search_progress(materialize(runs_df), slices=8)
        trials = progress_df.toArrow().to_pandas()
    assert (
        len(trials) == 99_999
        and (trials.improved & (trials.position == trials.run_id)).all()
    )
    progress_df.explain()
    assert "skew=true" in capsys.readouterr().out


@pytest.mark.parametrize(
    "settings", [{}, LARGE_DATA_CONF], ids=["few tickers", "many tickers"]
)
def test_ticker_join_precedes_deduplication_only_when_broadcast(
    spark, plan_of, settings
):
    with session_settings(spark, settings):
        plan = plan_of(ingest.scan_history)
    joins_before_dedup = plan.index("HashAggregate") < plan.index("Join")
    assert joins_before_dedup == ("BroadcastHashJoin" in plan) == (not settings)


def test_unused_price_columns_are_not_shuffled(plan_of):
    plan_nodes = plan_of(features.regression_dataset, "formatted").split("\n\n")
    [shuffle] = [node for node in plan_nodes if ") Exchange\n" in node]
    assert "close_price" in shuffle and "open_price" not in shuffle


@pytest.mark.parametrize(
    "job",
    [serving.rank_forecasts, serving.forecast_report, ingest.bar_revisions],
    ids=lambda job: job.__name__,
)
def test_unskewed_groups_use_one_shuffle(plan_of, job):
    assert plan_of(job).count("Exchange") == 1


def test_wide_downloads_shuffle_once_before_and_once_after_scoring(plan_of):
    ranking_plan, feature_plan = plan_of(serving.forecast_wide_downloads).split(
        "ArrowEvalPython"
    )
    assert feature_plan.count("Exchange") == ranking_plan.count("Exchange") == 1


def test_log_lines_are_not_shuffled(plan_of):
    plan = plan_of(experiments.learning_curves)
    assert plan.count("Exchange") == plan.count("REPARTITION_BY") == 2


@pytest.mark.parametrize(
    "job",
    [
        features.classification_dataset,
        features.encode_ticker,
        features.intraday_features,
        profiling.feature_profile_by_split,
        serving.forecast,
        serving.forecast_backfill,
        diagnostics.shapley_values,
        monitoring.warning_level_sweep,
        experiments.search_progress,
    ],
    ids=lambda job: job.__name__,
)
def test_no_cross_join_and_no_single_partition(plan_of, job):
    plan = plan_of(job)
    assert not any(
        keyword in plan for keyword in ("Cartesian", "NestedLoop", "SinglePartition")
    )
