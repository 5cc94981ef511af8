import math
import random
from datetime import date, datetime, timedelta

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import Window

from barcast import Scope
from barcast.columns import FEATURE_ROW, WINDOW_FEATURES
from barcast.operators.bars import drop_empty, prepare_series_bars
from barcast.operators.features import (
    LOOKBACK_ROWS,
    add_return_features,
    compute_daily_features,
    compute_forward_filled_features,
    is_complete,
    get_serving_rows,
)
from barcast.operators.long_series import (
    PartitionPlan,
    plan_partitions,
    apply_with_lookback,
)
from barcast.operators.reshape import unpivot, parse_wide_layout
from barcast.operators.volatility import fit_and_label
from barcast.plans import features, features_sql, ingest
from barcast.plans.inputs import load_all_features
from barcast.sources.schemas import DAILY_BARS
from barcast.sources.scratch import create_local_df
from tests import odd_tables
from tests.support import (
    assert_same_rows,
    create_table_df,
    run_sql,
    make_daily_bars,
    write_tables,
)


def compute_features(spark, bars):
    return compute_daily_features(
        drop_empty(prepare_series_bars(create_table_df(spark, DAILY_BARS, bars)))
    )


def generate_random_closes(count, seed=0):
    return np.exp(np.random.default_rng(seed).normal(0, 0.05, count).cumsum()).tolist()


def test_features_match_reference_formulas(spark):
    closes = generate_random_closes(30)
    rows = (
        compute_features(spark, make_daily_bars("A", closes))
        .orderBy("bar_date")
        .collect()
    )
    returns = [None, *np.diff(np.log(closes))]
    for t in range(LOOKBACK_ROWS, 30):
        trailing_returns = returns[t - 7 : t]
        expected = {
            "simple_return": closes[t] / closes[t - 1] - 1,
            "log_return": returns[t],
            "lag_1": returns[t - 1],
            "lag_7": returns[t - 7],
            "lag_14": returns[t - 14],
            "rolling_mean_7": np.mean(trailing_returns),
            "rolling_std_7": np.std(trailing_returns, ddof=1),
            "price_change_pct": closes[t - 1] / closes[t - 8] - 1,
            "day_of_week": rows[t].bar_date.weekday(),
            "month": 1,
        }
        assert {name: rows[t][name] for name in expected} == pytest.approx(
            expected, abs=1e-12
        )
    null_counts = [sum(row[name] is None for row in rows) for name in WINDOW_FEATURES]
    assert null_counts == [1, 1, 2, 8, 15, 8, 8, 8]


def test_threshold_includes_incomplete_rows_and_uses_strict_comparison(spark):
    bars = make_daily_bars("AAA", [100.0, 200.0] * 8 + [100.0]) + make_daily_bars(
        "BBB", [100.0] * 17
    )
    for ticker in ("CCC", "DDD", "EEE"):
        bars += make_daily_bars(ticker, [100.0] * 15)
    labelled_df, threshold = fit_and_label(compute_features(spark, bars), FEATURE_ROW)
    assert threshold == 0
    labels = sorted(
        (row.ticker, row.bar_date.day, row.high_volatility)
        for row in labelled_df.collect()
    )
    assert labels == [("AAA", 16, 1), ("AAA", 17, 1), ("BBB", 16, 0), ("BBB", 17, 0)]


@pytest.mark.parametrize("close", [None, math.nan, math.inf, 0.0, -3.0])
def test_invalid_close_makes_only_dependent_rows_incomplete(spark, close):
    closes = generate_random_closes(40)
    closes[19] = close
    complete_rows = (
        compute_features(spark, make_daily_bars("A", closes))
        .filter(is_complete())
        .collect()
    )
    day_numbers = sorted(
        (row.bar_date - date(2024, 1, 1)).days + 1 for row in complete_rows
    )
    assert day_numbers == [*range(16, 20), *range(29, 34), *range(36, 41)]


def test_log_return_is_null_on_overflow(spark):
    rows = compute_features(
        spark, make_daily_bars("A", [1e-300, 1e300, 1e-300])
    ).collect()
    assert [row.log_return for row in rows] == [None] * 3


def test_features_are_independent_of_other_tickers_and_future_bars(spark):
    base_bars = make_daily_bars("A", generate_random_closes(25))
    mixed_bars = (
        make_daily_bars("A", generate_random_closes(40))
        + make_daily_bars("a", generate_random_closes(40, seed=1))
        + base_bars
    )
    random.Random(0).shuffle(mixed_bars)
    actual_df = compute_features(spark, mixed_bars).filter(
        "ticker = 'A' AND bar_date <= '2024-01-25'"
    )
    assert_same_rows(actual_df.toArrow(), compute_features(spark, base_bars).toArrow())


def test_serving_requires_sixteen_bars_and_falls_back_to_older_row(spark):
    history = make_daily_bars("LONG", generate_random_closes(40))
    minimal_history = [("TAIL", *bar[1:]) for bar in history[-16:]]
    short_history = [("SHORT", *bar[1:]) for bar in history[-15:]]
    missing_open = [("LONG", date(2024, 3, 1), 1.0, 1.0, None, 1.0, 1.0)]
    bars_df = prepare_series_bars(
        create_table_df(
            spark, DAILY_BARS, history + minimal_history + short_history + missing_open
        )
    )
    rows_by_ticker = {
        row.ticker: row[1:] for row in get_serving_rows(bars_df).collect()
    }
    assert rows_by_ticker.keys() == {"LONG", "TAIL"}
    assert rows_by_ticker["LONG"] == rows_by_ticker["TAIL"]


def test_forward_fill_uses_last_valid_close(spark):
    bars_df = prepare_series_bars(
        create_table_df(
            spark, DAILY_BARS, make_daily_bars("A", [None, 2.0, 0.0, None, 3.0])
        )
    )
    rows = compute_forward_filled_features(bars_df).orderBy("bar_date").collect()
    assert [(row.filled_close, row.was_filled, row.simple_return) for row in rows] == [
        (None, False, None),
        (2.0, False, None),
        (2.0, True, 0.0),
        (2.0, True, 0.0),
        (3.0, False, 0.5),
    ]


@pytest.mark.parametrize(
    ("period_rows", "has_hot_bar"),
    [
        *((rows, False) for rows in (1, 14, 15, 16, 30, 31, 1000)),
        (16, True),
        (1000, True),
    ],
)
def test_range_partitioning_preserves_features(spark, period_rows, has_hot_bar):
    rows = [
        (ticker, datetime(1970, 1, 1) + timedelta(seconds=second), close)
        for ticker, count in (("A", 130), ("B", 9), ("C", 40))
        for second, close in enumerate(generate_random_closes(count))
    ]
    bars_df = create_local_df(
        spark, rows, "ticker string, bar_time timestamp_ntz, close_price double"
    )
    boundaries = [float(second) for second in range(period_rows, 130, period_rows)]
    expected_df = add_return_features(
        bars_df, Window.partitionBy("ticker").orderBy("bar_time")
    )
    plan = PartitionPlan(["A", "B"], boundaries, tasks=3, has_hot_bar=has_hot_bar)
    actual_df = apply_with_lookback(
        bars_df.union(bars_df), add_return_features, LOOKBACK_ROWS, plan
    )
    assert_same_rows(actual_df.toArrow(), expected_df.toArrow())


def test_long_series_is_detected_and_partitioned_evenly_despite_time_skew(spark):
    seconds = np.concatenate([np.arange(100_000) / 1000, np.arange(20_000) * 600.0])
    tickers = ["LONG" if i % 3 == 0 else f"T{i % 500}" for i in range(len(seconds))]
    bars = pa.table(
        {"ticker": tickers, "bar_time": (seconds * 1e6).astype("datetime64[us]")}
    )
    plan = plan_partitions(
        spark.createDataFrame(bars, "ticker string, bar_time timestamp_ntz")
    )
    assert plan.long_tickers == ["LONG"] and plan.tasks >= 8 and not plan.has_hot_bar
    max_period_rows = np.bincount(np.searchsorted(plan.cuts, seconds[::3])).max()
    assert max_period_rows < len(seconds) / 16


def test_detects_hot_key_with_one_third_of_rows(spark):
    offset_sql = "make_dt_interval(0, 0, 0, if(id % 3 = 0, 0, id))"
    bars_df = spark.range(60_000).selectExpr(
        "'A' AS ticker",
        f"TIMESTAMP_NTZ '2025-01-01 00:00:00' + {offset_sql} AS bar_time",
    )
    assert plan_partitions(bars_df).has_hot_bar


def test_unpivot_parses_tickers_from_column_names(spark):
    fields = ("close", "volume", "open", "high", "low")
    ddl = "id int, " + ", ".join(f"`{field}_brk.b_usd` bigint" for field in fields)
    [bar] = unpivot(
        create_local_df(spark, [(1, 5, None, 0, -1, 2)], ddl), ["id"]
    ).collect()
    assert tuple(bar) == (1, "BRK.B-USD", 5.0, None, 0.0, -1.0, 2.0)


def test_wide_layout_requires_all_ohlcv_columns():
    with pytest.raises(ValueError, match="lacks volume, low of AB-USD"):
        parse_wide_layout(["bar_date", "close_ab_usd", "open_ab_usd", "high_ab_usd"])


def test_scope_selects_tickers_dates_and_cutoff(spark, tmp_path):
    bars = make_daily_bars("A", generate_random_closes(60)) + make_daily_bars(
        "B", generate_random_closes(60)
    )
    scope = Scope(
        ("A",), start=date(2024, 1, 11), end=date(2024, 1, 29), cutoff=date(2024, 1, 28)
    )
    dataset_df = features.regression_dataset(
        spark, write_tables(tmp_path, {DAILY_BARS: bars}), scope
    )
    assert sorted(
        (row.ticker, row.bar_date.day, row.split) for row in dataset_df.collect()
    ) == [
        ("A", 26, "train"),
        ("A", 27, "train"),
        ("A", 28, "validation"),
    ]


def test_threshold_from_training_prevents_validation_leakage(spark, odd_dir):
    splits = run_sql(odd_dir, features_sql.THRESHOLD_LEAKAGE).to_pylist()
    scope = Scope(threshold_from_training=True)
    [threshold_row] = features.volatility_threshold(spark, odd_dir, scope).collect()
    assert threshold_row.volatility_threshold == pytest.approx(
        splits[0]["threshold_train"]
    )
    assert any(split["flipped"] for split in splits)
    for job in (features.feature_table, features.classification_dataset):
        high_volatility_count = (
            job(spark, odd_dir, scope).filter("high_volatility = 1").count()
        )
        assert high_volatility_count == sum(split["high_train"] for split in splits)


def test_downstream_jobs_can_read_stored_feature_table(
    spark, odd_dir, empty_dir, tmp_path
):
    features.feature_table(spark, odd_dir, output_dir=str(tmp_path))
    scope = Scope(features_dir=str(tmp_path))
    for job, sql in (
        (features.regression_dataset, features_sql.REGRESSION_DATASET),
        (features.next_day_dataset, features_sql.NEXT_DAY_DATASET),
    ):
        assert_same_rows(job(spark, empty_dir, scope).toArrow(), run_sql(odd_dir, sql))


def test_feature_job_reads_latest_finalised_wide_bar(spark, tmp_path):
    bar_date = date(2024, 1, 1)
    fetches = [(3, 1.0), (2, 2.0), (4, None), (1, 4.0)]
    downloads = [
        (download_id, datetime(2024, 1, fetch_day), bar_date, *[close] * 5, *[None] * 5)
        for download_id, (fetch_day, close) in enumerate(fetches)
    ]
    partial_bar = (9, datetime(2024, 1, 2, 12), date(2024, 1, 2), *[9.0] * 10)
    data_dir = write_tables(
        tmp_path / "data", {odd_tables.WIDE_BARS: [*downloads, partial_bar]}
    )
    ingest.wide_to_daily(spark, data_dir, str(tmp_path))
    [row] = features.window_features(spark, str(tmp_path)).collect()
    assert (row.ticker, row.bar_date, row.close_price) == ("AB-USD", bar_date, 1.0)


def test_row_is_complete_iff_it_has_no_nulls(spark, odd_dir):
    rows = (
        load_all_features(spark, odd_dir, Scope())
        .select(*FEATURE_ROW, is_complete())
        .collect()
    )
    assert {(row[-1], None in tuple(row)) for row in rows} == {
        (True, False),
        (False, True),
    }


def test_feature_job_reads_daily_rollup_of_intraday_bars(spark, odd_dir, tmp_path):
    daily_df = ingest.intraday_to_daily(spark, odd_dir, str(tmp_path))
    assert (
        features.window_features(spark, str(tmp_path)).count() == daily_df.count() > 0
    )
