"""Streams that crash between and inside batches end where an undisturbed one would."""

import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import date, datetime, timedelta
from itertools import count
from types import SimpleNamespace

import pytest
from pyspark.errors import StreamingQueryException

from barcast import Scope
from barcast.incremental import BarStore
from barcast.models.boosting import Settings
from barcast.models.store import load_release, get_releases
from barcast.models.tracking import RunLog
from barcast.operators.features import LOOKBACK_ROWS
from barcast.plans import features, fitting, ingest_sql, serving, streams
from barcast.sources import files
from barcast.sources.schemas import (
    BAR_FEED,
    DAILY_BARS,
    FORECAST_REQUESTS,
    INTRADAY_BARS,
)
from barcast.sources.scratch import get_scratch_dir
from barcast.sources.stored import StoredTable
from barcast.sources.tables import read_table, get_table_path
from barcast.streaming.bars import BarSink
from barcast.streaming.forecasts import RequestForecastSink
from barcast.streaming.intraday import (
    BARS_PER_DAY,
    INTRADAY_FEATURES,
    IntradayFeatureSink,
    find_days_to_recompute,
)
from barcast.streaming.refresh import ModelRefreshSink
from barcast.streaming.runner import (
    BATCH_BYTES_SETTING,
    start_file_stream,
    stream_table,
)
from tests import odd_tables
from tests.support import (
    assert_same_rows,
    create_table_df,
    run_sql,
    make_daily_bars,
    session_settings,
    write_file,
    write_tables,
)
from tests.test_jobs_match_sql import SQL_BY_JOB

SINGLE_TREE_SETTINGS = Settings(iterations=1, depth=2)


@pytest.mark.parametrize(
    "job",
    [job for job in SQL_BY_JOB if job.__module__ == streams.__name__],
    ids=lambda job: job.__name__,
)
def test_a_stream_survives_crashes_around_its_writes(
    spark, odd_dir, tmp_path, monkeypatch, job
):
    writes, touch = count(), files.touch

    def unreliable_touch(session, path):
        """Fail just after the third write is published, and just before the fourth is."""
        write = next(writes)
        if write != 4:
            touch(session, path)
        if write in (3, 4):
            raise RuntimeError("crashed")

    monkeypatch.setattr(files, "touch", unreliable_touch)
    for _ in range(2):
        with pytest.raises(StreamingQueryException, match="crashed"):
            job(spark, odd_dir, output_dir=str(tmp_path), batches=5)
    result = job(spark, odd_dir, output_dir=str(tmp_path), batches=5)
    assert_same_rows(result.toArrow(), run_sql(odd_dir, SQL_BY_JOB[job]))


def test_a_stream_carries_on_from_a_table_that_a_batch_job_made(
    spark, odd_dir, tmp_path
):
    store = BarStore(spark, str(tmp_path))
    store.seed(read_table(spark, odd_dir, DAILY_BARS))
    store.merge(read_table(spark, odd_dir, BAR_FEED).filter("request_id = 1"))
    streams.stream_upsert_bars(spark, odd_dir, str(tmp_path))
    expected = run_sql(odd_dir, ingest_sql.MERGED_BARS).drop_columns("action")
    assert_same_rows(read_table(spark, str(tmp_path), DAILY_BARS).toArrow(), expected)


def test_a_live_folder_is_followed_as_files_land(spark, tmp_path):
    landing = tmp_path / "landing"
    output = str(tmp_path / "output")
    landing.mkdir()
    sink = BarSink(spark, output)
    query = start_file_stream(
        spark, str(landing), BAR_FEED, sink, output, every="0 seconds"
    )
    try:
        for feed_id, close in enumerate([1.0, 2.0]):
            delivery = (
                feed_id,
                0,
                datetime(2024, 2, 1),
                *make_daily_bars("A", [close])[0],
            )
            write_file(tmp_path / "draft", BAR_FEED, [delivery])
            (tmp_path / "draft").rename(landing / f"{feed_id}.parquet")
            query.processAllAvailable()
            assert [row.close_price for row in sink.read().collect()] == [close]
    finally:
        query.stop()


def test_a_job_watches_an_empty_folder_until_it_is_stopped(spark, tmp_path):
    landing = tmp_path / f"{BAR_FEED.name}.parquet"
    output = str(tmp_path / "output")
    landing.mkdir()
    write_file(
        tmp_path / "draft",
        BAR_FEED,
        [(7, 0, datetime(2024, 2, 1), *make_daily_bars("A", [1.0])[0])],
    )
    with ThreadPoolExecutor(1) as pool:
        arguments = (spark, str(tmp_path), output)
        job = pool.submit(streams.stream_upsert_bars, *arguments, every="1 second")
        while not (spark.streams.active or job.done()):
            time.sleep(0.1)
        [query] = spark.streams.active
        try:
            (tmp_path / "draft").rename(landing / "0.parquet")
            while query.isActive and not any(
                step.numInputRows for step in query.recentProgress
            ):
                time.sleep(0.1)
        finally:
            query.stop()
    assert [row.feed_id for row in job.result().collect()] == [7]


def test_a_restart_reads_the_files_that_landed_since(spark, tmp_path):
    data_dir = tmp_path / "data with spaces"
    output = str(tmp_path / "output")
    landing = data_dir / f"{BAR_FEED.name}.parquet"
    landing.mkdir(parents=True)
    for feed_id, ticker in enumerate("ABCD"):
        delivery = (
            feed_id,
            0,
            datetime(2024, 2, 1),
            *make_daily_bars(ticker, [1.0])[0],
        )
        write_file(landing / f"{feed_id}.parquet", BAR_FEED, [delivery])
        kept = streams.stream_upsert_bars(spark, str(data_dir), output, batches=3)
        assert sorted(row.feed_id for row in kept.collect()) == list(range(feed_id + 1))


def test_a_late_bar_rewrites_only_the_rows_that_look_back_at_it(spark, tmp_path):
    times = [datetime(2025, 1, 1) + timedelta(hours=5 * n) for n in range(200)]
    bars = [("A", at, 100.0 + n % 7, 1.0, 1.0, 1.0, 1.0) for n, at in enumerate(times)]
    sink = IntradayFeatureSink(spark, str(tmp_path))
    sink.apply(create_table_df(spark, INTRADAY_BARS, bars[:80] + bars[81:]))
    sink.apply(create_table_df(spark, INTRADAY_BARS, [bars[80], bars[150]]))
    written = spark.read.parquet(
        StoredTable(spark, str(tmp_path), INTRADAY_FEATURES).parts()[1]
    )
    assert (
        sorted(row.bar_time for row in written.dropna().collect())
        == times[80 : 81 + LOOKBACK_ROWS]
    )
    assert written.count() == 1 + LOOKBACK_ROWS


def test_days_in_reach_stop_at_a_full_window(spark):
    sizes = {1: 5, 2: 9, 4: 14, 6: 7, 7: 8, 9: 1}
    stored = create_table_df(
        spark, BARS_PER_DAY, [("A", date(2025, 1, d), n) for d, n in sizes.items()]
    )
    new = create_table_df(spark, BARS_PER_DAY, [("A", date(2025, 1, 5), 1)]).toDF(
        "ticker", "day", "arrived"
    )
    assert sorted(
        row.day.day for row in find_days_to_recompute(stored, new).collect()
    ) == [2, 4, 5, 6, 7]


def test_batches_keep_to_the_byte_limit_and_lose_no_rows(spark, odd_dir, tmp_path):
    batches = []
    sink = SimpleNamespace(
        apply=lambda batch: batches.append(batch.count()), read=lambda: None
    )
    limit = files.size(spark, get_table_path(odd_dir, BAR_FEED)) // 5
    with session_settings(spark, {BATCH_BYTES_SETTING: str(limit)}):
        stream_table(spark, odd_dir, BAR_FEED, sink, str(tmp_path), batches=1)
    assert sum(batches) == read_table(spark, odd_dir, BAR_FEED).count()
    assert max(batches) < sum(batches) / 3


def test_refreshed_releases_follow_periods_and_not_files(spark, odd_dir, tmp_path):
    bars = read_table(spark, odd_dir, DAILY_BARS).collect()
    closes = [100.0 + 9 * (n * n % 11) for n in range(55)]
    feed = [
        (n, 0, datetime.combine(bar[1] + timedelta(1), datetime.min.time()), *bar)
        for n, bar in enumerate(make_daily_bars("NEW", closes, date(2025, 12, 1)))
    ]
    one_file = write_tables(tmp_path / "one", {DAILY_BARS: bars, BAR_FEED: feed})
    many_files = write_tables(tmp_path / "many", {DAILY_BARS: bars})
    landing = tmp_path / "many" / f"{BAR_FEED.name}.parquet"
    landing.mkdir()
    for part in range(3):
        write_file(landing / f"{part}.parquet", BAR_FEED, feed[part::3])

    folder = str(tmp_path / "out")
    scratch = f"{get_scratch_dir(spark)}/barcast-scratch-*"
    before = files.glob_paths(spark, scratch)
    kept = streams.stream_model_refresh(
        spark, one_file, Scope(), SINGLE_TREE_SETTINGS, folder, batches=2
    )
    assert files.glob_paths(spark, scratch) == before
    again = streams.stream_model_refresh(
        spark, many_files, Scope(), SINGLE_TREE_SETTINGS
    )
    assert_same_rows(again.toArrow(), kept.toArrow())

    published = get_releases(spark, folder).published()
    assert sorted({row.release for row in kept.collect()}) == list(published)
    assert list(published) == [20251231, 20260131]
    runs = RunLog(spark, folder).read().collect()
    assert sorted(int(run.params["release"]) for run in runs) == list(published)
    assert all(
        {"val_mae", "naive_mae", "f1", "naive_f1"} <= run.metrics.keys() for run in runs
    )

    newest = kept.filter("release = 20260131")
    all_dates = Scope(end=date(2030, 1, 1), as_of=newest.first().as_of)
    [refitted] = features.volatility_threshold(spark, folder, all_dates).collect()
    assert newest.first().volatility_threshold == refitted.volatility_threshold
    assert (
        load_release(spark, folder, 20251231).threshold != refitted.volatility_threshold
    )
    served = serving.forecast(spark, folder, all_dates)
    assert_same_rows(served.toArrow(), newest.select(*served.columns).toArrow())

    sink = ModelRefreshSink(
        spark,
        folder,
        create_table_df(spark, DAILY_BARS, bars),
        Scope(),
        SINGLE_TREE_SETTINGS,
    )
    sink.has_caught_up = True
    sink.apply(create_table_df(spark, BAR_FEED, feed))
    assert get_releases(spark, folder).published() == published


def test_a_running_request_stream_picks_up_new_bars(spark, odd_dir, tmp_path):
    bars = []
    sink = RequestForecastSink(
        spark,
        str(tmp_path),
        lambda: create_table_df(spark, DAILY_BARS, bars),
        odd_dir,
        60,
    )
    for request_id, days in enumerate([20, 21]):
        bars[:] = make_daily_bars("A", [1.0] * days)
        sink.apply(
            create_table_df(
                spark, FORECAST_REQUESTS, [(request_id, 0, datetime(2024, 2, 1), ["A"])]
            )
        )
    assert [row.bar_date.day for row in sorted(sink.read().collect())] == [20, 21]


def test_a_running_request_stream_picks_up_a_new_release(spark, odd_dir, tmp_path):
    model_dir = write_tables(tmp_path / "models", odd_tables.models())
    history = read_table(spark, odd_dir, DAILY_BARS)
    sink = RequestForecastSink(
        spark, str(tmp_path), lambda: history, model_dir, days=60
    )
    scope = Scope(tickers=("PEG", odd_tables.TICKERS[0]))

    def serve(request_id):
        request = (request_id, 0, datetime(2026, 1, 15), list(scope.tickers))
        sink.apply(create_table_df(spark, FORECAST_REQUESTS, [request]))
        served = (
            sink.read()
            .filter(f"request_id = {request_id}")
            .drop("request_id")
            .toArrow()
        )
        assert_same_rows(
            served, serving.forecast(spark, odd_dir, scope, model_dir).toArrow()
        )
        return served["predicted_change_pct"].to_pylist()

    answers = [serve(0)]
    for request_id, settings in enumerate(
        [SINGLE_TREE_SETTINGS, replace(SINGLE_TREE_SETTINGS, iterations=2)], 1
    ):
        fitting.fit_and_save(spark, odd_dir, model_dir, settings=settings)
        answers.append(serve(request_id))
    assert answers[0] != answers[1] != answers[2]


def test_retraining_under_a_running_stream_changes_only_later_answers(
    spark, tiny_dir, tmp_path
):
    answers = streams.retrain_while_serving(
        spark, tiny_dir, Scope(), SINGLE_TREE_SETTINGS, str(tmp_path)
    )
    requests = read_table(spark, tiny_dir, FORECAST_REQUESTS)
    for number, year, model_dir in (
        (1, 2025, tiny_dir),
        (2, 2026, f"{tmp_path}/models"),
    ):
        served = streams.stream_request_forecasts(
            spark, tiny_dir, model_dir=model_dir, batches=1
        )
        expected = served.join(
            requests.filter(f"year(requested_at) = {year}"), "request_id", "semi"
        )
        own = answers.filter(answers.release == number)
        assert_same_rows(own.select(*served.columns).toArrow(), expected.toArrow())
        assert (
            own.first().volatility_threshold == load_release(spark, model_dir).threshold
        )
