from datetime import date, datetime

import pytest

from barcast import Scope
from barcast.operators.feed import ACCEPTED, validate_deliveries
from barcast.plans import scheduled, serving
from barcast.sources import files
from barcast.sources.schemas import BAR_FEED, DAILY_BARS, SERVED_SCORES
from barcast.sources.stored import StoredTable
from barcast.sources.tables import read_table
from tests.support import assert_same_rows, rows_scanned, make_daily_bars, write_tables

TABLES = (
    scheduled.QUARANTINE,
    scheduled.BAR_VERSIONS,
    scheduled.DAILY_FORECASTS,
    SERVED_SCORES,
)


@pytest.fixture(scope="module")
def caught_up(spark, tiny_dir, tmp_path_factory):
    """Backfill all days in one run and return the output directory, result and run dates."""
    output_dir = str(tmp_path_factory.mktemp("daily"))
    result = scheduled.daily_ingest_and_serve(spark, tiny_dir, output_dir=output_dir)
    return (
        output_dir,
        result,
        sorted(day for (day,) in result.select("run_date").distinct().collect()),
    )


def test_daily_run_matches_point_in_time_forecast(spark, tiny_dir, tmp_path, caught_up):
    output_dir, result, run_dates = caught_up
    feed = validate_deliveries(read_table(spark, tiny_dir, BAR_FEED)).orderBy(
        "fetched_at", "feed_id"
    )
    feed, bars = feed.collect(), read_table(spark, tiny_dir, DAILY_BARS).collect()
    for day in (run_dates[0], run_dates[len(run_dates) // 2], run_dates[-1]):
        snapshot = {bar[:2]: tuple(bar) for bar in bars if bar.bar_date < day}
        accepted = (
            row
            for row in feed
            if row.verdict == ACCEPTED and row.fetched_at.date() <= day
        )
        snapshot |= {row[3:5]: row[3:10] for row in accepted}
        snapshot_dir = write_tables(
            tmp_path / str(day), {DAILY_BARS: snapshot.values()}
        )
        expected = serving.forecast(spark, snapshot_dir, Scope(as_of=day), tiny_dir)
        actual = result.filter(result.run_date == day).select(*expected.columns)
        assert_same_rows(actual.toArrow(), expected.toArrow())

    quarantined = StoredTable(spark, output_dir, scheduled.QUARANTINE).read()
    rejected = [(row.feed_id, row.verdict) for row in feed if row.verdict != ACCEPTED]
    assert sorted(quarantined.select("feed_id", "verdict").collect()) == sorted(
        rejected
    )
    ranked_df = serving.rank_forecasts(spark, output_dir)
    assert ranked_df.count() == result.count() and ranked_df.filter(
        "rank = 1"
    ).count() == len(run_dates)


def test_incremental_runs_match_backfill_after_crash_recovery(
    spark, tiny_dir, tmp_path, caught_up, monkeypatch
):
    backfill_dir, _, run_dates = caught_up
    original_touch = files.touch

    def run(start, end):
        scheduled.daily_ingest_and_serve(
            spark, tiny_dir, start, end, output_dir=str(tmp_path)
        )

    def fail_on_served_scores(session, path):
        if SERVED_SCORES.name in path:
            raise RuntimeError("crashed")
        original_touch(session, path)

    run(run_dates[0], run_dates[0])
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="crashed"):
        patch.setattr(files, "touch", fail_on_served_scores)
        run(run_dates[1], date.max)
    run(run_dates[1], date.max)
    for table in TABLES:
        incremental, backfill = (
            StoredTable(spark, path, table) for path in (str(tmp_path), backfill_dir)
        )
        assert_same_rows(incremental.read().toArrow(), backfill.read().toArrow())


def test_empty_feed_produces_no_runs_and_missing_models_raise(
    spark, empty_dir, tmp_path
):
    assert scheduled.daily_ingest_and_serve(spark, empty_dir).collect() == []
    with pytest.raises(FileNotFoundError):
        scheduled.daily_ingest_and_serve(spark, empty_dir, model_dir=str(tmp_path))


def test_raw_feed_is_scanned_once_per_run(spark, odd_dir, tmp_path):
    bars = make_daily_bars("A", [100.0 + day % 3 for day in range(20)])
    feed = [(n, 0, datetime(2024, 1, 21), *bars[n % 20]) for n in range(2000)]
    data_dir = write_tables(tmp_path / "data", {DAILY_BARS: bars, BAR_FEED: feed})
    for _ in ("first run", "rerun"):
        with rows_scanned(spark) as scan_row_counts:
            result = scheduled.daily_ingest_and_serve(
                spark, data_dir, model_dir=odd_dir, output_dir=str(tmp_path / "out")
            )
        assert len(feed) <= sum(scan_row_counts) < 2 * len(feed) and result.count() == 1


def test_deduplicates_feed_and_quarantines_all_distinct_rejected_rows(
    spark, odd_dir, tmp_path
):
    bars = make_daily_bars("A", [100.0 + day % 3 for day in range(20)])
    day = bars[-1][1]
    values = bars[-1][2:]
    fetched_at = datetime(2024, 1, 21)
    feed = [
        (0, 0, fetched_at, None, day, *values),
        (1, 0, fetched_at, None, None, *values),
        (2, 0, fetched_at, "A", day, float("nan"), *values[1:]),
        (3, 0, fetched_at, "A", day, -1.0, *values[1:]),
        (3, 0, fetched_at, "A", day, -2.0, *values[1:]),
        (4, 0, fetched_at, "A", day, 90.0, *values[1:]),
        (5, 0, fetched_at, "A", day, 95.0, *values[1:]),
        (6, 0, datetime(2024, 1, 22), "A", day, *[None] * 5),
        (7, 0, None, "A", day, *values),
    ]
    data_dir = write_tables(tmp_path / "data", {DAILY_BARS: bars, BAR_FEED: feed * 2})
    output_dir = str(tmp_path / "out")
    result = scheduled.daily_ingest_and_serve(
        spark, data_dir, model_dir=odd_dir, output_dir=output_dir
    )
    assert sorted((row.run_date.day, row.close_price) for row in result.collect()) == [
        (21, 95.0),
        (22, 95.0),
    ]
    quarantine, versions = (
        StoredTable(spark, output_dir, table).read() for table in TABLES[:2]
    )
    assert sorted(quarantine.select("feed_id", "verdict").collect()) == [
        (0, "no_key"),
        (1, "no_key"),
        (2, "bad_close"),
        (3, "bad_close"),
        (3, "bad_close"),
        (6, "empty"),
    ]
    assert versions.select("feed_id").collect() == [(5,)]
