"""Tests for model refresh with a backlog of periods due for release."""

from datetime import date, datetime, timedelta
from threading import Barrier

import pytest

from barcast.models.boosting import Settings
from barcast.models.store import get_releases
from barcast.scope import Scope
from barcast.sources.schemas import BAR_FEED, DAILY_BARS
from barcast.sources.tables import read_table
from barcast.streaming.refresh import ModelRefreshSink
from tests.support import create_table_df, make_daily_bars


def test_periods_fit_concurrently_and_earlier_is_published_when_later_fails(
    spark, odd_dir, tmp_path, monkeypatch
):
    start_barrier = Barrier(2, timeout=120)
    original_fit = ModelRefreshSink._fit

    def fail_in_january(sink, bars, as_of):
        start_barrier.wait()
        if as_of.month == 1:
            raise RuntimeError("the cluster went away")
        return original_fit(sink, bars, as_of)

    feed = [
        (n, 0, datetime.combine(bar[1] + timedelta(1), datetime.min.time()), *bar)
        for n, bar in enumerate(
            make_daily_bars("NEW", [100.0, 101.0], date(2025, 12, 30))
        )
    ]
    bars = read_table(spark, odd_dir, DAILY_BARS)
    output_dir = str(tmp_path)
    sink = ModelRefreshSink(
        spark, output_dir, bars, Scope(), Settings(depth=1, iterations=1)
    )
    sink.apply(create_table_df(spark, BAR_FEED, feed))
    monkeypatch.setattr(ModelRefreshSink, "_fit", fail_in_january)
    with pytest.raises(RuntimeError, match="went away"):
        sink.publish_finished_periods()
    assert list(get_releases(spark, output_dir).published()) == [20251231]
    assert {row.release for row in sink.read().collect()} == {20251231}
