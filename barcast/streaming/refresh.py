"""Retrain the volatility threshold and both models as new bars arrive."""

import logging
from dataclasses import asdict, dataclass, replace
from datetime import date, timedelta
from functools import partial
from itertools import batched
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.columns import BAR_KEY
from barcast.concurrency import map_concurrently
from barcast.incremental import BarStore
from barcast.models.boosting import Settings
from barcast.models.store import (
    THRESHOLD_ARTIFACT,
    Release,
    get_latest_release_number,
    load_release,
    save_release,
)
from barcast.models.tracking import Run, RunLog, derive_run_id
from barcast.models.workflows import (
    TRAINING_COLUMNS,
    fit_release,
    holdout_scores,
    build_ranked_forecast,
)
from barcast.operators.bars import (
    deduplicate_bars,
    drop_empty,
    flag_complete_bars,
    filter_by_tickers,
)
from barcast.operators.datasets import filter_training_rows, with_split
from barcast.operators.features import compute_daily_features
from barcast.operators.feed import DELIVERY_ORDER, filter_finalized_deliveries
from barcast.operators.latest import get_latest_rows
from barcast.operators.volatility import fit_and_label
from barcast.scope import Scope
from barcast.sources.schemas import DAILY_BARS, TableSpec
from barcast.sources.scratch import materialize, staging_scope
from barcast.sources.stored import StoredTable

logger = logging.getLogger(__name__)

EXPERIMENT = "refresh"

# SQL expressions for the last day of the period in which a row was fetched.
PERIOD_END_EXPRS = {
    "day": "date(fetched_at)",
    "week": "date_add(date(fetched_at), 6 - weekday(fetched_at))",
    "month": "last_day(fetched_at)",
}

PERIOD_DELIVERIES = TableSpec(
    "period_deliveries",
    f"as_of date, {DAILY_BARS.ddl}, fetched_at timestamp_ntz, feed_id bigint",
)

RELEASE_FORECASTS = TableSpec(
    "release_forecasts",
    "release int, as_of date, volatility_threshold double, ticker string, bar_date date, "
    "predicted_change_pct double, p_high_volatility double, rank int",
)


@dataclass(frozen=True)
class RefreshSchedule:
    """Release frequency and evaluation window.

    Attributes:
        period: One release per ``day``, ``week`` or ``month`` in which bars were fetched.
        holdout_days: Number of days up to the release date that are held out for evaluation.
    """

    period: str = "month"
    holdout_days: int = 30

    def __post_init__(self) -> None:
        if self.period not in PERIOD_END_EXPRS:
            raise ValueError(f"the period must be one of {', '.join(PERIOD_END_EXPRS)}")


class _PendingRelease(NamedTuple):
    """A period's staged bars, plus its release and evaluation run if one was fitted."""

    as_of: date
    bars: DataFrame
    is_published: bool
    fitted: tuple[Release, Run] | None


class ModelRefreshSink:
    """Sink that upserts the bar history and publishes an evaluated release per fetch period.

    Each release is fitted on a point-in-time snapshot of the bars fetched up to its period's end
    date, and is numbered after that date, e.g. 20251231. Its contents are therefore independent of
    file and batch boundaries. It goes live as soon as its scores against the naive baselines are
    in the run log. It is then reloaded through the serving code path and its forecast is stored.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        bars: DataFrame,
        scope: Scope,
        settings: Settings,
        schedule: RefreshSchedule = RefreshSchedule(),
    ):
        """Seed the history with the raw ``bars``. Training uses all history from ``scope.start``."""
        self._spark = spark
        self._folder = folder
        self._bars = bars
        self._scope = scope
        self._settings = settings
        self._schedule = schedule
        self._forecasts = StoredTable(spark, folder, RELEASE_FORECASTS)
        self._deliveries = StoredTable(spark, folder, PERIOD_DELIVERIES)
        self._store = BarStore(spark, folder)
        self._store.seed(bars)
        self.has_caught_up = False

    def apply(self, batch: DataFrame) -> None:
        self._store.merge(batch)
        period_end = F.expr(PERIOD_END_EXPRS[self._schedule.period])
        deliveries = filter_finalized_deliveries(batch).withColumn("as_of", period_end)
        self._deliveries.merge(
            get_latest_rows(deliveries, [*BAR_KEY, "as_of"], DELIVERY_ORDER)
        )
        # Wait for the backlog to clear: any unprocessed file may contain rows for a past period.
        if self.has_caught_up:
            self.publish_finished_periods()

    def publish_finished_periods(self) -> None:
        """Publish all releases that are due. Late-arriving rows only affect subsequent releases.

        A backlog is fitted two periods at a time and published in order.
        """
        latest_release = get_latest_release_number(self._spark, self._folder)
        deliveries = self._deliveries.read().filter(F.col("as_of") >= self._scope.start)
        periods = (
            deliveries.filter(F.col("as_of") < F.current_date())
            .select("as_of")
            .distinct()
        )
        forecast_version = self._forecasts.version()
        due_dates = [
            day
            for (day,) in periods.collect()
            if _to_release_number(day) >= max(latest_release, forecast_version + 1)
        ]
        for date_batch in batched(sorted(due_dates), 2):
            with staging_scope():
                start_release = partial(
                    self._start_release, latest_release, date_batch[0]
                )
                for pending in map_concurrently(self._spark, start_release, date_batch)[
                    1:
                ]:
                    self._release(pending)

    def read(self) -> DataFrame:
        return self._forecasts.read()

    def _start_release(
        self, latest_release: int, next_as_of: date, as_of: date
    ) -> _PendingRelease:
        """Fit a period's release, and publish it immediately if it is the next one due."""
        bars = materialize(self._known_bars(as_of))
        is_published = _to_release_number(as_of) == latest_release
        pending = _PendingRelease(
            as_of, bars, is_published, None if is_published else self._fit(bars, as_of)
        )
        if as_of == next_as_of:
            self._release(pending)
        return pending

    def _release(self, pending: _PendingRelease) -> None:
        (as_of, bars, is_published, fitted), release_number = (
            pending,
            _to_release_number(pending.as_of),
        )
        if fitted:
            self._publish(*fitted, release_number)
        if is_published or fitted:
            release = load_release(self._spark, self._folder, release_number)
            forecast = build_ranked_forecast(
                bars, release, replace(self._scope, as_of=as_of)
            )
            metadata = {
                "release": release_number,
                "as_of": as_of,
                THRESHOLD_ARTIFACT: release.threshold,
            }
            release_forecast = forecast.withColumns(
                {name: F.lit(value) for name, value in metadata.items()}
            )
            self._forecasts.merge(release_forecast, release_number)

    def _known_bars(self, as_of: date) -> DataFrame:
        deliveries = self._deliveries.read().filter(F.col("as_of") <= as_of)
        latest_bars = get_latest_rows(deliveries, BAR_KEY, DELIVERY_ORDER).select(
            *DAILY_BARS.columns
        )
        seed_bars = deduplicate_bars(self._bars.filter(F.col("bar_date") < as_of))
        snapshot = seed_bars.join(latest_bars, list(BAR_KEY), "left_anti").unionByName(
            latest_bars
        )
        return filter_by_tickers(snapshot, self._scope.tickers)

    def _fit(self, bars: DataFrame, as_of: date) -> tuple[Release, Run] | None:
        """Fit and evaluate a period's release. Return None if there are no training rows."""
        release_number = _to_release_number(as_of)
        history = drop_empty(bars.filter(F.col("bar_date") >= self._scope.start))
        dataset, threshold = fit_and_label(
            compute_daily_features(flag_complete_bars(history)), TRAINING_COLUMNS
        )
        dataset = with_split(dataset, as_of - timedelta(self._schedule.holdout_days))
        if filter_training_rows(dataset).isEmpty():
            return None
        release = fit_release(filter_training_rows(dataset), threshold, self._settings)
        params = {
            **asdict(self._settings),
            **asdict(self._schedule),
            "release": release_number,
        }
        scores = holdout_scores(release, dataset)
        run = Run(
            derive_run_id(EXPERIMENT, release_number),
            EXPERIMENT,
            f"release-{release_number}",
            params,
            scores,
        )
        return release, run

    def _publish(self, release: Release, run: Run, release_number: int) -> None:
        RunLog(self._spark, self._folder).log(run)
        save_release(self._spark, self._folder, release, release_number)
        logger.info("release %d is now in service in %s", release_number, self._folder)


def _to_release_number(as_of: date) -> int:
    return int(f"{as_of:%Y%m%d}")
