"""Streaming jobs. Each maintains a table in ``output_dir`` and resumes from there on restart.

By default a job processes its input table in about ``batches`` micro-batches, stops, and returns
its output table. If ``every`` is set to a trigger interval such as ``"1 minute"``, the job keeps
running and polls for new files at that interval.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.models.boosting import Settings
from barcast.models.store import (
    import_release,
    get_latest_release_number,
    load_threshold,
)
from barcast.plans.fitting import fit_and_save
from barcast.plans.inputs import load_complete_rows, raw_bars
from barcast.scope import Scope
from barcast.sources.schemas import (
    BAR_FEED,
    FORECAST_REQUESTS,
    INTRADAY_BARS,
    SERVED_SCORES,
)
from barcast.sources.scratch import resolve_output_dir
from barcast.sources.tables import read_table, get_table_path
from barcast.streaming.bars import BarSink, RegimeSink
from barcast.streaming.errors import ErrorMetricsSink
from barcast.streaming.forecasts import RequestForecastSink
from barcast.streaming.intraday import IntradayFeatureSink
from barcast.streaming.refresh import ModelRefreshSink, RefreshSchedule
from barcast.streaming.runner import REPLAY_BATCHES, start_file_stream, stream_table


def stream_upsert_bars(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = REPLAY_BATCHES,
    every: str | None = None,
) -> DataFrame:
    """Upsert the latest finished version of each bar as downloads arrive.

    Returns one row per ticker and date, with that version's ``feed_id``. Late downloads are never
    dropped, and an older fetch never overwrites a newer one.
    """
    output_path = resolve_output_dir(spark, output_dir)
    return stream_table(
        spark,
        data_dir,
        BAR_FEED,
        BarSink(spark, output_path),
        output_path,
        batches,
        every,
    )


def stream_current_regime(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    output_dir: str | None = None,
    batches: int = REPLAY_BATCHES,
    every: str | None = None,
) -> DataFrame:
    """Update each ticker's current volatility and label as downloads arrive.

    Returns one row per ticker, for its latest finished bar, labelled with the saved threshold. A
    micro-batch rewrites only the tickers it contains bars for.
    """
    output_path = resolve_output_dir(spark, output_dir)
    sink = RegimeSink(spark, output_path, load_threshold(spark, model_dir or data_dir))
    return stream_table(spark, data_dir, BAR_FEED, sink, output_path, batches, every)


def stream_window_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = REPLAY_BATCHES,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update window features as intraday bars arrive, including late bars.

    A late bar is inserted into its series and the rows whose windows include it are recomputed, so
    the table always matches the batch job's output for the bars received so far.
    """
    output_path = resolve_output_dir(spark, output_dir)
    sink = IntradayFeatureSink(spark, output_path)
    return stream_table(
        spark, data_dir, INTRADAY_BARS, sink, output_path, batches, every
    )


def stream_request_forecasts(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = Scope(),
    model_dir: str | None = None,
    output_dir: str | None = None,
    batches: int = REPLAY_BATCHES,
    every: str | None = None,
) -> DataFrame:
    """Serve each incoming request exactly once, using the stored history and the saved models.

    Returns one row per request and scorable ticker, ranked within the request. Each forecast uses
    the lookback window ending on the request date.
    """
    output_path = resolve_output_dir(spark, output_dir)
    read_bars = partial(raw_bars, spark, data_dir, scope)
    sink = RequestForecastSink(
        spark, output_path, read_bars, model_dir or data_dir, scope.lookback_days
    )
    return stream_table(
        spark, data_dir, FORECAST_REQUESTS, sink, output_path, batches, every
    )


def stream_model_errors(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = Scope(),
    output_dir: str | None = None,
    batches: int = REPLAY_BATCHES,
    every: str | None = None,
) -> DataFrame:
    """Monitor each release's daily return error against the naive baseline as scores arrive.

    Returns one row per release and serving date. Late scores update their date's metrics, and
    duplicates count once. Actuals come from a snapshot of the stored bars at job start.
    """
    output_path = resolve_output_dir(spark, output_dir)
    sink = ErrorMetricsSink(
        spark, output_path, load_complete_rows(spark, data_dir, scope)
    )
    return stream_table(
        spark, data_dir, SERVED_SCORES, sink, output_path, batches, every
    )


def stream_model_refresh(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = Scope(),
    settings: Settings = Settings(),
    output_dir: str | None = None,
    batches: int = REPLAY_BATCHES,
    every: str | None = None,
    schedule: RefreshSchedule = RefreshSchedule(),
) -> DataFrame:
    """Refit, score and deploy the threshold and both models for each period of downloads.

    Returns the forecast that each release made on deployment. Any backlog is fully ingested before
    its releases are published, so they do not depend on how it is split into files. Any serving
    job that is given ``output_dir`` as its ``model_dir`` uses the latest release.
    """
    output_path = resolve_output_dir(spark, output_dir)
    bars = raw_bars(spark, data_dir, scope)
    sink = ModelRefreshSink(spark, output_path, bars, scope, settings, schedule)
    if every:
        start_file_stream(
            spark, get_table_path(data_dir, BAR_FEED), BAR_FEED, sink, output_path
        ).awaitTermination()
    else:
        stream_table(spark, data_dir, BAR_FEED, sink, output_path, batches)
    sink.has_caught_up = True
    sink.publish_finished_periods()
    if every:
        stream_table(spark, data_dir, BAR_FEED, sink, output_path, batches, every)
    return sink.read()


def retrain_while_serving(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = Scope(),
    settings: Settings = Settings(),
    output_dir: str | None = None,
) -> DataFrame:
    """Replay the requests through a single streaming query and retrain the models while it runs.

    The tree tables in ``data_dir`` are deployed as release 1 and serve the requests made before
    ``scope.end``. Training then saves release 2 to the same model directory, its only link to the
    stream, and the remaining requests are replayed. Returns one row per request and scorable
    ticker, with the ``release`` that served it and that release's threshold.
    """
    output_path = resolve_output_dir(spark, output_dir)
    model_dir = f"{output_path}/models"
    landing_dir = f"{output_path}/landing/{FORECAST_REQUESTS.name}"
    if not get_latest_release_number(spark, model_dir):
        import_release(spark, model_dir, data_dir)
    read_bars = partial(raw_bars, spark, data_dir, scope)
    sink = RequestForecastSink(
        spark, output_path, read_bars, model_dir, scope.lookback_days
    )

    requests = read_table(spark, data_dir, FORECAST_REQUESTS)
    is_before_cutoff = F.expr(f"date(requested_at) < DATE '{scope.end}'")
    requests.filter(is_before_cutoff).write.parquet(landing_dir, mode="append")
    query = start_file_stream(
        spark, landing_dir, FORECAST_REQUESTS, sink, output_path, every="1 second"
    )
    try:
        query.processAllAvailable()
        if get_latest_release_number(spark, model_dir) == 1:
            fit_and_save(spark, data_dir, model_dir, scope, settings)
        requests.filter(~is_before_cutoff).write.parquet(landing_dir, mode="append")
        # Wait twice: the first call may return after a listing that began before the files landed.
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    return sink.read_with_releases()
