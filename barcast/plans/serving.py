"""Jobs that generate, rank and format forecasts.

``model_dir`` is the model directory and defaults to ``data_dir``. It may contain tree tables,
releases saved by training, or both.
"""

from pyspark.sql import DataFrame, SparkSession

from barcast.models.store import load_release
from barcast.models.workflows import build_ranked_forecast, build_scoring_inputs
from barcast.operators import report
from barcast.operators.bars import flag_complete_bars
from barcast.operators.features import get_serving_rows
from barcast.operators.ordered import repartition_by_group, measure_groups
from barcast.operators.requests import build_inputs_from_feed
from barcast.operators.reshape import unpivot
from barcast.plans.inputs import load_complete_rows, load_history_bars, raw_bars
from barcast.scope import Scope
from barcast.sources.schemas import (
    BAR_FEED,
    FORECAST_REQUESTS,
    SERVED_SCORES,
    WIDE_BARS,
    TableSpec,
)
from barcast.sources.scratch import resolve_output_dir
from barcast.sources.stored import StoredTable
from barcast.sources.tables import read_table, read_wide_bars

REPLIES = TableSpec(
    "replies",
    "request_id bigint, chat_id bigint, ticker_count int, reply string",
    ("request_id",),
)

BATCH_KEY = ["batch_id"]
LINES_PER_PAGE = 20


def forecast(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = Scope(),
    model_dir: str | None = None,
) -> DataFrame:
    """Forecast and rank every ticker using its recent bars and the saved models.

    Reads only the lookback window up to ``scope.as_of``. Each ticker is scored on its latest
    complete row in that window, or skipped if it has none. Ranks by predicted gain descending, then
    by high-volatility probability ascending. Fails if the threshold or a model is missing.
    """
    release = load_release(spark, model_dir or data_dir)
    return build_ranked_forecast(raw_bars(spark, data_dir, scope), release, scope)


def forecast_messages(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = Scope(),
    model_dir: str | None = None,
    lines_per_page: int = LINES_PER_PAGE,
) -> DataFrame:
    """Format the current forecast as a paginated report for posting to a chat."""
    inputs = build_scoring_inputs(raw_bars(spark, data_dir, scope), scope)
    scored = load_release(spark, model_dir or data_dir).predict(inputs)
    return report.paginate_reports(report.to_forecasts(scored), lines_per_page)


def forecast_wide_downloads(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Build a ranked forecast for each raw wide-format download, using only that download's bars.

    Returns one row per download and ticker with a complete feature row. Empty bars count as rows.
    """
    keys = list(WIDE_BARS.keys)
    wide_bars, _ = repartition_by_group(
        read_wide_bars(spark, data_dir), ["download_id"]
    )
    bars = flag_complete_bars(unpivot(wide_bars.dropDuplicates(keys), keys))
    inputs = get_serving_rows(bars, ["download_id", "ticker"])
    scored = load_release(spark, model_dir or data_dir).predict(inputs)
    # Tickers are columns in a download, so there are always few enough to rank in one slice.
    return report.with_rank(
        report.to_forecasts(scored, ["download_id"]), ["download_id"], slices=1
    )


def answer_requests(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Write one reply per request: the report built from its download, or the failure reply.

    Bars are deduplicated within each download, keeping the latest fetch. A request with no
    scorable tickers gets the failure reply and does not block other requests.
    """
    requests = read_table(spark, data_dir, FORECAST_REQUESTS)
    feed = read_table(spark, data_dir, BAR_FEED)
    release = load_release(spark, model_dir or data_dir)
    keys = ["request_id"]
    group_sizes = measure_groups(feed, keys)
    forecasts = report.to_forecasts(
        release.predict(build_inputs_from_feed(feed, group_sizes)), keys
    )
    reports = report.build_reports(forecasts, keys, group_sizes.slices)
    table = StoredTable(spark, resolve_output_dir(spark, output_dir), REPLIES)
    return table.replace(report.replies(requests, reports))


def forecast_backfill(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = Scope(),
    model_dir: str | None = None,
) -> DataFrame:
    """Backfill ranked forecasts and signals for every historical date.

    Returns one row per feature table row, scored by the current models and ranked within its date.
    """
    release = load_release(spark, model_dir or data_dir)
    group_sizes = measure_groups(load_history_bars(spark, data_dir, scope), ["ticker"])
    forecasts = report.to_forecasts(
        release.predict(load_complete_rows(spark, data_dir, scope, group_sizes))
    )
    signals = report.with_signals(
        report.with_rank(forecasts, ["bar_date"], group_sizes.slices_across)
    )
    return signals.select(
        "bar_date", *(name for name in signals.columns if name != "bar_date")
    )


def rank_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert served scores to percent changes and rank them within each batch.

    Returns one row per batch and ticker, ranked as in ``forecast``. Null scores rank last.
    """
    served_scores, slice_count = repartition_by_group(
        read_table(spark, data_dir, SERVED_SCORES), BATCH_KEY
    )
    return report.with_rank(_to_served_forecasts(served_scores), BATCH_KEY, slice_count)


def forecast_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the direction signal, volatility warning and report line for each served forecast.

    The signal is ``up`` above +0.1 percent, ``down`` below -0.1 percent, and otherwise ``flat``. A
    probability above 0.6 triggers a warning. The line is null if either model output is missing.
    """
    forecasts = _to_served_forecasts(read_table(spark, data_dir, SERVED_SCORES))
    formatted = report.with_report_line(report.with_signals(forecasts))
    return formatted.select(*BATCH_KEY, "ticker", "signal", "warning", "line")


def forecast_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full report text for each served batch.

    Returns one row per batch: the header, then its lines in rank order, without truncation.
    """
    served_scores, slice_count = repartition_by_group(
        read_table(spark, data_dir, SERVED_SCORES), BATCH_KEY
    )
    return report.build_reports(
        _to_served_forecasts(served_scores), BATCH_KEY, slice_count
    )


def forecast_report_pages(
    spark: SparkSession, data_dir: str, lines_per_page: int = LINES_PER_PAGE
) -> DataFrame:
    """Paginate each batch's report so every page fits in a chat message, regardless of batch size.

    Concatenating a batch's pages in order reproduces its full report.
    """
    served_scores, slice_count = repartition_by_group(
        read_table(spark, data_dir, SERVED_SCORES), BATCH_KEY
    )
    return report.paginate_reports(
        _to_served_forecasts(served_scores), lines_per_page, BATCH_KEY, slice_count
    )


def _to_served_forecasts(served_scores: DataFrame) -> DataFrame:
    return report.to_forecasts(report.deduplicate_scores(served_scores), BATCH_KEY)
