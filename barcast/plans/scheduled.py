"""Scheduled daily ingestion and serving job."""

from datetime import date

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from barcast.columns import BAR_KEY, BAR_VALUES, NUMERIC_FEATURES
from barcast.models.store import Release, load_release
from barcast.operators.bars import flag_complete_bars
from barcast.operators.bounds import spans
from barcast.operators.features import compute_daily_features, is_complete
from barcast.operators.feed import (
    ACCEPTED,
    DELIVERY_ORDER,
    get_point_in_time_bars,
    validate_deliveries,
)
from barcast.operators.latest import get_latest_by_date, get_latest_rows
from barcast.operators.ordered import compute_slice_count
from barcast.operators.report import to_forecasts, with_rank
from barcast.scope import Scope
from barcast.sources.schemas import BAR_FEED, DAILY_BARS, SERVED_SCORES, TableSpec
from barcast.sources.scratch import resolve_output_dir, materialize, staging_scope
from barcast.sources.stored import StoredTable
from barcast.sources.tables import read_table

QUARANTINE = TableSpec("quarantine", f"{BAR_FEED.ddl}, verdict string")

# The latest accepted delivery of each bar per fetch date, so that any past run is reproducible.
BAR_VERSIONS = TableSpec(
    "bar_versions", f"{DAILY_BARS.ddl}, fetched_at timestamp_ntz, feed_id bigint"
)

DAILY_FORECASTS = TableSpec(
    "daily_forecasts",
    "run_date date, ticker string, bar_date date, close_price double, volume double, "
    "predicted_change_pct double, p_high_volatility double, rank int, "
    "predicted_log_return double, release int",
)


def daily_ingest_and_serve(
    spark: SparkSession,
    data_dir: str,
    first_run: date = date.min,
    last_run: date = date.max,
    model_dir: str | None = None,
    output_dir: str | None = None,
    lookback_days: int = Scope.lookback_days,
) -> DataFrame:
    """Quarantine rejected rows, merge accepted bars and save forecasts for each day with downloads.

    Returns one row per scorable ticker and ``run_date`` from ``first_run`` through ``last_run``.
    Each run uses point-in-time data: stored bars dated before it, overlaid with accepted downloads
    fetched by then. A single-pass backfill therefore gives the same result as daily runs.

    Writes ``quarantine``, ``bar_versions``, ``daily_forecasts`` and ``served_scores`` (one batch
    per run) to the output directory. Only missing rows are inserted, so recorded runs never change
    and an interrupted job is safe to rerun. Fails if a model is missing.
    """
    output_path = resolve_output_dir(spark, output_dir)
    release = load_release(spark, model_dir or data_dir)
    quarantine_table, versions_table, forecasts_table, scores_table = (
        StoredTable(spark, output_path, spec)
        for spec in (QUARANTINE, BAR_VERSIONS, DAILY_FORECASTS, SERVED_SCORES)
    )
    in_run_range = F.expr(f"run_date BETWEEN DATE '{first_run}' AND DATE '{last_run}'")
    feed = read_table(spark, data_dir, BAR_FEED).withColumn(
        "run_date", F.expr("date(fetched_at)")
    )
    # Include earlier fetches within the lookback window, since they may have arrived late.
    lookback_filter = f"datediff(DATE '{first_run}', run_date) < {lookback_days}"

    deduplicated = _get_rejected_and_latest_rows(
        feed.filter(f"{lookback_filter} AND run_date <= DATE '{last_run}'")
    )
    observation = Observation()
    run_dates_agg = F.collect_set(F.when(in_run_range, F.col("run_date"))).alias("runs")
    id_bounds_agg = F.array(F.min("feed_id"), F.max("feed_id")).alias("ids")

    with staging_scope():
        validated = materialize(
            deduplicated.observe(observation, run_dates_agg, id_bounds_agg)
        )
        in_id_range = F.col("feed_id").between(*observation.get["ids"])
        _insert_missing_rows(
            quarantine_table, validated.filter("NOT accepted"), in_id_range, "feed_id"
        )
        _insert_missing_rows(
            versions_table, validated.filter("accepted"), in_id_range, "feed_id"
        )

        completed_runs = (
            forecasts_table.read()
            .filter(in_run_range)
            .filter("rank = 1")
            .select("run_date")
        )
        if pending_dates := sorted(
            set(observation.get["runs"]) - {day for (day,) in completed_runs.collect()}
        ):
            bars = read_table(spark, data_dir, DAILY_BARS)
            point_in_time_bars = get_point_in_time_bars(
                pending_dates, bars, versions_table.read(), lookback_days
            )
            forecasts_table.merge(_build_ranked_forecasts(point_in_time_bars, release))

    forecasts = forecasts_table.read().filter(in_run_range)
    served_scores = _to_served_scores(forecasts)
    [in_batch_range] = spans(served_scores, "batch_id")
    _insert_missing_rows(
        scores_table, served_scores, in_batch_range, "batch_id", "ticker"
    )
    return forecasts.drop("predicted_log_return", "release")


def _get_rejected_and_latest_rows(feed: DataFrame) -> DataFrame:
    """Return distinct rejected rows and the latest accepted delivery per bar and run date.

    One shuffle deduplicates both, since a rejected row is grouped only with its exact duplicates.
    Each task emits its ``accepted`` rows first, so filtering the staged data on that column can
    skip Parquet pages.
    """
    row_struct = F.struct(*DELIVERY_ORDER, "request_id", "verdict", *BAR_VALUES)
    rejected = F.when(F.col("verdict") != ACCEPTED, row_struct).alias("rejected")
    validated = validate_deliveries(feed, count_copies=False)
    candidates = validated.select(*BAR_VERSIONS.columns, "run_date", rejected)
    deduplicated = get_latest_rows(
        candidates, ["rejected", *BAR_KEY, "run_date"], DELIVERY_ORDER
    )
    validation_exprs = [
        "rejected.request_id",
        "rejected.verdict",
        "rejected IS NULL AS accepted",
    ]
    return deduplicated.selectExpr(*BAR_VERSIONS.columns, "run_date", *validation_exprs)


def _insert_missing_rows(
    table: StoredTable, rows: DataFrame, target_filter: Column, *keys: str
) -> None:
    table.merge(rows.join(table.read().filter(target_filter), list(keys), "left_anti"))


def _build_ranked_forecasts(bars: DataFrame, release: Release) -> DataFrame:
    series_keys = ["run_date", "ticker"]
    complete_rows = compute_daily_features(
        flag_complete_bars(bars), series_keys
    ).filter(is_complete())
    inputs = complete_rows.select(
        *series_keys, "bar_date", "close_price", *NUMERIC_FEATURES
    )
    scored = release.predict(get_latest_by_date(inputs, series_keys))
    passthrough_columns = ["run_date", "close_price", "volume", "predicted_log_return"]
    forecasts = materialize(to_forecasts(scored, passthrough_columns))
    ranked = with_rank(
        forecasts, ["run_date"], compute_slice_count(forecasts, ["run_date"])
    )
    return ranked.withColumn("release", F.lit(release.number))


def _to_served_scores(forecasts: DataFrame) -> DataFrame:
    return forecasts.selectExpr(
        "*",
        "year(run_date) * 10000L + month(run_date) * 100 + day(run_date) AS batch_id",
        "CAST(run_date AS timestamp_ntz) AS served_at",
        "concat('release-', release) AS model_version",
    )
