"""Jobs that read, reshape, validate and store bars."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.columns import BAR_KEY, BAR_VALUES
from barcast.incremental import BarStore
from barcast.operators.bars import filter_by_date_range, drop_empty, roll_up_to_days
from barcast.operators.feed import (
    ACCEPTED,
    summarize_close_revisions,
    validate_deliveries,
)
from barcast.operators.ordered import get_top_rows
from barcast.operators.requests import (
    explode_requested_tickers,
    get_requested_bars,
    find_delivery_gaps,
    join_trailing_bars,
)
from barcast.operators.reshape import get_latest_downloaded_bars, unpivot
from barcast.plans.inputs import raw_bars
from barcast.scope import Scope
from barcast.sources.parquet import create_parquet_writer
from barcast.sources.schemas import (
    BAR_FEED,
    DAILY_BARS,
    FORECAST_REQUESTS,
    INTRADAY_BARS,
    WIDE_BARS,
    TableSpec,
)
from barcast.sources.scratch import resolve_output_dir
from barcast.sources.stored import StoredTable
from barcast.sources.tables import read_table, read_wide_bars
from barcast.sources.versions import VersionedFolder

ROLLED_UP_BARS = TableSpec(
    DAILY_BARS.name, f"{DAILY_BARS.ddl}, bars bigint", BAR_KEY, "bar_date"
)


def scan_history(
    spark: SparkSession, data_dir: str, scope: Scope = Scope()
) -> DataFrame:
    """Return the training history for all requested tickers.

    Has one row per ticker and day in the scope's date range. No columns are derived and empty bars
    are retained; the only value change is replacing non-finite numbers with null.
    """
    requested_tickers_df = explode_requested_tickers(
        read_table(spark, data_dir, FORECAST_REQUESTS)
    )
    history_df = filter_by_date_range(
        raw_bars(spark, data_dir, scope), scope.start, scope.end
    )
    return get_requested_bars(requested_tickers_df, history_df)


def scan_recent(
    spark: SparkSession, data_dir: str, scope: Scope = Scope()
) -> DataFrame:
    """Read each request's lookback window from the stored history instead of downloading it.

    Returns one row per request, requested ticker and stored bar in the window ending on the
    request date (``as_of``). Unknown tickers and missing dates produce no rows.
    """
    requested_tickers_df = explode_requested_tickers(
        read_table(spark, data_dir, FORECAST_REQUESTS)
    )
    return join_trailing_bars(
        requested_tickers_df, raw_bars(spark, data_dir, scope), scope.lookback_days
    )


def preview_downloads(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Return the first ``count`` deduplicated rows of the raw wide-format downloads.

    Useful for inspecting the source data. ``position`` numbers the rows by download and date.
    """
    key_columns = list(WIDE_BARS.keys)
    return get_top_rows(
        read_wide_bars(spark, data_dir).dropDuplicates(key_columns), key_columns, count
    )


def unpivot_bars_keep_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot each wide download to one row per ticker and date, keeping empty bars as in serving.

    Tickers are parsed from the column names, and each must have all five fields. Every wide row
    produces one bar per ticker, with nulls for missing or invalid values.
    """
    key_columns = list(WIDE_BARS.keys)
    bars_df = unpivot(
        read_wide_bars(spark, data_dir).dropDuplicates(key_columns), key_columns
    )
    return bars_df.select("download_id", *BAR_KEY, *BAR_VALUES)


def unpivot_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot each wide download to one row per ticker and date, dropping empty bars as in training.

    Each series therefore starts at its first non-empty bar, so empty rows from before a ticker was
    listed do not count towards its windows.
    """
    return drop_empty(unpivot_bars_keep_empty(spark, data_dir))


def wide_to_daily(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Combine the wide-format downloads into a ``daily_bars`` table for training.

    Returns one row per ticker and day, taken from the latest download that contains the bar.
    Bars fetched before the end of their day are excluded.
    """
    bars_df = get_latest_downloaded_bars(read_wide_bars(spark, data_dir))
    return StoredTable(
        spark, resolve_output_dir(spark, output_dir), DAILY_BARS
    ).replace(bars_df)


def validate_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate downloaded bars and quarantine those unusable for training, recording the reason.

    Returns one row per ``feed_id``, with its occurrence count in ``copies``. ``verdict`` is the
    first failed check among ``no_key``, ``future``, ``empty``, ``bad_close``, ``unfinished``,
    ``incomplete`` and ``bad_range``, or ``ok`` if all checks pass.

    The ``outcome=accepted`` and ``outcome=quarantine`` partitions of ``checked_feed`` are
    published atomically in a single write.
    """
    validated_df = validate_deliveries(read_table(spark, data_dir, BAR_FEED))
    outcome = F.when(F.col("verdict") == ACCEPTED, "accepted").otherwise("quarantine")
    with VersionedFolder(
        spark, f"{resolve_output_dir(spark, output_dir)}/checked_feed"
    ).publish() as path:
        create_parquet_writer(validated_df.withColumn("outcome", outcome)).save(
            path, partitionBy="outcome"
        )
    stored_df = spark.read.schema(validated_df.schema).parquet(path)
    return stored_df.select("feed_id", "request_id", "copies", "verdict")


def bar_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise revisions to each bar's close across repeated downloads.

    Returns one row per ticker and day, based on deliveries with a valid close in fetch order.
    ``revision`` is the relative change from the first close to the last, which measures the input
    error of an early forecast.
    """
    return summarize_close_revisions(read_table(spark, data_dir, BAR_FEED))


def download_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report failed or incomplete downloads and the tickers that need to be fetched again.

    Returns one row per request. A ticker counts as delivered if at least one of its bars has a
    date and a valid close. ``outcome`` is ``empty``, ``short`` or ``complete``.
    """
    requests_df = read_table(spark, data_dir, FORECAST_REQUESTS)
    return find_delivery_gaps(requests_df, read_table(spark, data_dir, BAR_FEED))


def intraday_to_daily(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate intraday bars into a ``daily_bars`` table for the feature jobs.

    Each daily bar has the first non-null open, last close, maximum high, minimum low and total
    volume. Only bars with a valid close are included, and ``bars`` holds their count.
    """
    daily_df = roll_up_to_days(read_table(spark, data_dir, INTRADAY_BARS))
    return StoredTable(
        spark, resolve_output_dir(spark, output_dir), ROLLED_UP_BARS
    ).replace(daily_df)


def upsert_bars(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert downloaded bars into a copy of the history, keeping the latest finished bar per key.

    A delivery is eligible if it has a valid close and was fetched after its day ended. Deliveries
    are ordered by fetch time, not arrival time. Returns the merged table, where ``action`` marks
    each bar as ``inserted``, ``updated`` or ``kept``. The job is idempotent.
    """
    bar_store = BarStore(spark, resolve_output_dir(spark, output_dir))
    bar_store.seed(read_table(spark, data_dir, DAILY_BARS))
    bar_store.merge(read_table(spark, data_dir, BAR_FEED))
    return bar_store.table.read().select(*BAR_KEY, *BAR_VALUES, "action")
