"""Schema definitions for all input tables."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql.types import StructType

from barcast.columns import BAR_KEY, BAR_VALUES, INTRADAY_KEY, LABEL, WINDOW_FEATURES


@dataclass(frozen=True)
class TableSpec:
    """A table's name, schema, primary key and partitioning.

    Attributes:
        name: Base name of the table's file or directory.
        ddl: Schema as a DDL string.
        keys: Primary key columns.
        dated_by: For merge targets, the date column used to partition snapshots by month. Its
            value must be the same in all rows with the same key.
    """

    name: str
    ddl: str
    keys: tuple[str, ...] = ()
    dated_by: str | None = None

    @property
    def columns(self) -> list[str]:
        return StructType.fromDDL(self.ddl).fieldNames()


def double_columns_ddl(names: Iterable[str]) -> str:
    """Build a DDL string that declares each named column as a double."""
    return ", ".join(f"{name} double" for name in names)


DAILY_BARS = TableSpec(
    "daily_bars",
    f"ticker string, bar_date date, {double_columns_ddl(BAR_VALUES)}",
    BAR_KEY,
    dated_by="bar_date",
)

FEATURE_TABLE = TableSpec(
    "feature_table",
    f"{DAILY_BARS.ddl}, {double_columns_ddl(WINDOW_FEATURES)}, day_of_week int, month int, {LABEL} int",
    BAR_KEY,
)

INTRADAY_BARS = TableSpec(
    "intraday_bars",
    f"ticker string, bar_time timestamp_ntz, {double_columns_ddl(BAR_VALUES)}",
    INTRADAY_KEY,
)

BAR_FEED = TableSpec(
    "bar_feed",
    f"feed_id bigint, request_id bigint, fetched_at timestamp_ntz, {DAILY_BARS.ddl}",
    ("feed_id",),
)

# The value columns of a wide download depend on its tickers and are discovered by name.
WIDE_BARS = TableSpec(
    "wide_bars",
    "download_id bigint, fetched_at timestamp_ntz, bar_date date",
    ("download_id", "bar_date"),
)

FORECAST_REQUESTS = TableSpec(
    "forecast_requests",
    "request_id bigint, chat_id bigint, requested_at timestamp_ntz, tickers array<string>",
    ("request_id",),
)

SERVED_SCORES = TableSpec(
    "served_scores",
    "batch_id bigint, ticker string, bar_date date, served_at timestamp_ntz, "
    "model_version string, predicted_log_return double, p_high_volatility double",
    ("batch_id", "ticker"),
)

SAVED_MODELS = TableSpec(
    "saved_models",
    "model_name string, bias double, saved_threshold double",
    ("model_name",),
)

MODEL_TREES = TableSpec(
    "model_trees",
    "model_name string, tree_no int, "
    "splits array<struct<feature: string, border: double, tickers: array<string>>>, "
    "leaf_values array<double>, leaf_weights array<bigint>",
    ("model_name", "tree_no"),
)

MODEL_RUNS = TableSpec(
    "model_runs",
    "run_id bigint, parent_run_id bigint, experiment string, run_name string, trial int, "
    "status string, started_at timestamp_ntz",
    ("run_id",),
)

RUN_ENTRIES = TableSpec(
    "run_entries",
    "entry_id bigint, run_id bigint, logged_at timestamp_ntz, kind string, entry_name string, "
    "param_value string, metric_value double",
    ("entry_id",),
)

FIT_LOGS = TableSpec(
    "fit_logs",
    "log_id bigint, run_id bigint, log_format string, body string",
    ("log_id",),
)
