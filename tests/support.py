"""Test helpers for building small tables and comparing results."""

import math
from contextlib import contextmanager
from datetime import date, timedelta
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barcast.sources.scratch import create_local_df

# Small tables only need small buffers, and jobs finish too quickly to benefit from the C2 JIT.
SMALL_DATA_JVM_CONF = {
    "spark.driver.memory": "2g",
    "spark.driver.extraJavaOptions": (
        "-XX:+UseParallelGC -Xmn400m -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m"
    ),
    "spark.buffer.pageSize": "1m",
    "spark.broadcast.blockSize": "256k",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.ui.retainedExecutions": "50",
}


def write_tables(data_dir, tables):
    """Write ``{table: rows}`` as one Parquet file per table and return the directory path."""
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    for table, rows in tables.items():
        write_file(Path(data_dir) / f"{table.name}.parquet", table, rows)
    return str(data_dir)


def write_file(path, table, rows):
    schema = to_arrow_schema(StructType.fromDDL(table.ddl))
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def create_table_df(spark, table, rows):
    return create_local_df(spark, rows, table.ddl)


def make_daily_bars(ticker, closes, start=date(2024, 1, 1)):
    """Build consecutive daily bars with the given closes and all other values set to 1."""
    return [
        (ticker, start + timedelta(offset), close, 1.0, 1.0, 1.0, 1.0)
        for offset, close in enumerate(closes)
    ]


def run_sql(data_dir, sql):
    """Run a DuckDB query over the Parquet tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.sql(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual, expected):
    """Assert that two Arrow tables match within floating-point tolerance, ignoring row order."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    sort_columns = [
        field.name for field in actual.schema if not pa.types.is_floating(field.type)
    ]

    def sort_rows(table):
        return sorted(
            table.to_pylist(),
            key=lambda row: repr([row[name] for name in sort_columns]),
        )

    for actual_row, expected_row in zip(sort_rows(actual), sort_rows(expected)):
        assert all(
            _is_close(actual_row[name], expected_row[name]) for name in actual_row
        ), f"{actual_row} != {expected_row}"


def _is_close(actual, expected):
    if isinstance(actual, float) and expected is not None:
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected


@contextmanager
def session_settings(spark, settings):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def rows_scanned(spark):
    """Yield a list that is filled on exit with the rows read by each file scan stage in the block."""
    sc = spark.sparkContext
    job_group = uuid4().hex
    row_counts = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield row_counts
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stage_ids = sorted({stage_id for job in jobs for stage_id in job.stageIds})
    row_counts += filter(
        None,
        (store.lastStageAttempt(stage_id).inputRecords() for stage_id in stage_ids),
    )
