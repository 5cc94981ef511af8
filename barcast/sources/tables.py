"""Input table readers with schema validation."""

from pyspark.sql import DataFrame, SparkSession

from barcast.sources import files
from barcast.sources.schemas import WIDE_BARS, TableSpec
from barcast.sources.stored import StoredTable


def get_table_path(data_dir: str, table: TableSpec) -> str:
    """Return the path of an input table, which may be a Parquet file or a directory."""
    return f"{data_dir}/{table.name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: TableSpec) -> DataFrame:
    """Read a table with its declared schema, failing if a declared column is missing.

    Falls back to a merge-on-read table of the same name, so one job's output directory can be
    the next job's input directory.
    """
    path = get_table_path(data_dir, table)
    if files.exists(spark, path):
        _require_columns(spark.read.parquet(path), table)
        return spark.read.schema(table.ddl).parquet(path)
    stored_table = StoredTable(spark, data_dir, table)
    if not stored_table.exists():
        raise FileNotFoundError(f"{data_dir} holds no table {table.name}")
    return stored_table.read()


def read_wide_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the wide-format downloads, inferring their value columns from the files."""
    wide_df = spark.read.parquet(get_table_path(data_dir, WIDE_BARS))
    _require_columns(wide_df, WIDE_BARS)
    return wide_df


def _require_columns(df: DataFrame, table: TableSpec) -> None:
    """Raise on missing columns, which Spark would read as nulls, silently emptying the features."""
    actual_columns = set(df.columns)
    missing_columns = [name for name in table.columns if name not in actual_columns]
    if missing_columns:
        raise ValueError(
            f"table {table.name} lacks the columns {', '.join(missing_columns)}"
        )
