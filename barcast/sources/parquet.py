"""Shared Parquet writer configuration."""

from pyspark.sql import DataFrame, DataFrameWriter


def create_parquet_writer(df: DataFrame) -> DataFrameWriter:
    """Create a writer without dictionary encoding for doubles; prices and returns rarely repeat."""
    double_columns = [name for name, dtype in df.dtypes if dtype == "double"]
    encoding_options = {
        f"parquet.enable.dictionary#{name}": "false" for name in double_columns
    }
    return df.write.format("parquet").options(**encoding_options)
