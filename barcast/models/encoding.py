"""Smoothed target encoding for the ticker feature.

Codes are joined from a lookup table, so the number of tickers is unlimited. A ticker's code is the
difference between its mean target and the global mean, shrunk towards 0. Tickers not seen in
training are encoded as 0.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TICKER_CODE = "ticker_code"
CODES_DDL = f"ticker string, {TICKER_CODE} double"

# A ticker needs this many rows before its own mean outweighs the global mean.
SMOOTHING_ROWS = 20


def ticker_totals(df: DataFrame, target: str) -> DataFrame:
    """Aggregate the training row count (``rows``) and target sum (``total``) per ticker."""
    return df.groupBy("ticker").agg(
        F.count(target).alias("rows"), F.sum(target).alias("total")
    )


def ticker_codes(totals_df: DataFrame, global_mean: float) -> DataFrame:
    """Compute each ticker's target encoding from its totals over the full training set."""
    return totals_df.select(
        "ticker",
        _smoothed_code(totals_df.total, totals_df.rows, global_mean).alias(TICKER_CODE),
    )


def with_codes(df: DataFrame, codes_df: DataFrame) -> DataFrame:
    """Add the ticker code to each row, defaulting to 0 for unseen tickers."""
    return (
        df.join(codes_df, "ticker", "left")
        .fillna({TICKER_CODE: 0.0})
        .select(*df.columns, TICKER_CODE)
    )


def with_ordered_codes(df: DataFrame, target: str, global_mean: float) -> DataFrame:
    """Add a ticker code to each training row, computed from that ticker's earlier rows only.

    Including the row's own target would cause target leakage. These are the ordered target
    statistics of Prokhorenkova et al. (2018), ordered by time.
    """
    ticker_window = Window.partitionBy("ticker").orderBy("bar_date")
    preceding = ticker_window.rowsBetween(Window.unboundedPreceding, -1)
    target_sum = F.coalesce(F.sum(target).over(preceding), F.lit(0))
    return df.withColumn(
        TICKER_CODE,
        _smoothed_code(target_sum, F.count(target).over(preceding), global_mean),
    )


def _smoothed_code(target_sum: Column, row_count: Column, global_mean: float) -> Column:
    return (target_sum - row_count * global_mean) / (row_count + SMOOTHING_ROWS)
