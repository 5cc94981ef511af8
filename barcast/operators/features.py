"""Feature definitions shared by training, serving, analysis and streaming.

All offsets are measured in rows of a series, not days. A feature is null if any input is null.
A deduplicated daily series has at most one row per day, so the date range bounds its window
partition size. Intraday series have no such bound and are split into periods.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from barcast.columns import (
    BAR_KEY,
    HAS_ALL_VALUES,
    INTRADAY_KEY,
    NUMERIC_FEATURES,
    WINDOW_FEATURES,
)
from barcast.functions.numbers import (
    all_not_null,
    price_or_null,
    relative_change,
    row_mean,
    row_std,
)
from barcast.operators.bars import drop_empty, nullify_non_finite
from barcast.operators.latest import get_latest_by_date
from barcast.operators.long_series import plan_partitions, apply_with_lookback

# Row offsets of the lagged returns, and the size of the rolling and momentum windows.
LAGS = (1, 7, 14)
ROLLING_ROWS = 7

# Offset of the oldest close a row's features depend on: one row before the longest lag.
LOOKBACK_ROWS = max(LAGS) + 1


def add_return_features(
    bars: DataFrame, series: WindowSpec, close: str = "close_price"
) -> DataFrame:
    """Add returns, lagged returns, rolling statistics and momentum from positive or null closes.

    The rolling statistics are computed row-wise from seven lag columns. This is faster than a
    sliding window frame and yields null unless all seven returns are present.
    """
    rolling_cols = [f"lag_{n}" for n in range(1, ROLLING_ROWS + 1)]
    offsets = sorted({*LAGS, *range(1, ROLLING_ROWS + 1)})
    lagged_closes = {
        "_previous": F.lag(close).over(series),
        "_window_start": F.lag(close, ROLLING_ROWS + 1).over(series),
    }
    change_exprs = {
        "simple_return": relative_change(close, "_previous"),
        "price_change_pct": relative_change("_previous", "_window_start"),
    }
    return (
        bars.withColumns(lagged_closes)
        .withColumns(change_exprs)
        .withColumn("log_return", F.expr("ln(1 + simple_return)"))
        .withColumns({f"lag_{n}": F.lag("log_return", n).over(series) for n in offsets})
        .withColumn("rolling_mean_7", row_mean(rolling_cols))
        .withColumn("rolling_std_7", row_std(rolling_cols, "rolling_mean_7"))
        .select(*bars.columns, *WINDOW_FEATURES)
    )


def compute_daily_features(
    bars: DataFrame, series: Sequence[str] = ("ticker",)
) -> DataFrame:
    """Add all features to deduplicated daily bars, including warm-up rows.

    Non-positive closes become null. Every input bar counts toward row offsets, so callers that
    treat empty bars as missing must drop them first.
    """
    cleaned = bars.withColumn("close_price", price_or_null("close_price"))
    features = add_return_features(
        cleaned, Window.partitionBy(*series).orderBy("bar_date")
    )
    calendar_features = {
        "day_of_week": F.weekday("bar_date"),
        "month": F.month("bar_date"),
    }
    return features.withColumns(calendar_features)


def compute_forward_filled_features(bars: DataFrame) -> DataFrame:
    """Compute return features for deduplicated daily bars, forward-filling the last valid close."""
    ticker_window = Window.partitionBy("ticker").orderBy("bar_date")
    fill_window = ticker_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    close = price_or_null("close_price")
    filled = bars.withColumn(
        "filled_close", F.last(close, ignorenulls=True).over(fill_window)
    )
    was_filled = close.isNull() & F.col("filled_close").isNotNull()
    closes = filled.select(*BAR_KEY, "filled_close", was_filled.alias("was_filled"))
    return add_return_features(closes, ticker_window, "filled_close")


def get_intraday_closes(intraday: DataFrame) -> DataFrame:
    """Return the close of each non-empty raw intraday bar, or null if the close is invalid."""
    non_empty = drop_empty(nullify_non_finite(intraday))
    return non_empty.select(
        *INTRADAY_KEY, price_or_null("close_price").alias("close_price")
    )


def compute_long_series_features(intraday: DataFrame) -> DataFrame:
    """Compute return features for raw intraday bars, splitting long series across tasks."""
    return apply_with_lookback(
        get_intraday_closes(intraday),
        add_return_features,
        LOOKBACK_ROWS,
        plan_partitions(intraday),
    )


def is_complete() -> Column:
    """Return a predicate that checks a flagged bar has all five values and every feature."""
    # If these are non-null, so are the other features, which a filter would have to recompute.
    required_cols = ("log_return", "lag_14", "rolling_mean_7", "price_change_pct")
    return F.col(HAS_ALL_VALUES) & all_not_null(required_cols)


def get_serving_rows(bars: DataFrame, series: Sequence[str] = ("ticker",)) -> DataFrame:
    """Return each series' latest complete row as model inputs; empty bars count toward offsets."""
    complete = compute_daily_features(bars, series).filter(is_complete())
    return get_latest_by_date(
        complete.select(*series, "bar_date", *NUMERIC_FEATURES), series
    )


def get_serving_rows_by_day(bars: DataFrame, days: int) -> DataFrame:
    """Return the :func:`get_serving_rows` result over the ``days`` ending on each ``as_of`` date.

    A row's features are identical in every trailing window that covers its full lookback, so they
    are computed once. The row is then valid from its own date until a newer complete row
    supersedes it or the oldest bar in its lookback falls out of the window.
    """
    window = Window.partitionBy("ticker").orderBy("bar_date")
    features = compute_daily_features(
        bars.withColumn("_oldest", F.lag("bar_date", LOOKBACK_ROWS).over(window))
    )
    valid_to = F.least(
        F.date_sub(F.lead("bar_date").over(window), 1), F.date_add("_oldest", days - 1)
    )
    serving = (
        features.filter(is_complete())
        .withColumn("_until", valid_to)
        .filter("_until >= bar_date")
    )
    as_of = F.explode(F.sequence("bar_date", "_until")).alias("as_of")
    return serving.select(as_of, *BAR_KEY, *NUMERIC_FEATURES)


def find_affected_days(daily_counts: DataFrame) -> DataFrame:
    """Return days that received new bars or are fewer than ``LOOKBACK_ROWS`` rows from such a day.

    Each input row has a ``ticker``, a ``day``, and counts of stored (``bars``) and newly
    ingested (``arrived``) bars.
    """

    def count_rows_since_arrival(order_by: Column) -> Column:
        window = Window.partitionBy("ticker").orderBy(order_by)
        running_total = F.sum("bars").over(window)
        total_at_last_arrival = F.max(F.when(F.col("arrived") > 0, running_total)).over(
            window
        )
        return running_total - F.col("bars") - total_at_last_arrival

    distance = F.least(
        count_rows_since_arrival(F.asc("day")), count_rows_since_arrival(F.desc("day"))
    )
    return (
        daily_counts.withColumn("distance", distance)
        .filter(f"distance < {LOOKBACK_ROWS}")
        .drop("distance")
    )
