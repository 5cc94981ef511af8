"""Filtering, cleaning and aggregation of price bars."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barcast.columns import BAR_KEY, BAR_VALUES, HAS_ALL_VALUES
from barcast.functions.numbers import all_not_null, finite, is_valid_price
from barcast.operators.latest import deduplicate_consecutive, get_latest_rows
from barcast.operators.ordered import GroupSizes, repartition_by_group, measure_groups
from barcast.session import estimate_num_partitions


def filter_by_date_range(bars_df: DataFrame, start: date, end: date) -> DataFrame:
    """Return the bars from ``start`` (inclusive) to ``end`` (exclusive)."""
    return bars_df.filter(f"bar_date >= DATE '{start}' AND bar_date < DATE '{end}'")


def filter_by_tickers(bars_df: DataFrame, tickers: Sequence[str] | None) -> DataFrame:
    """Return the bars for the given tickers, or all bars if ``tickers`` is ``None``."""
    return (
        bars_df
        if tickers is None
        else bars_df.filter(F.col("ticker").isin(list(tickers)))
    )


def nullify_non_finite(bars_df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values in the OHLCV columns with null."""
    return bars_df.withColumns({name: finite(name) for name in BAR_VALUES})


def deduplicate_bars(bars_df: DataFrame, keys: Sequence[str] = BAR_KEY) -> DataFrame:
    """Clean bars and keep one row per key. Duplicates are reduced map-side before the shuffle."""
    return nullify_non_finite(bars_df).dropDuplicates(list(keys))


def flag_complete_bars(bars_df: DataFrame) -> DataFrame:
    """Add the ``has_all_values`` flag to cleaned bars.

    Most jobs need only this flag rather than the open, high and low themselves. Adding it before
    a shuffle lets Spark prune those three columns.
    """
    return bars_df.withColumn(HAS_ALL_VALUES, all_not_null(BAR_VALUES))


def prepare_series_bars(
    bars_df: DataFrame,
    series_keys: Sequence[str] = ("ticker",),
    version_cols: Sequence[str] = (),
    keep_empty: bool = True,
    sizes: GroupSizes | None = None,
) -> DataFrame:
    """Clean and flag bars, keeping the latest row by ``version_cols`` per series and date.

    Duplicates are adjacent in the sort order that downstream windows need, so deduplication
    usually adds no shuffle. Only when duplicates make a series too large for one task are
    they reduced map-side first. Pass precomputed ``sizes`` of the series, or of groups of
    series, to skip the counting pass.
    """
    order_cols = ["bar_date", *version_cols]
    sizes = sizes or measure_groups(bars_df, series_keys)
    clean_df = flag_complete_bars(nullify_non_finite(bars_df))
    if not keep_empty:
        clean_df = drop_empty(clean_df)
    if sizes.slices > 1:
        clean_df = get_latest_rows(clean_df, [*series_keys, "bar_date"], order_cols)
    partitioned_df = clean_df.repartition(
        estimate_num_partitions(bars_df.sparkSession, sizes.rows), *series_keys
    )
    return deduplicate_consecutive(
        partitioned_df,
        Window.partitionBy(*series_keys).orderBy(*order_cols),
        "bar_date",
    )


def drop_empty(bars_df: DataFrame) -> DataFrame:
    """Drop cleaned bars whose OHLCV columns are all null."""
    return bars_df.dropna(how="all", subset=list(BAR_VALUES))


def roll_up_to_days(intraday_df: DataFrame) -> DataFrame:
    """Aggregate raw intraday bars with a valid close into one bar per ticker and calendar day."""
    valid_df = intraday_df.filter(is_valid_price("close_price"))
    partitioned_df, _ = repartition_by_group(
        valid_df.withColumn("bar_date", F.expr("date(bar_time)")), BAR_KEY
    )
    deduped_df = deduplicate_bars(partitioned_df, [*BAR_KEY, "bar_time"])
    return deduped_df.groupBy(*BAR_KEY).agg(
        F.expr("max_by(close_price, bar_time) AS close_price"),
        F.expr("sum(volume) AS volume"),
        F.expr(
            "min_by(open_price, bar_time) FILTER (WHERE open_price IS NOT NULL) AS open_price"
        ),
        F.expr("max(high_price) AS high_price"),
        F.expr("min(low_price) AS low_price"),
        F.expr("count(*) AS bars"),
    )
