"""Training dataset preparation: date-based splits, next-day targets and ticker encoding."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barcast.columns import BAR_KEY, LABEL, NUMERIC_FEATURES, TRAIN, VALIDATION
from barcast.operators.ordered import with_row_number


def with_split(df: DataFrame, cutoff: date) -> DataFrame:
    """Add ``split``: training for rows dated before the cutoff, validation otherwise."""
    split = F.expr(f"if(bar_date < DATE '{cutoff}', '{TRAIN}', '{VALIDATION}')")
    return df.withColumn("split", split)


def filter_training_rows(df: DataFrame) -> DataFrame:
    """Return the rows in the training split."""
    return df.filter(f"split = '{TRAIN}'")


def filter_validation_rows(df: DataFrame) -> DataFrame:
    """Return the rows in the validation split."""
    return df.filter(f"split = '{VALIDATION}'")


def with_next_day_targets(labelled_df: DataFrame, cutoff: date) -> DataFrame:
    """Pair each row's features with the targets of the same ticker exactly one day later.

    Pairs that cross the cutoff are dropped, so validation targets do not leak into training.
    """
    window = Window.partitionBy("ticker").orderBy("bar_date")
    paired_df = with_split(labelled_df, cutoff).select(
        *BAR_KEY,
        F.lead("bar_date").over(window).alias("target_date"),
        "split",
        *NUMERIC_FEATURES,
        F.lead("log_return").over(window).alias("next_log_return"),
        F.lead(LABEL).over(window).alias("next_high_volatility"),
    )
    return paired_df.filter(
        f"target_date = date_add(bar_date, 1) AND target_date <> DATE '{cutoff}'"
    )


def encode_tickers(df: DataFrame) -> DataFrame:
    """Compute each ticker's index and mean target encodings from the training split only.

    Tickers unseen in training share the next unused index and fall back to the global means.
    """
    train_filter = f"FILTER (WHERE split = '{TRAIN}')"
    ticker_stats_df = df.groupBy("ticker").agg(
        F.expr(f"count(*) {train_filter} AS train_rows"),
        F.expr(f"sum(log_return) {train_filter} AS returns"),
        F.expr(f"sum({LABEL}) {train_filter} AS highs"),
    )
    indexed_df = with_row_number(
        ticker_stats_df, [], [F.expr("train_rows = 0"), "ticker"], "place"
    )
    [global_stats] = indexed_df.selectExpr(
        "count_if(train_rows > 0) AS seen",
        "try_divide(sum(returns), sum(train_rows)) AS mean_log_return",
        "try_divide(sum(highs), sum(train_rows)) AS high_rate",
    ).collect()

    def target_encode(sum_col: str, name: str) -> Column:
        return F.coalesce(
            F.try_divide(sum_col, "train_rows"), F.lit(global_stats[name])
        ).alias(name)

    return indexed_df.select(
        "ticker",
        F.expr(f"if(train_rows > 0, place - 1, {global_stats.seen}) AS ticker_index"),
        "train_rows",
        target_encode("returns", "mean_log_return"),
        target_encode("highs", "high_rate"),
    )
