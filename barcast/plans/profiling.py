"""Jobs that profile the data before model training."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.columns import BAR_KEY, CONTINUOUS_FEATURES, FEATURE_ROW, LABEL
from barcast.operators import profile
from barcast.operators.features import compute_long_series_features
from barcast.operators.ordered import get_top_rows
from barcast.operators.requests import build_inputs_from_feed, filter_known_requests
from barcast.operators.volatility import with_label
from barcast.plans.inputs import (
    load_all_features,
    load_complete_rows,
    load_history_features,
    load_labelled_rows,
    staged_rows,
)
from barcast.scope import Scope
from barcast.sources.schemas import BAR_FEED, FORECAST_REQUESTS, INTRADAY_BARS
from barcast.sources.tables import read_table

QUARTILE_RANK_ERROR = 0.002


def preview_features(
    spark: SparkSession, data_dir: str, scope: Scope = Scope(), count: int = 10
) -> DataFrame:
    """Return the first ``count`` rows of the feature table, ordered by ticker and date.

    Labels use the threshold fitted on the full table.
    """
    labelled_rows, _ = load_labelled_rows(spark, data_dir, scope)
    return get_top_rows(labelled_rows.select(*FEATURE_ROW, LABEL), BAR_KEY, count)


def describe_returns(
    spark: SparkSession, data_dir: str, scope: Scope = Scope()
) -> DataFrame:
    """Compute summary statistics of the log return over the full feature table.

    Returns one row: count, mean, sample standard deviation, min, max and exact quartiles.
    """
    return profile.describe(load_complete_rows(spark, data_dir, scope), "log_return")


def describe_returns_by_ticker(
    spark: SparkSession, data_dir: str, scope: Scope = Scope()
) -> DataFrame:
    """Compute log return statistics and the share of high-volatility rows for each ticker.

    Quartiles are exact. All tickers use the same volatility threshold, so ``high_share`` is
    comparable across tickers.
    """
    labelled_rows, _ = staged_rows(spark, data_dir, scope, ["ticker", "log_return"])
    return profile.describe_by_ticker(
        labelled_rows, "log_return", high_share=F.avg(LABEL)
    )


def describe_returns_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics of each ticker's intraday returns, with approximate quartiles.

    An intraday series may not fit in a task's memory, so its quartiles come from a quantile sketch.
    All other statistics are exact.
    """
    features = compute_long_series_features(read_table(spark, data_dir, INTRADAY_BARS))
    return profile.describe_by_ticker(features, "log_return", QUARTILE_RANK_ERROR)


def feature_profile_by_split(
    spark: SparkSession, data_dir: str, scope: Scope = Scope()
) -> DataFrame:
    """Profile each continuous feature and the target in the training and validation splits.

    Returns one row per split and column, with exact quartiles. A distribution shift between the
    splits means the models are evaluated under different conditions than they were trained on.
    """
    features = load_complete_rows(spark, data_dir, scope)
    return profile.describe_by_split(features, [*CONTINUOUS_FEATURES, "log_return"])


def null_counts(
    spark: SparkSession, data_dir: str, scope: Scope = Scope()
) -> DataFrame:
    """Count nulls per column of the feature table, before incomplete rows are dropped.

    ``only_null_count`` counts the rows where that column is the only null, i.e. the rows that
    fixing that column alone would recover.
    """
    features = load_history_features(spark, data_dir, scope).select(*FEATURE_ROW)
    # The label is never null regardless of the threshold, so skip fitting one.
    return profile.count_nulls(with_label(features, None))


def class_balance(
    spark: SparkSession, data_dir: str, scope: Scope = Scope()
) -> DataFrame:
    """Count feature rows per volatility label, most frequent first.

    The high-volatility ``share`` is only approximately 0.25, because the threshold is fitted
    before incomplete rows are dropped.
    """
    return profile.count_classes(staged_rows(spark, data_dir, scope).rows)


def series_coverage(
    spark: SparkSession, data_dir: str, scope: Scope = Scope()
) -> DataFrame:
    """Summarize each ticker's date range, gaps, and rows left after warm-up and null filtering.

    An empty bar counts as a missing day. A ticker needs 16 bars for its first complete row.
    """
    return profile.summarize_coverage(load_all_features(spark, data_dir, scope))


def train_serve_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure training-serving skew between features from stored bars and from downloads.

    Downloads contain unfinished and empty bars that are absent from training data. Each row scored
    for a request is compared with the stored row for the same ticker and date. Returns one row per
    feature with the number of rows compared, the number that differ, and the size of the difference.
    """
    requests = read_table(spark, data_dir, FORECAST_REQUESTS)
    served_features = filter_known_requests(
        build_inputs_from_feed(read_table(spark, data_dir, BAR_FEED)), requests
    )
    stored_features = load_all_features(spark, data_dir, Scope())
    return profile.compare_features(
        served_features, stored_features, CONTINUOUS_FEATURES
    )
