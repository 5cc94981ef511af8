"""Jobs that compute features, the volatility threshold and the training datasets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.columns import BAR_KEY, FEATURE_ROW, LABEL, NUMERIC_FEATURES, VOLATILITY
from barcast.incremental import BarStore, FeatureStore
from barcast.models.store import load_threshold, save_threshold
from barcast.models.tasks import CLASSIFIER, REGRESSOR
from barcast.operators import volatility
from barcast.operators.bars import prepare_series_bars
from barcast.operators.datasets import encode_tickers, with_next_day_targets
from barcast.operators.features import (
    compute_forward_filled_features,
    compute_long_series_features,
)
from barcast.operators.latest import get_latest_by_date
from barcast.plans.inputs import (
    load_all_features,
    load_complete_rows,
    load_history_features,
    load_labelled_rows,
    raw_bars,
    staged_rows,
)
from barcast.scope import Scope
from barcast.sources.schemas import BAR_FEED, DAILY_BARS, FEATURE_TABLE, INTRADAY_BARS
from barcast.sources.scratch import resolve_output_dir, create_local_df, staging_scope
from barcast.sources.stored import StoredTable
from barcast.sources.tables import read_table


def window_features(
    spark: SparkSession, data_dir: str, scope: Scope = Scope()
) -> DataFrame:
    """Compute returns, lags, rolling statistics, momentum and calendar features for stored bars.

    Returns one row per non-empty bar, with no date filter. Rows at the start of a series or after
    a missing close are retained, with nulls for features whose inputs are missing.
    """
    return load_all_features(spark, data_dir, scope).select(*FEATURE_ROW)


def window_features_filled(
    spark: SparkSession, data_dir: str, scope: Scope = Scope()
) -> DataFrame:
    """Compute window features on forward-filled closes, so nulls do not propagate to later rows.

    Returns one row per bar, including empty bars. ``was_filled`` flags rows with a forward-filled
    close, which therefore have a return of zero.
    """
    return compute_forward_filled_features(
        prepare_series_bars(raw_bars(spark, data_dir, scope))
    )


def intraday_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute window features for intraday bars, where series sizes may be heavily skewed.

    Returns one row per non-empty bar. Windows are row-based and span day boundaries and gaps. Long
    series are split across tasks without affecting the result.
    """
    return compute_long_series_features(read_table(spark, data_dir, INTRADAY_BARS))


def feature_table(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = Scope(),
    output_dir: str | None = None,
) -> DataFrame:
    """Build and save the labelled feature table and its volatility threshold.

    The table is shared by training and analysis. It has one row per ticker and day in the training
    history with all five bar values and every feature present. The threshold is fitted before
    incomplete rows are dropped.
    """
    output_path = resolve_output_dir(spark, output_dir)
    non_label_columns = [name for name in FEATURE_TABLE.columns if name != LABEL]
    with staging_scope():
        labelled_df, threshold = staged_rows(spark, data_dir, scope, non_label_columns)
        stored_df = StoredTable(spark, output_path, FEATURE_TABLE).replace(labelled_df)
    save_threshold(spark, output_path, threshold)
    return stored_df


def refresh_feature_table(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Incrementally refresh the feature table from the bar feed, using the saved threshold.

    The first run builds the table from the stored bars. After that, a new or corrected bar causes
    its ticker to be recomputed from that date onward, which may insert, update or delete rows. The
    result matches a full rebuild. ``is_new`` flags rows that were not in the initial build.
    """
    output_path = resolve_output_dir(spark, output_dir)
    bar_store = BarStore(spark, output_path)
    feature_store = FeatureStore(
        spark, output_path, bar_store, load_threshold(spark, model_dir or data_dir)
    )
    bar_store.seed(read_table(spark, data_dir, DAILY_BARS))
    feature_store.refresh()
    bar_store.merge(read_table(spark, data_dir, BAR_FEED))
    feature_store.refresh()
    return feature_store.table.read()


def latest_features(
    spark: SparkSession, data_dir: str, scope: Scope = Scope()
) -> DataFrame:
    """Return the latest complete feature row and volatility label for each ticker.

    The date is included because the row may be stale if the ticker was delisted or its most recent
    bars have missing values.
    """
    labelled_df, _ = load_labelled_rows(spark, data_dir, scope)
    return get_latest_by_date(
        labelled_df.select(*BAR_KEY, *NUMERIC_FEATURES, LABEL), ["ticker"]
    )


def label_with_saved_threshold(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = Scope(),
    model_dir: str | None = None,
) -> DataFrame:
    """Label every bar using the threshold saved at training time, without refitting it.

    This keeps labels consistent with the deployed models as tickers are added or removed. Bars
    with null volatility are labelled 0. Fails if no threshold was saved.
    """
    threshold = load_threshold(spark, model_dir or data_dir)
    if threshold is None:
        raise ValueError(
            "the saved threshold is null, as it was fitted without any values"
        )
    labelled_df = volatility.with_label(
        load_all_features(spark, data_dir, scope), threshold
    )
    return labelled_df.select(
        *BAR_KEY, VOLATILITY, F.lit(threshold).alias("saved_threshold"), LABEL
    )


def volatility_threshold(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = Scope(),
    output_dir: str | None = None,
) -> DataFrame:
    """Fit and save the exact high-volatility threshold, then return the reloaded value.

    The threshold is the interpolated 75th percentile of all rolling standard deviations in the
    training history, including incomplete rows. Returns one row with the threshold and sample size.
    """
    output_path = resolve_output_dir(spark, output_dir)
    features_df = load_history_features(spark, data_dir, scope)
    threshold = volatility.derive_threshold(features_df, scope.threshold_end)
    save_threshold(spark, output_path, threshold.value)
    result = (load_threshold(spark, output_path), threshold.value_count)
    return create_local_df(
        spark, [result], "volatility_threshold double, value_count bigint"
    )


def volatility_threshold_approx(
    spark: SparkSession, data_dir: str, scope: Scope = Scope()
) -> DataFrame:
    """Estimate the threshold with a relative rank error of at most 0.001.

    Uses a single quantile sketch instead of the multi-pass exact fit. ``above_count`` is exact and
    shows how close the share of values above the estimate is to 25%.
    """
    features_df = load_history_features(spark, data_dir, scope)
    return volatility.estimate_threshold(features_df, scope.threshold_end)


def threshold_history_approx(
    spark: SparkSession, data_dir: str, scope: Scope = Scope()
) -> DataFrame:
    """Estimate the threshold that training would have fitted at the end of each month.

    Returns one row per month, computed over all values up to month end. Threshold drift indicates
    that labels from different training runs are not comparable.
    """
    return volatility.threshold_history(load_all_features(spark, data_dir, scope))


def threshold_leakage(
    spark: SparkSession, data_dir: str, scope: Scope = Scope()
) -> DataFrame:
    """Count the labels that change when the threshold is fitted on training dates only.

    The default threshold leaks data from the validation period. Returns one row per split with
    both thresholds, the row count above each, and the number of changed labels (``flipped``).
    """
    return volatility.compare_thresholds(
        load_history_features(spark, data_dir, scope), scope.cutoff
    )


def volatility_spells(
    spark: SparkSession, data_dir: str, scope: Scope = Scope()
) -> DataFrame:
    """Find each ticker's high-volatility streaks, with their length, peak and return.

    Only a low-volatility row in the feature table ends a streak; missing dates do not. ``is_open``
    flags a streak that includes the ticker's last row.
    """
    labelled_df, _ = load_labelled_rows(spark, data_dir, scope)
    return volatility.find_high_volatility_streaks(labelled_df)


def regression_dataset(
    spark: SparkSession, data_dir: str, scope: Scope = Scope()
) -> DataFrame:
    """Return the regressor's ten features and same-day target, split by date.

    Has one row per feature table row. Window features are computed before the split, so the first
    validation rows look back into the training period.
    """
    features_df = load_complete_rows(spark, data_dir, scope)
    return features_df.select(
        *BAR_KEY, "split", *REGRESSOR.numeric_features, REGRESSOR.target
    )


def classification_dataset(
    spark: SparkSession, data_dir: str, scope: Scope = Scope()
) -> DataFrame:
    """Return the classifier's nine features and label, split by date.

    The rolling standard deviation is excluded because the label is derived by thresholding it.
    """
    labelled_df, _ = load_labelled_rows(spark, data_dir, scope)
    return labelled_df.select(
        *BAR_KEY, "split", *CLASSIFIER.numeric_features, CLASSIFIER.target
    )


def next_day_dataset(
    spark: SparkSession, data_dir: str, scope: Scope = Scope()
) -> DataFrame:
    """Pair each day's features with the next day's targets for one-day-ahead forecasting.

    Rows without a complete row exactly one day later are dropped. Pairs that span the cutoff are
    also dropped, since their targets would leak validation data into training.
    """
    labelled_df, _ = load_labelled_rows(spark, data_dir, scope)
    return with_next_day_targets(labelled_df, scope.cutoff)


def encode_ticker(
    spark: SparkSession, data_dir: str, scope: Scope = Scope()
) -> DataFrame:
    """Compute each ticker's category index and target means, with a fallback for unseen tickers.

    Encodings are fitted on training rows only. Tickers seen in training are indexed alphabetically
    from 0; unseen tickers share the next index and get the global training means.
    """
    labelled_df, _ = staged_rows(spark, data_dir, scope, ["ticker", "log_return"])
    return encode_tickers(labelled_df)
