"""Shared loaders for the bars and features that most jobs use as input."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from barcast.columns import LABEL
from barcast.models.store import load_threshold
from barcast.models.tasks import Task
from barcast.operators.bars import (
    filter_by_date_range,
    filter_by_tickers,
    prepare_series_bars,
)
from barcast.operators.datasets import with_split
from barcast.operators.features import compute_daily_features, is_complete
from barcast.operators.ordered import GroupSizes
from barcast.operators.volatility import (
    LabelledDataset,
    derive_threshold,
    fit_and_label,
    with_label,
)
from barcast.scope import Scope
from barcast.sources.schemas import DAILY_BARS, FEATURE_TABLE
from barcast.sources.scratch import materialize
from barcast.sources.tables import read_table


def raw_bars(spark: SparkSession, data_dir: str, scope: Scope) -> DataFrame:
    """Load the raw daily bars for the tickers in scope."""
    return filter_by_tickers(read_table(spark, data_dir, DAILY_BARS), scope.tickers)


def load_all_features(spark: SparkSession, data_dir: str, scope: Scope) -> DataFrame:
    """Compute features for all non-empty stored bars, with no date filter."""
    return compute_daily_features(
        prepare_series_bars(raw_bars(spark, data_dir, scope), keep_empty=False)
    )


def load_history_bars(spark: SparkSession, data_dir: str, scope: Scope) -> DataFrame:
    """Load the raw bars of the training history."""
    return filter_by_date_range(
        raw_bars(spark, data_dir, scope), scope.start, scope.end
    )


def load_history_features(
    spark: SparkSession,
    data_dir: str,
    scope: Scope,
    series_sizes: GroupSizes | None = None,
) -> DataFrame:
    """Compute features from the training history only, including incomplete rows.

    Pass ``series_sizes`` to reuse series sizes that have already been computed.
    """
    bars_df = load_history_bars(spark, data_dir, scope)
    return compute_daily_features(
        prepare_series_bars(bars_df, keep_empty=False, sizes=series_sizes)
    )


def load_complete_rows(
    spark: SparkSession,
    data_dir: str,
    scope: Scope,
    series_sizes: GroupSizes | None = None,
) -> DataFrame:
    """Load the feature table with ``split`` but no label, which avoids computing the threshold."""
    if scope.features_dir:
        features_df = _load_stored_features(spark, scope).drop(LABEL)
    else:
        features_df = load_history_features(
            spark, data_dir, scope, series_sizes
        ).filter(is_complete())
    return with_split(features_df, scope.cutoff)


def load_labelled_rows(
    spark: SparkSession, data_dir: str, scope: Scope
) -> LabelledDataset:
    """Load the full labelled feature table with ``split``, for jobs that read it once.

    Window functions are evaluated twice, the first time only to fit the threshold. This is cheaper
    than materializing every feature and keeps the rows partitioned by ticker.
    """
    if scope.features_dir:
        labelled_df = _load_stored_features(spark, scope)
        threshold = load_threshold(spark, scope.features_dir)
    else:
        features_df = load_history_features(spark, data_dir, scope)
        threshold = derive_threshold(features_df, scope.threshold_end).value
        labelled_df = with_label(features_df.filter(is_complete()), threshold)
    return LabelledDataset(with_split(labelled_df, scope.cutoff), threshold)


def staged_rows(
    spark: SparkSession, data_dir: str, scope: Scope, columns: Sequence[str] = ()
) -> LabelledDataset:
    """Load the given feature table ``columns``, plus ``bar_date``, the label and ``split``.

    Window functions are evaluated once and the result is materialized, which suits jobs that need
    few columns or read them repeatedly.
    """
    selected_columns = list(dict.fromkeys([*columns, "bar_date"]))
    if scope.features_dir:
        labelled_df, threshold = load_labelled_rows(spark, data_dir, scope)
    else:
        features_df = load_history_features(spark, data_dir, scope)
        labelled_df, threshold = fit_and_label(
            features_df, selected_columns, scope.threshold_end
        )
    return LabelledDataset(
        with_split(labelled_df.select(*selected_columns, LABEL), scope.cutoff),
        threshold,
    )


def learning_rows(
    spark: SparkSession, data_dir: str, scope: Scope, task: Task
) -> DataFrame:
    """Return the materialized training and validation rows for a task."""
    if task.is_classifier:
        return staged_rows(spark, data_dir, scope, task.features).rows
    features_df = load_complete_rows(spark, data_dir, scope)
    return materialize(
        features_df.select(*task.features, "bar_date", "split", task.target)
    )


def _load_stored_features(spark: SparkSession, scope: Scope) -> DataFrame:
    stored_df = read_table(spark, scope.features_dir, FEATURE_TABLE)
    return filter_by_date_range(
        filter_by_tickers(stored_df, scope.tickers), scope.start, scope.end
    )
