"""Training, evaluation and forecasting steps shared by batch and streaming jobs."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from barcast.columns import BAR_KEY, NUMERIC_FEATURES
from barcast.concurrency import map_concurrently
from barcast.models.boosting import Settings, fit_model
from barcast.models.store import Release
from barcast.models.tasks import TASKS, Task
from barcast.operators import evaluation
from barcast.operators.bars import filter_by_date_range, prepare_series_bars
from barcast.operators.datasets import filter_validation_rows
from barcast.operators.features import get_serving_rows
from barcast.operators.report import to_forecasts, with_rank
from barcast.scope import Scope

# All columns that either model reads from a feature row, excluding the label.
TRAINING_COLUMNS = (*BAR_KEY, *NUMERIC_FEATURES, "log_return")


def fit_release(
    train_df: DataFrame,
    threshold: float,
    settings: Settings,
    tasks: Sequence[Task] = TASKS,
) -> Release:
    """Fit the regressor and the classifier concurrently on staged, labelled rows."""
    fit = partial(fit_model, train_df, settings=settings, fits=len(tasks))
    return Release(threshold, *map_concurrently(train_df.sparkSession, fit, tasks))


def holdout_scores(release: Release, rows: DataFrame) -> dict[str, float | None]:
    """Return row counts per split and validation metrics for the models and naive baselines."""
    [scores] = evaluation.build_scorecard(
        release.predict(filter_validation_rows(rows))
    ).collect()
    [baseline] = evaluation.evaluate_majority_baseline(rows).collect()
    return baseline.asDict() | scores.asDict()


def build_scoring_inputs(bars_df: DataFrame, scope: Scope) -> DataFrame:
    """Build each ticker's model inputs using only the raw bars in the scope's look-back period."""
    return get_serving_rows(
        prepare_series_bars(filter_by_date_range(bars_df, *scope.serving_dates))
    )


def build_ranked_forecast(
    bars_df: DataFrame, release: Release, scope: Scope
) -> DataFrame:
    """Build ranked forecasts from raw bars by scoring each ticker's latest complete row."""
    return with_rank(
        to_forecasts(release.predict(build_scoring_inputs(bars_df, scope)))
    )
