"""Tests for the number of tasks that compute histograms at each tree level of a large fit."""

import pytest
from pyspark import SparkContext

from barcast.models import boosting
from barcast.models.binned import BinnedRows
from barcast.models.boosting import Settings, fit_model
from barcast.models.tasks import REGRESSOR
from barcast.operators.volatility import LabelledDataset
from barcast.plans import fitting
from barcast.session import TaskRowLimits
from tests.test_binned import generate_feature_rows

CORES = 4
STUMP_SETTINGS = Settings(depth=1, iterations=1)


@pytest.fixture
def widths(monkeypatch):
    """Record the partition count of each histogram pass over the binned rows."""
    partition_counts = []
    original_count = BinnedRows._count

    def spy_count(self, blocks, *args):
        partition_counts.append(blocks.getNumPartitions())
        return original_count(self, blocks, *args)

    monkeypatch.setattr(BinnedRows, "_count", spy_count)
    monkeypatch.setattr(SparkContext, "defaultParallelism", CORES)
    monkeypatch.setattr(boosting, "BINNED_FROM_ROWS", 1)
    monkeypatch.setattr(boosting, "BOOSTING_TASK", TaskRowLimits(10, 400))
    monkeypatch.setattr(boosting, "BINNED_TASK", TaskRowLimits(10, 3200))
    return partition_counts


@pytest.fixture
def staged(spark, monkeypatch):
    train_df = generate_feature_rows(spark, 1200).selectExpr("*", "'train' AS split")
    monkeypatch.setattr(
        fitting, "staged_rows", lambda *_: LabelledDataset(train_df, 0.5)
    )


def test_histogram_task_count_does_not_grow_with_row_count(spark, widths):
    for row_count in (600, 2400):
        fit_model(generate_feature_rows(spark, row_count), REGRESSOR, STUMP_SETTINGS)
    assert widths == [CORES, CORES]


def test_release_models_share_cores(spark, widths, staged):
    assert (
        fitting.feature_importance(spark, "unread", settings=STUMP_SETTINGS).count()
        == 19
    )
    assert widths == [CORES // 2] * 2


def test_loss_curve_fits_share_cores(spark, widths, staged):
    assert (
        fitting.fitted_loss_curves(spark, "unread", settings=STUMP_SETTINGS).count()
        == 2
    )
    assert widths == [CORES // 2] * 2
