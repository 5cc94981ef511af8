import pytest

from barcast.operators import evaluation
from barcast.operators.curves import parse_fit_logs, find_early_stopping_points
from barcast.sources.schemas import FIT_LOGS
from barcast.sources.scratch import create_local_df
from barcast.sources.tables import read_table


def create_predictions_df(spark, actual, predicted):
    return create_local_df(
        spark, zip(actual, predicted), "high_volatility int, predicted_class int"
    )


def test_regression_metrics_and_improvement_over_baseline(spark):
    ddl = "log_return double, predicted_log_return double, lag_1 double"
    predictions_df = create_local_df(
        spark, [(1.0, 1.0, 5.0), (2.0, 4.0, 6.0), (3.0, 2.0, -1.0)], ddl
    )
    [metrics] = evaluation.compare_to_naive_baseline(
        predictions_df, [], "pairs"
    ).collect()
    assert tuple(metrics) == pytest.approx((3, 1.0, 1.290994, 4.0, 75.0))


def test_classification_report(spark):
    predictions_df = create_predictions_df(
        spark, [1, 1, 1, 0, 0, 0, 0, 0], [1, 1, 0, 1, 1, 0, 0, 0]
    )
    report = {
        row.entry: row[1:]
        for row in evaluation.build_classification_report(predictions_df, []).collect()
    }
    assert report["1"] == pytest.approx((0.5, 2 / 3, 4 / 7, 3, 0.625))
    assert report["0"] == pytest.approx((0.75, 0.6, 2 / 3, 5, 0.625))
    assert report["macro avg"][2:4] == pytest.approx((0.619048, 8))
    assert report["weighted avg"][2:4] == pytest.approx((0.630952, 8))


def test_metrics_when_a_class_is_never_predicted(spark):
    predictions_df = create_predictions_df(spark, [0, 0, 0, 1], [0, 0, 0, 0])
    assert predictions_df.agg(*evaluation.classification_metric_aggs()).collect() == [
        (0.75, 0.0)
    ]
    cells = sorted(evaluation.build_confusion_matrix(predictions_df, []).collect())
    assert cells == [(0, 0, 3), (0, 1, 0), (1, 0, 1), (1, 1, 0)]


@pytest.mark.parametrize(
    ("train", "validation", "expected"),
    [
        ([0, 1], [0, 1, 1, 1], (0, 0.25, 0.0)),
        ([0, 1, 1], [0, 0, 0, 1], (1, 0.25, 0.4)),
        ([], [1], (0, 0.0, 0.0)),
        ([1], [], (1, None, None)),
    ],
)
def test_majority_baseline(spark, train, validation, expected):
    rows = [("train", label) for label in train] + [
        ("validation", label) for label in validation
    ]
    labels_df = create_local_df(spark, rows, "split string, high_volatility int")
    assert evaluation.evaluate_majority_baseline(labels_df).collect() == [
        (len(train), len(validation), *expected)
    ]


def test_early_stopping_ignores_iterations_after_patience_is_exhausted(spark):
    losses = {
        "stalls": [5, 3, 3, 4, 1],
        "improves": [3, 2, 1],
        "stalls_at_the_end": [1, 2, 2],
    }
    rows = [
        (name, i, float(loss)) for name in losses for i, loss in enumerate(losses[name])
    ]
    curves_df = create_local_df(
        spark, rows, "model_name string, iteration int, loss double"
    )
    assert sorted(find_early_stopping_points(curves_df, patience=2).collect()) == [
        ("improves", 2, 1.0, 2, False),
        ("stalls", 1, 3.0, 3, True),
        ("stalls_at_the_end", 0, 1.0, 2, False),
    ]


def test_parses_only_valid_points_from_malformed_logs(spark, odd_dir):
    points_df = parse_fit_logs(read_table(spark, odd_dir, FIT_LOGS)).drop("run_id")
    assert sorted(points_df.collect()) == [
        (0, "RMSE", 0, 0.5),
        (0, "RMSE", 1, 0.3),
        (0, "RMSE", 2, -0.001),
        (1, "Log loss ", 0, 0.5),
        (1, "Log loss ", 6, 2.0),
        (9, "RMSE", 0, 0.5),
        (9, "RMSE", 1, 0.25),
        (19, "RMSE", 0, 1e-30),
        (19, "RMSE", 1, 2.0),
        (19, "RMSE", 8, 0.1234567890123456789),
    ]
