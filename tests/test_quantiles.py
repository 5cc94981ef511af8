import math

import numpy as np
import pytest

from barcast.operators.quantiles import CELLS_PER_SPLIT, exact_quantiles
from barcast.plans import features, inputs_sql, profiling
from barcast.sources.schemas import double_columns_ddl
from barcast.sources.scratch import create_local_df
from tests.support import run_sql

PROBABILITIES = [0, 0.25, 0.5, 0.75, 0.999, 1]


def test_interpolates_and_skips_missing_values(spark):
    rows = [(value, None) for value in (1.0, 2.0, 3.0, 4.0, None, math.nan, math.inf)]
    result = exact_quantiles(
        create_local_df(spark, rows, "some double, none double"), [0.75]
    )
    assert result == {"some": (4, [3.25]), "none": (0, [None])}


@pytest.mark.parametrize("cells_per_split", [4, CELLS_PER_SPLIT])
def test_matches_numpy_regardless_of_pass_count(spark, cells_per_split):
    rng = np.random.default_rng(0)
    size = 3000
    columns = {
        "normal": rng.normal(0, 1, size),
        "narrow": 1 + rng.integers(0, 500, size) * 2.0**-52,
        "mostly_zero": np.where(rng.random(size) < 0.7, -0.0, rng.normal(0, 1, size)),
        "extreme": rng.choice([-1, 1], size) * 10.0 ** rng.uniform(-320, 307, size),
        "constant": np.full(size, -7.5),
    }
    df = create_local_df(
        spark,
        np.column_stack(list(columns.values())).tolist(),
        double_columns_ddl(columns),
    )
    result = exact_quantiles(df, PROBABILITIES, cells_per_split)
    for name, values in columns.items():
        assert result[name].count == size
        assert result[name].values == pytest.approx(
            np.quantile(values, PROBABILITIES), rel=1e-15, abs=0
        )


def assert_within_rank_error(estimate, values, probability, relative_error):
    sorted_values, n = sorted(values), len(values)
    min_rank = max(math.floor((probability - relative_error) * n), 1)
    max_rank = min(math.ceil((probability + relative_error) * n) + 1, n)
    assert sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_threshold(spark, data_dir):
    history = run_sql(data_dir, inputs_sql.HISTORY_FEATURES)
    values = history["rolling_std_7"].drop_null().to_numpy()
    [row] = features.volatility_threshold_approx(spark, data_dir).collect()
    assert row.value_count == len(values)
    assert row.above_count == (values > row.volatility_threshold + 1e-15).sum()
    assert_within_rank_error(row.volatility_threshold, values, 0.75, 0.001)


def test_approx_threshold_history(spark, data_dir):
    features_pdf = (
        features.window_features(spark, data_dir)
        .dropna(subset=["rolling_std_7"])
        .toPandas()
    )
    months = features_pdf.bar_date.map(lambda day: day.replace(day=1))
    history = features.threshold_history_approx(spark, data_dir).collect()
    assert sorted(row.month_start for row in history) == sorted(set(months))
    for row in history:
        values_to_date = features_pdf.rolling_std_7[months <= row.month_start]
        assert row.value_count == len(values_to_date)
        assert_within_rank_error(row.volatility_threshold, values_to_date, 0.75, 0.01)


def test_approx_intraday_quartiles(spark, data_dir):
    df = features.intraday_features(spark, data_dir)
    returns = df.select("ticker", "log_return").dropna().toPandas()
    summary = profiling.describe_returns_approx(spark, data_dir).collect()
    assert sorted(row.ticker for row in summary) == sorted(set(returns.ticker))
    for row in summary:
        values = returns.log_return[returns.ticker == row.ticker]
        expected = (
            len(values),
            values.mean(),
            values.std(),
            values.min(),
            values.max(),
        )
        assert (row.value_count, row.mean, row.std, row.min, row.max) == pytest.approx(
            expected
        )
        for estimate, probability in ((row.p25, 0.25), (row.p50, 0.5), (row.p75, 0.75)):
            assert_within_rank_error(estimate, values, probability, 0.01)


def test_approx_quantiles_on_empty_input(spark, empty_dir):
    assert features.volatility_threshold_approx(spark, empty_dir).collect() == [
        (None, 0, 0)
    ]
    assert features.threshold_history_approx(spark, empty_dir).isEmpty()
    assert profiling.describe_returns_approx(spark, empty_dir).isEmpty()
