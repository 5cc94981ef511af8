import random
from itertools import groupby

import pytest

from barcast.operators.ordered import (
    SLICE_COLUMN,
    SMALL_GROUP_SETTING,
    assign_range_slices,
    with_running_aggregates,
    measure_groups,
    with_row_number,
    running_count,
    running_min,
    compute_slice_count,
)
from barcast.sources.scratch import create_local_df
from tests.support import session_settings

DDL = "key string, tie int, id int, value double"


@pytest.fixture(scope="module")
def rows():
    """Return skewed rows with a hot key, a hot null key and many small groups.

    Most rows tie on the leading sort column.
    """
    rng = random.Random(0)
    keys = ["hot"] * 600 + [None] * 300 + [f"k{n % 40}" for n in range(200)]
    return [
        (key, int(rng.random() < 0.05), n, rng.random()) for n, key in enumerate(keys)
    ]


@pytest.mark.parametrize("slices", [1, 2, 37])
def test_running_aggregates_match_python_reference(spark, rows, slices):
    expected = {}
    for _, group in groupby(
        sorted(rows, key=lambda r: (str(r[0]), *r[1:])), lambda r: r[0]
    ):
        preceding = []
        for _, _, row_id, value in group:
            expected[row_id] = (len(preceding) or None, min(preceding, default=None))
            preceding.append(value)
    aggs = {"before": running_count(), "least": running_min("value")}
    result = with_running_aggregates(
        create_local_df(spark, rows, DDL), ["key"], ["tie", "id"], aggs, slices
    )
    assert result.columns == ["key", "tie", "id", "value", "before", "least"]
    assert sorted((r.id, (r.before, r.least)) for r in result.collect()) == sorted(
        expected.items()
    )


@pytest.mark.parametrize("coalesce", ["true", "false"])
def test_row_number_without_partition_keys(spark, rows, coalesce):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": coalesce}
    ):
        numbered = with_row_number(
            create_local_df(spark, rows[::-1], DDL), [], ["id"], "place"
        ).collect()
    assert sorted((row.id, row.place) for row in numbered) == [
        (n, n + 1) for n in range(len(rows))
    ]


def test_only_skewed_groups_are_sliced(spark, rows):
    df = create_local_df(spark, rows, DDL)
    assert compute_slice_count(df, ["key"]) == 1
    with session_settings(spark, {SMALL_GROUP_SETTING: "3"}):
        assert compute_slice_count(df.filter("key LIKE 'k%'"), ["key"]) == 1
        assert compute_slice_count(df.filter("false"), ["key"]) == 1
        slices = compute_slice_count(df, ["key"])
    slice_sizes = (
        assign_range_slices(df, ["key"], ["tie", "id"], slices)
        .groupBy("key", SLICE_COLUMN)
        .count()
    )
    assert max(row["count"] for row in slice_sizes.collect()) < len(rows) / 10


def test_measure_groups_detects_oversized_series_or_days(spark):
    short_series_df = spark.range(400).selectExpr("id DIV 2 AS ticker")
    long_series_df = spark.range(400).selectExpr("id % 2 AS ticker")
    with session_settings(spark, {SMALL_GROUP_SETTING: "100"}):
        assert measure_groups(short_series_df, ["ticker"]) == (400, 1, 4)
        assert measure_groups(long_series_df, ["ticker"]) == (400, 4, 1)
        assert measure_groups(long_series_df.filter("false"), ["ticker"]) == (0, 1, 1)
