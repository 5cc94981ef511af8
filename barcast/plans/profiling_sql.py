"""DuckDB SQL equivalents of the profiling jobs."""

from barcast.columns import CONTINUOUS_FEATURES
from barcast.plans.features_sql import FEATURE_TABLE, WINDOW_FEATURES
from barcast.plans.inputs_sql import (
    IS_COMPLETE,
    LABELLED_HISTORY,
    SPLIT_ROWS,
    serving_rows_sql,
)
from barcast.plans.serving_sql import REQUEST_BARS

CONTINUOUS_COLUMNS = ", ".join(CONTINUOUS_FEATURES)


def summary_statistics_sql(column: str) -> str:
    """Build the SQL aggregate expressions for a column's summary statistics."""
    return f"""
    count({column}) AS value_count, avg({column}) AS mean, stddev_samp({column}) AS std,
    min({column}) AS min, quantile_cont({column}, 0.25) AS p25, quantile_cont({column}, 0.5) AS p50,
    quantile_cont({column}, 0.75) AS p75, max({column}) AS max"""


FIRST_FEATURE_ROWS = f"""
SELECT row_number() OVER (ORDER BY ticker, bar_date)::INT AS position, *
FROM ({FEATURE_TABLE}) QUALIFY position <= 10"""

RETURN_STATISTICS = f"SELECT {summary_statistics_sql('log_return')} FROM ({SPLIT_ROWS})"

RETURN_STATISTICS_BY_TICKER = f"""
SELECT ticker, {summary_statistics_sql("log_return")}, avg(high_volatility) AS high_share
FROM ({SPLIT_ROWS}) GROUP BY ticker"""

STATISTICS_BY_SPLIT = f"""
SELECT split, column_name, {summary_statistics_sql("value")}
FROM ({SPLIT_ROWS}) UNPIVOT (value FOR column_name IN ({CONTINUOUS_COLUMNS}, log_return))
GROUP BY split, column_name"""

NULL_COUNTS = f"""
WITH history AS MATERIALIZED ({LABELLED_HISTORY}),
flags AS (
    SELECT row_number() OVER () AS id, COLUMNS(*) IS NULL FROM history
    UNION ALL BY NAME SELECT NULL AS id),
cells AS (
    SELECT *, count(*) FILTER (missing) OVER (PARTITION BY id) AS gaps
    FROM flags UNPIVOT INCLUDE NULLS (missing FOR column_name IN (COLUMNS(* EXCLUDE (id)))))
SELECT column_name, count(id) AS row_count, count(*) FILTER (missing) AS null_count,
    count(*) FILTER (missing AND gaps = 1) AS only_null_count
FROM cells GROUP BY column_name"""

CLASS_BALANCE = f"""
SELECT high_volatility, count(*) AS row_count, count(*) / sum(count(*)) OVER () AS share,
    row_number() OVER (ORDER BY count(*) DESC, high_volatility)::INT AS position
FROM ({SPLIT_ROWS}) GROUP BY high_volatility"""

SERIES_COVERAGE = f"""
SELECT ticker, count(*) AS bars, min(bar_date) AS first_date, max(bar_date) AS last_date,
    (last_date - first_date + 1 - count(*))::INT AS missing_days,
    coalesce(max(next_date - bar_date - 1), 0)::INT AS longest_gap,
    count(*) FILTER ({IS_COMPLETE}) AS complete_rows,
    max(bar_date) FILTER ({IS_COMPLETE}) AS last_complete_date
FROM (SELECT *, lead(bar_date) OVER (PARTITION BY ticker ORDER BY bar_date) AS next_date
      FROM ({WINDOW_FEATURES}))
GROUP BY ticker"""

SERVING_SKEW = f"""
WITH gaps AS (
    SELECT request_id,
        {", ".join(f"abs(served.{name} - kept.{name}) AS {name}" for name in CONTINUOUS_FEATURES)}
    FROM ({serving_rows_sql(REQUEST_BARS, "request_id, ticker")}) served
    LEFT JOIN ({WINDOW_FEATURES}) kept USING (ticker, bar_date)
    UNION ALL BY NAME SELECT NULL AS request_id)
SELECT feature, count(gap) AS compared, count(request_id) - count(gap) AS unmatched,
    count(*) FILTER (gap > 1e-9) AS differing,
    avg(gap) FILTER (gap > 1e-9) AS mean_abs_diff,
    max(gap) FILTER (gap > 1e-9) AS max_abs_diff
FROM gaps UNPIVOT INCLUDE NULLS (gap FOR feature IN ({CONTINUOUS_COLUMNS}))
GROUP BY feature"""
