"""DuckDB SQL equivalents of the feature jobs."""

from barcast.columns import NUMERIC_FEATURES
from barcast.plans.ingest_sql import HAS_PRICE, MERGED_BARS
from barcast.plans.inputs_sql import (
    CLEAN_BARS,
    CLEAN_VALUES,
    HISTORY_FEATURES,
    IS_COMPLETE,
    NOT_EMPTY,
    SPLIT_EXPR,
    SPLIT_ROWS,
    daily_features_sql,
    positive_closes_sql,
    return_features_sql,
)

INPUT_COLUMNS = ", ".join(NUMERIC_FEATURES)
SAVED_THRESHOLD = "(SELECT max(saved_threshold) FROM saved_models)"
SAVED_LABEL = (
    f"coalesce(rolling_std_7 > {SAVED_THRESHOLD}, false)::INT AS high_volatility"
)

WINDOW_FEATURES = daily_features_sql(f"FROM ({CLEAN_BARS}) WHERE {NOT_EMPTY}")

FILLED_CLOSES = f"""
SELECT ticker, bar_date,
    last_value(if({HAS_PRICE}, close_price, NULL) IGNORE NULLS)
        OVER (PARTITION BY ticker ORDER BY bar_date) AS filled_close,
    filled_close IS NOT NULL AND NOT coalesce({HAS_PRICE}, false) AS was_filled
FROM ({CLEAN_BARS})"""

FILLED_FEATURES = return_features_sql(
    FILLED_CLOSES, "ticker", "bar_date", "filled_close"
)

INTRADAY_CLOSES = f"""
SELECT DISTINCT ticker, bar_time, close_price
FROM (SELECT ticker, bar_time, {CLEAN_VALUES} FROM intraday_bars) WHERE {NOT_EMPTY}"""

INTRADAY_FEATURES = return_features_sql(
    positive_closes_sql(INTRADAY_CLOSES), "ticker", "bar_time"
)

FEATURE_TABLE = f"SELECT * EXCLUDE (split) FROM ({SPLIT_ROWS})"

REFRESHED_FEATURES = f"""
SELECT fresh.*, {SAVED_LABEL}, stale.ticker IS NULL AS is_new
FROM ({daily_features_sql(f"SELECT * EXCLUDE (action) FROM ({MERGED_BARS}) WHERE {NOT_EMPTY}")}) fresh
LEFT JOIN (SELECT ticker, bar_date FROM ({WINDOW_FEATURES}) WHERE {IS_COMPLETE}) stale
    USING (ticker, bar_date)
WHERE {IS_COMPLETE}"""

LATEST_FEATURES = f"""
SELECT ticker, bar_date, {INPUT_COLUMNS}, high_volatility FROM ({SPLIT_ROWS})
QUALIFY bar_date = max(bar_date) OVER (PARTITION BY ticker)"""

SAVED_THRESHOLD_LABELS = f"""
SELECT ticker, bar_date, rolling_std_7, {SAVED_THRESHOLD} AS saved_threshold, {SAVED_LABEL}
FROM ({WINDOW_FEATURES})"""

VOLATILITY_THRESHOLD = f"""
SELECT quantile_cont(rolling_std_7, 0.75) AS volatility_threshold,
    count(rolling_std_7) AS value_count
FROM ({HISTORY_FEATURES})"""

THRESHOLD_LEAKAGE = f"""
WITH history AS MATERIALIZED (SELECT *, {SPLIT_EXPR} AS split FROM ({HISTORY_FEATURES})),
labelled AS (
    SELECT split,
        (SELECT quantile_cont(rolling_std_7, 0.75) FROM history) AS threshold_all,
        (SELECT quantile_cont(rolling_std_7, 0.75) FROM history WHERE split = 'train')
            AS threshold_train,
        rolling_std_7
    FROM history WHERE {IS_COMPLETE})
SELECT split, threshold_all, threshold_train,
    count(*) AS row_count,
    count(*) FILTER (rolling_std_7 > threshold_all) AS high_all,
    count(*) FILTER (rolling_std_7 > threshold_train) AS high_train,
    abs(high_all - high_train) AS flipped
FROM labelled GROUP BY split, threshold_all, threshold_train"""

VOLATILITY_SPELLS = f"""
SELECT ticker, min(bar_date) AS start_date, max(bar_date) AS end_date, count(*) AS row_count,
    max(rolling_std_7) AS peak_std, sum(log_return) AS total_log_return,
    max(bar_date) = max(last_date) AS is_open
FROM (
    SELECT *, max(bar_date) OVER (PARTITION BY ticker) AS last_date,
        row_number() OVER (PARTITION BY ticker ORDER BY bar_date)
        - row_number() OVER (PARTITION BY ticker, high_volatility ORDER BY bar_date) AS spell
    FROM ({SPLIT_ROWS}))
WHERE high_volatility = 1 GROUP BY ticker, spell"""

REGRESSION_DATASET = (
    f"SELECT ticker, bar_date, split, {INPUT_COLUMNS}, log_return FROM ({SPLIT_ROWS})"
)

CLASSIFICATION_DATASET = f"""
SELECT * EXCLUDE (rolling_std_7)
FROM (SELECT ticker, bar_date, split, {INPUT_COLUMNS}, high_volatility FROM ({SPLIT_ROWS}))"""

NEXT_DAY_DATASET = f"""
WITH features AS MATERIALIZED ({SPLIT_ROWS})
SELECT ticker, bar_date, target_date, split, {INPUT_COLUMNS}, next_log_return, next_high_volatility
FROM features
JOIN (SELECT ticker, bar_date - 1 AS bar_date, bar_date AS target_date, split,
          log_return AS next_log_return, high_volatility AS next_high_volatility
      FROM features) USING (ticker, bar_date, split)"""

TICKER_CATEGORIES = f"""
WITH features AS MATERIALIZED ({SPLIT_ROWS}),
train AS (FROM features WHERE split = 'train'),
seen AS (
    SELECT ticker, row_number() OVER (ORDER BY ticker) - 1 AS place, count(*) AS size,
        avg(log_return) AS mean, avg(high_volatility) AS rate
    FROM train GROUP BY ticker)
SELECT ticker,
    coalesce(place, (SELECT count(*) FROM seen))::INT AS ticker_index,
    coalesce(size, 0) AS train_rows,
    coalesce(mean, (SELECT avg(log_return) FROM train)) AS mean_log_return,
    coalesce(rate, (SELECT avg(high_volatility) FROM train)) AS high_rate
FROM (SELECT DISTINCT ticker FROM features) LEFT JOIN seen USING (ticker)"""
