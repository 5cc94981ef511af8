"""Shared DuckDB SQL for cleaning bars, computing features and scoring with the saved models."""

from barcast.columns import BAR_VALUES, NUMERIC_FEATURES, WINDOW_FEATURES

VALUE_COLUMNS = ", ".join(BAR_VALUES)
CLEAN_VALUES = ", ".join(
    f"if(isfinite({name}), {name}, NULL) AS {name}" for name in BAR_VALUES
)
NOT_EMPTY = f"coalesce({VALUE_COLUMNS}) IS NOT NULL"
IS_COMPLETE = " AND ".join(
    f"{name} IS NOT NULL" for name in (*BAR_VALUES, *WINDOW_FEATURES)
)
SPLIT_EXPR = "if(bar_date < DATE '2025-06-01', 'train', 'validation')"
IN_HISTORY = "bar_date BETWEEN DATE '2023-01-01' AND DATE '2025-12-31'"
RANK_ORDER = (
    "predicted_change_pct DESC NULLS LAST, p_high_volatility NULLS LAST, ticker"
)


def return_features_sql(
    source_sql: str, partition_by: str, order_by: str, close_col: str = "close_price"
) -> str:
    """Build a query that adds window features from closes, which must be positive or null."""
    window = f"w AS (PARTITION BY {partition_by} ORDER BY {order_by})"
    return f"""
    SELECT *,
        lag(log_return, 1) OVER w AS lag_1,
        lag(log_return, 7) OVER w AS lag_7,
        lag(log_return, 14) OVER w AS lag_14,
        if(count(log_return) OVER week = 7, avg(log_return) OVER week, NULL) AS rolling_mean_7,
        if(count(log_return) OVER week = 7, stddev(log_return) OVER week, NULL) AS rolling_std_7,
        lag({close_col}, 1) OVER w / lag({close_col}, 8) OVER w - 1 AS price_change_pct
    FROM (
        SELECT *, ln(1 + simple_return) AS log_return
        FROM (SELECT *, {close_col} / lag({close_col}) OVER w - 1 AS simple_return
              FROM ({source_sql}) WINDOW {window}))
    WINDOW {window}, week AS (w ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)"""


def positive_closes_sql(bars_sql: str) -> str:
    """Build a query that replaces non-positive closes with null."""
    return f"SELECT * REPLACE (if(close_price > 0, close_price, NULL) AS close_price) FROM ({bars_sql})"


def daily_features_sql(bars_sql: str, partition_by: str = "ticker") -> str:
    """Build a query that adds all features to already cleaned and deduplicated daily bars."""
    return f"""
    SELECT *, (isodow(bar_date) - 1)::INT AS day_of_week, month(bar_date)::INT AS month
    FROM ({return_features_sql(positive_closes_sql(bars_sql), partition_by, "bar_date")})"""


def serving_rows_sql(bars_sql: str, partition_by: str = "ticker") -> str:
    """Build a query for the latest complete feature row of each series."""
    return f"""
    SELECT * FROM ({daily_features_sql(bars_sql, partition_by)}) WHERE {IS_COMPLETE}
    QUALIFY bar_date = max(bar_date) OVER (PARTITION BY {partition_by})"""


def leaf_values_sql(source_sql: str, keys: str) -> str:
    """Build a query for the leaf ``value`` per row, model and tree, as a decimal for exact sums."""
    split_cases = " ".join(
        f"WHEN '{name}' THEN r.{name} > s.border" for name in NUMERIC_FEATURES
    )
    return f"""
    SELECT {keys}, model_name, tree_no,
        leaf_values[1 + list_sum(list_transform(splits, lambda s, level: if(
            CASE s.feature {split_cases} ELSE list_contains(s.tickers, r.ticker) END,
            1 << (level - 1), 0)))::INT]::DECIMAL(38, 30) AS value
    FROM ({source_sql}) r, model_trees"""


def staged_scores_sql(source_sql: str, keys: str) -> str:
    """Build a query for the cumulative raw ``score`` after each tree, per row and saved model."""
    return f"""
    SELECT {keys}, model_name, tree_no,
        bias + sum(value) OVER (PARTITION BY {keys}, model_name ORDER BY tree_no) AS score
    FROM ({leaf_values_sql(source_sql, keys)}) JOIN saved_models USING (model_name)"""


def scored_rows_sql(source_sql: str, keys: str = "ticker, bar_date") -> str:
    """Build a query that adds predictions from both saved models."""
    return f"""
    WITH inputs AS MATERIALIZED ({source_sql}),
    scores AS (
        SELECT {keys}, model_name, bias + sum(value) AS score
        FROM ({leaf_values_sql("FROM inputs", keys)}) JOIN saved_models USING (model_name)
        GROUP BY {keys}, model_name, bias)
    SELECT *,
        (exp(predicted_log_return) - 1) * 100 AS predicted_change_pct,
        1 / (1 + exp(-log_odds)) AS p_high_volatility,
        (log_odds > 0)::INT AS predicted_class
    FROM inputs JOIN (
        SELECT {keys},
            max(score) FILTER (model_name = 'regressor') AS predicted_log_return,
            max(score) FILTER (model_name = 'classifier') AS log_odds
        FROM scores GROUP BY ALL) USING ({keys})"""


def grouped_forecasts_sql(bars_sql: str, group_by: str) -> str:
    """Build a query for the ranked forecast of each group of bars."""
    series_keys = f"{group_by}, ticker"
    return f"""
    SELECT {series_keys}, bar_date, predicted_change_pct, p_high_volatility,
        row_number() OVER (PARTITION BY {group_by} ORDER BY {RANK_ORDER})::INT AS rank
    FROM ({scored_rows_sql(serving_rows_sql(bars_sql, series_keys), series_keys)})"""


def signal(change_pct: str) -> str:
    """Build a CASE expression that classifies a percentage change as up, down or flat."""
    return f"CASE WHEN {change_pct} > 0.1 THEN 'up' WHEN {change_pct} < -0.1 THEN 'down' ELSE 'flat' END"


CLEAN_BARS = f"SELECT DISTINCT ticker, bar_date, {CLEAN_VALUES} FROM daily_bars"

HISTORY_FEATURES = daily_features_sql(
    f"FROM ({CLEAN_BARS}) WHERE {IN_HISTORY} AND {NOT_EMPTY}"
)

LABELLED_HISTORY = f"""
WITH history AS MATERIALIZED ({HISTORY_FEATURES})
SELECT *, coalesce(rolling_std_7 > (SELECT quantile_cont(rolling_std_7, 0.75) FROM history),
                   false)::INT AS high_volatility
FROM history"""

SPLIT_ROWS = (
    f"SELECT *, {SPLIT_EXPR} AS split FROM ({LABELLED_HISTORY}) WHERE {IS_COMPLETE}"
)
