"""DuckDB SQL equivalents of the monitoring jobs."""

from barcast.plans.diagnostics_sql import CLASSIFICATION_METRIC_AGGS, RETURN_ERROR_AGGS
from barcast.plans.inputs_sql import SPLIT_ROWS, signal
from barcast.plans.serving_sql import SERVED_FORECASTS, SIGNAL_EXPR

FORECASTS_WITH_ACTUALS = f"""
SELECT *, (p_high_volatility > 0.5)::INT AS predicted_class
FROM ({SERVED_FORECASTS}) JOIN ({SPLIT_ROWS}) USING (ticker, bar_date)"""

RETURN_FORECASTS_WITH_ACTUALS = (
    f"FROM ({FORECASTS_WITH_ACTUALS}) WHERE predicted_log_return IS NOT NULL"
)
CLASS_FORECASTS_WITH_ACTUALS = (
    f"FROM ({FORECASTS_WITH_ACTUALS}) WHERE p_high_volatility IS NOT NULL"
)

RELEASE_ERRORS = f"""
SELECT model_version, count(*) AS pairs, {RETURN_ERROR_AGGS} FROM ({RETURN_FORECASTS_WITH_ACTUALS}) GROUP BY ALL"""

IMPROVEMENT_BY_TICKER = f"""
SELECT model_version, ticker, count(*) AS pairs,
    avg(abs(predicted_log_return - log_return)) AS mae,
    avg(abs(lag_1 - log_return)) AS naive_mae,
    (naive_mae - mae) / nullif(naive_mae, 0) * 100 AS improvement_pct
FROM ({RETURN_FORECASTS_WITH_ACTUALS}) GROUP BY model_version, ticker"""

SIGNAL_HIT_RATES = f"""
SELECT model_version, {SIGNAL_EXPR} AS signal, count(*) AS pairs,
    count(*) FILTER ({SIGNAL_EXPR} = {signal("simple_return * 100")}) AS hits,
    hits / pairs AS hit_rate,
    avg(simple_return * 100) AS mean_actual_pct
FROM ({RETURN_FORECASTS_WITH_ACTUALS}) GROUP BY model_version, signal"""

OUTCOMES_BY_RANK = f"""
SELECT rank, count(*) AS pairs, avg(predicted_change_pct) AS mean_predicted_pct,
    avg(simple_return * 100) AS mean_actual_pct, avg((simple_return > 0)::INT) AS gain_share
FROM ({RETURN_FORECASTS_WITH_ACTUALS}) GROUP BY rank"""

RELEASE_CLASSIFICATION_METRICS = f"""
SELECT model_version, count(*) AS pairs, {CLASSIFICATION_METRIC_AGGS} FROM ({CLASS_FORECASTS_WITH_ACTUALS}) GROUP BY ALL"""

CLASSIFICATION_REPORT = f"""
WITH counts AS (
    SELECT model_version, class,
        count(*) FILTER (high_volatility = class AND predicted_class = class) AS hits,
        count(*) FILTER (predicted_class = class) AS predicted,
        count(*) FILTER (high_volatility = class) AS support,
        avg((high_volatility = predicted_class)::INT) AS accuracy
    FROM (SELECT *, unnest([0, 1]) AS class FROM ({CLASS_FORECASTS_WITH_ACTUALS})) GROUP BY ALL),
classes AS (
    SELECT model_version, class::VARCHAR AS entry,
        hits / greatest(predicted, 1) AS precision,
        hits / greatest(support, 1) AS recall,
        2 * hits / greatest(predicted + support, 1) AS f1,
        support, accuracy
    FROM counts)
FROM classes
UNION ALL
SELECT model_version, 'macro avg', avg(precision), avg(recall), avg(f1), sum(support)::BIGINT,
    max(accuracy)
FROM classes GROUP BY model_version
UNION ALL
SELECT model_version, 'weighted avg', weighted_avg(precision, support),
    weighted_avg(recall, support), weighted_avg(f1, support), sum(support)::BIGINT, max(accuracy)
FROM classes GROUP BY model_version"""

CONFUSION_MATRIX = f"""
SELECT model_version, cell // 2 AS true_class, cell % 2 AS predicted_class,
    count(*) FILTER (cell = own_cell) AS pairs
FROM (SELECT model_version, 2 * high_volatility + predicted_class AS own_cell,
          unnest([0, 1, 2, 3]) AS cell
      FROM ({CLASS_FORECASTS_WITH_ACTUALS}))
GROUP BY ALL"""

WARNING_LEVELS = f"""
SELECT model_version, level_pct, count(*) AS pairs,
    count(*) FILTER (p_high_volatility > level_pct / 100) AS warned,
    count(*) FILTER (p_high_volatility > level_pct / 100 AND high_volatility = 1) AS hits,
    hits / greatest(warned, 1) AS precision,
    hits / greatest(sum(high_volatility), 1) AS recall,
    2 * hits / greatest(warned + sum(high_volatility), 1) AS f1
FROM (SELECT *, unnest(range(5, 100, 5))::INT AS level_pct FROM ({CLASS_FORECASTS_WITH_ACTUALS}))
GROUP BY model_version, level_pct"""
