"""DuckDB SQL reference queries for the model diagnostics jobs."""

from barcast.models.tasks import TASKS
from barcast.plans.inputs_sql import SPLIT_ROWS, scored_rows_sql, staged_scores_sql

RETURN_ERROR_AGGS = """
    avg(abs(predicted_log_return - log_return)) AS mae,
    sqrt(avg((predicted_log_return - log_return) ^ 2)) AS rmse"""

CLASSIFICATION_METRIC_AGGS = """
    avg((predicted_class = high_volatility)::INT) AS accuracy,
    coalesce(2 * count(*) FILTER (predicted_class = 1 AND high_volatility = 1)
             / nullif(2 * count(*) FILTER (predicted_class = 1 AND high_volatility = 1)
                      + count(*) FILTER (predicted_class <> high_volatility), 0), 0) AS f1"""

RETURN_SCORES = f"""
SELECT ticker, bar_date, split, log_return, predicted_log_return, predicted_change_pct
FROM ({scored_rows_sql(SPLIT_ROWS)})"""

VOLATILITY_SCORES = f"""
SELECT ticker, bar_date, split, high_volatility, p_high_volatility, predicted_class
FROM ({scored_rows_sql(SPLIT_ROWS)})"""

SAVED_MODEL_METRICS = f"""
SELECT split, count(*) AS row_count, {RETURN_ERROR_AGGS}, {CLASSIFICATION_METRIC_AGGS}
FROM ({scored_rows_sql(SPLIT_ROWS)}) GROUP BY split"""

PERSISTENCE_BASELINE = f"""
SELECT count(*) AS validation_rows, avg(abs(log_return - lag_1)) AS naive_mae
FROM ({SPLIT_ROWS}) WHERE split = 'validation'"""

MAJORITY_BASELINE = f"""
WITH features AS MATERIALIZED ({SPLIT_ROWS}),
train AS (
    SELECT count(*) AS train_rows, coalesce(avg(high_volatility) > 0.5, false)::INT AS majority
    FROM features WHERE split = 'train'),
validation AS (
    SELECT count(*) AS validation_rows, {CLASSIFICATION_METRIC_AGGS}
    FROM (SELECT *, (SELECT majority FROM train) AS predicted_class FROM features)
    WHERE split = 'validation')
SELECT train_rows, validation_rows, majority AS majority_class, accuracy AS naive_acc,
    if(validation_rows > 0, f1, NULL) AS naive_f1
FROM train POSITIONAL JOIN validation"""

MODEL_FEATURES = " UNION ALL ".join(
    f"SELECT '{task.name}' AS model_name, unnest({list(task.features)}) AS feature"
    for task in TASKS
)

SPLIT_IMPORTANCE = f"""
WITH leaves AS (
    SELECT model_name, tree_no, splits, unnest(range(len(leaf_values))) AS leaf,
        unnest(leaf_values) AS value, unnest(leaf_weights)::DOUBLE AS weight
    FROM model_trees),
gains AS (
    SELECT model_name, a.splits[log2(b.leaf - a.leaf)::INT + 1].feature AS feature,
        sum(a.weight * b.weight / (a.weight + b.weight) * (a.value - b.value) ^ 2) AS gain
    FROM leaves a JOIN leaves b USING (model_name, tree_no)
    WHERE a.leaf < b.leaf AND bit_count(xor(a.leaf, b.leaf)) = 1 AND a.weight + b.weight > 0
    GROUP BY ALL)
SELECT *, row_number() OVER (PARTITION BY model_name ORDER BY importance DESC, feature)::INT AS rank
FROM (
    SELECT model_name, feature,
        coalesce(100 * gain / nullif(sum(gain) OVER (PARTITION BY model_name), 0), 0) AS importance
    FROM ({MODEL_FEATURES}) LEFT JOIN gains USING (model_name, feature))"""

LOSS_CURVES = f"""
SELECT model_name, split, tree_no AS iteration,
    if(model_name = 'regressor',
       sqrt(avg((score - log_return) ^ 2)),
       avg(ln(1 + exp(if(high_volatility = 1, -score, score))))) AS loss
FROM ({staged_scores_sql(SPLIT_ROWS, "ticker, bar_date")}) JOIN ({SPLIT_ROWS}) USING (ticker, bar_date)
GROUP BY model_name, split, tree_no"""

RMSE_CURVE = f"""
SELECT split, iteration, loss AS rmse FROM ({LOSS_CURVES}) WHERE model_name = 'regressor'"""

LOGLOSS_CURVE = f"""
SELECT split, iteration, loss AS logloss FROM ({LOSS_CURVES}) WHERE model_name = 'classifier'"""

STOPPING_POINTS = f"""
SELECT model_name, best_iteration, best_loss, iteration AS stop_iteration, stopped_early
FROM (
    SELECT *, arg_min(iteration, (loss, iteration)) OVER so_far AS best_iteration,
        min(loss) OVER so_far AS best_loss,
        iteration < max(iteration) OVER (PARTITION BY model_name) AS stopped_early
    FROM ({LOSS_CURVES}) WHERE split = 'validation'
    WINDOW so_far AS (PARTITION BY model_name ORDER BY iteration))
WHERE iteration = best_iteration + 10 OR NOT stopped_early
QUALIFY iteration = min(iteration) OVER (PARTITION BY model_name)"""
