"""DuckDB SQL reference queries for the experiment jobs."""

DECIMAL_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"

CURRENT_ENTRIES = """
FROM run_entries
QUALIFY row_number() OVER (PARTITION BY run_id, kind, entry_name
                           ORDER BY logged_at DESC, entry_id DESC) = 1"""

RUN_LISTING = f"""
WITH logged AS (
    SELECT run_id,
        list(entry_name || '=' || param_value ORDER BY entry_name)
            FILTER (kind = 'param' AND param_value IS NOT NULL) AS params,
        list(entry_name ORDER BY entry_name)
            FILTER (kind = 'metric' AND isfinite(metric_value)) AS names,
        list(metric_value ORDER BY entry_name)
            FILTER (kind = 'metric' AND isfinite(metric_value)) AS scores
    FROM ({CURRENT_ENTRIES}) GROUP BY run_id)
SELECT run_id, parent_run_id, experiment, run_name, trial, status,
    (SELECT count(*) FROM model_runs child WHERE child.parent_run_id = run.run_id) AS child_runs,
    coalesce(params, []) AS params,
    coalesce(names, []) AS metric_names,
    coalesce(scores, []) AS metric_values
FROM model_runs run LEFT JOIN logged USING (run_id)"""

SEARCH_TRIALS = f"""
WITH entries AS ({CURRENT_ENTRIES}),
searches AS (
    SELECT run_id AS search_run_id, experiment, status,
        if(run_name = 'search_regression', 'mae', 'f1') AS metric
    FROM model_runs WHERE run_name IN ('search_regression', 'search_classification')),
settings AS (
    SELECT run_id,
        max(param_value) FILTER (entry_name = 'learning_rate') AS learning_rate,
        max(param_value) FILTER (entry_name = 'depth') AS depth,
        max(param_value) FILTER (entry_name = 'iterations') AS iterations,
        max(param_value) FILTER (entry_name = 'l2_leaf_reg') AS l2_leaf_reg
    FROM entries WHERE kind = 'param' GROUP BY run_id)
SELECT s.*, t.run_id, t.trial, p.* EXCLUDE (run_id),
    if(t.status = 'FINISHED' AND isfinite(e.metric_value), e.metric_value, NULL) AS score,
    if(metric = 'mae', score, -score) AS loss
FROM searches s
LEFT JOIN model_runs t ON t.parent_run_id = s.search_run_id
LEFT JOIN entries e ON e.run_id = t.run_id AND e.kind = 'metric' AND e.entry_name = s.metric
LEFT JOIN settings p ON p.run_id = t.run_id"""

BEST_TRIALS = f"""
SELECT search_run_id, experiment, metric,
    count(*) OVER (PARTITION BY search_run_id) AS scored_trials,
    run_id AS best_run_id, trial, score AS best_score, learning_rate, depth, iterations, l2_leaf_reg
FROM ({SEARCH_TRIALS}) WHERE score IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY search_run_id
                           ORDER BY loss, trial NULLS LAST, run_id) = 1"""

SEARCH_PROGRESS = f"""
SELECT search_run_id, run_id, metric, row_number() OVER w::INT AS position, score,
    if(metric = 'mae', min(score) OVER w, max(score) OVER w) AS best_so_far,
    position = 1 OR loss < min(loss) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
        AS improved
FROM ({SEARCH_TRIALS}) WHERE score IS NOT NULL
WINDOW w AS (PARTITION BY search_run_id ORDER BY trial NULLS LAST, run_id)"""


def number(expr: str) -> str:
    """Return SQL that casts ``expr`` to DOUBLE if it is a plain decimal string, else NULL."""
    return f"if(regexp_full_match({expr}, ' *{DECIMAL_PATTERN} *'), try_cast({expr} AS DOUBLE), NULL)"


SEARCH_AUDIT = f"""
SELECT search_run_id, status, count(run_id) AS trials, count(score) AS scored_trials,
    greatest(15 - count(score), 0) AS trials_left,
    count(run_id) - count(*) FILTER (
        {number("learning_rate")} BETWEEN 0.01 AND 0.3
        AND {number("depth")} BETWEEN 4 AND 10 AND {number("depth")} % 1 = 0
        AND {number("iterations")} BETWEEN 100 AND 1000 AND {number("iterations")} % 1 = 0
        AND {number("l2_leaf_reg")} BETWEEN 1 AND 10) AS out_of_space
FROM ({SEARCH_TRIALS}) GROUP BY search_run_id, status"""

LEARNING_CURVES = rf"""
WITH tsv_logs AS (
    SELECT log_id, run_id, regexp_split_to_array(body, '\r?\n')[:-2] AS lines
    FROM fit_logs WHERE log_format = 'tsv'),
tsv_lines AS (
    SELECT log_id, run_id, regexp_extract(lines[1], '^iter\t([^\t]+)$', 1) AS metric,
        unnest(lines) AS line, unnest(range(len(lines))) AS place
    FROM tsv_logs),
json_logs AS MATERIALIZED (
    SELECT log_id, run_id, body FROM fit_logs WHERE log_format = 'json' AND json_valid(body)),
json_points AS (
    SELECT log_id, run_id, body ->> '$.meta.learn_metrics[0].name' AS metric,
        unnest(body -> '$.iterations[*]') AS point,
        unnest(range(json_array_length(body, '$.iterations')::INT)) AS place
    FROM json_logs),
points AS (
    SELECT log_id, run_id, metric, place,
        try_cast(split_part(line, chr(9), 1) AS DOUBLE) AS step,
        try_cast(split_part(line, chr(9), 2) AS DOUBLE) AS loss
    FROM tsv_lines WHERE regexp_full_match(line, '[0-9]+\t{DECIMAL_PATTERN}')
    UNION ALL
    SELECT log_id, run_id, metric, place,
        try_cast((point -> '$.iteration')::VARCHAR AS DOUBLE),
        try_cast((point -> '$.learn[0]')::VARCHAR AS DOUBLE)
    FROM json_points)
SELECT log_id, run_id, metric, step::INT AS iteration, arg_max(loss, place) AS loss
FROM points WHERE metric <> '' AND step = try_cast(step AS INT) AND isfinite(loss)
GROUP BY ALL"""
