"""DuckDB SQL equivalents of the serving jobs."""

from barcast.functions.signals import (
    FAILURE_REPLY,
    MARKERS,
    REPORT_HEADER,
    WARNING_MARK,
)
from barcast.plans.ingest_sql import LONG_BARS_WITH_EMPTY
from barcast.plans.inputs_sql import (
    CLEAN_BARS,
    CLEAN_VALUES,
    RANK_ORDER,
    SPLIT_ROWS,
    grouped_forecasts_sql,
    scored_rows_sql,
    serving_rows_sql,
    signal,
)

SIGNAL_EXPR = signal("predicted_change_pct")
WARNING_EXPR = "coalesce(p_high_volatility > 0.6, false)"
REPORT_LINE_EXPR = f"""printf('%s %s %+.2f%%   probability of high vol: %.0f%%%s',
    CASE {SIGNAL_EXPR} {" ".join(f"WHEN '{name}' THEN '{marker}'" for name, marker in MARKERS.items())} END,
    ticker, predicted_change_pct, round_even(p_high_volatility * 100, 0),
    if({WARNING_EXPR}, '{WARNING_MARK}', ''))"""
REPORT_BODY_EXPR = (
    f"coalesce(string_agg({REPORT_LINE_EXPR} || chr(10), '' ORDER BY rank), '')"
)

RECENT_BARS = f"FROM ({CLEAN_BARS}) WHERE bar_date BETWEEN DATE '2025-11-17' AND DATE '2026-01-15'"

RANKED_FORECAST = f"""
SELECT ticker, bar_date, predicted_change_pct, p_high_volatility,
    row_number() OVER (ORDER BY {RANK_ORDER})::INT AS rank
FROM ({scored_rows_sql(serving_rows_sql(RECENT_BARS))})"""

FORECAST_PAGES = f"""
SELECT page, count(*)::INT AS line_count,
    if(page = 1, '{REPORT_HEADER}', '') || {REPORT_BODY_EXPR} AS text
FROM (SELECT *, ceil(rank / 20)::INT AS page FROM ({RANKED_FORECAST})) GROUP BY page"""

DOWNLOAD_FORECASTS = grouped_forecasts_sql(LONG_BARS_WITH_EMPTY, "download_id")

REQUEST_BARS = f"""
SELECT request_id, ticker, bar_date, {CLEAN_VALUES}
FROM bar_feed SEMI JOIN forecast_requests USING (request_id)
WHERE ticker IS NOT NULL AND bar_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY request_id, ticker, bar_date
                           ORDER BY fetched_at DESC, feed_id DESC) = 1"""

REPLIES = f"""
SELECT request_id, chat_id, count(ticker)::INT AS ticker_count,
    if(count(ticker) = 0, '{FAILURE_REPLY}', '{REPORT_HEADER}' || {REPORT_BODY_EXPR}) AS reply
FROM (SELECT DISTINCT request_id, chat_id FROM forecast_requests)
LEFT JOIN ({grouped_forecasts_sql(REQUEST_BARS, "request_id")}) USING (request_id)
GROUP BY request_id, chat_id"""

PAST_FORECASTS = f"""
SELECT bar_date, ticker, predicted_change_pct, p_high_volatility,
    row_number() OVER (PARTITION BY bar_date ORDER BY {RANK_ORDER})::INT AS rank,
    {SIGNAL_EXPR} AS signal, {WARNING_EXPR} AS warning
FROM ({scored_rows_sql(SPLIT_ROWS)})"""

SERVED_FORECASTS = f"""
SELECT *, row_number() OVER (PARTITION BY batch_id ORDER BY {RANK_ORDER})::INT AS rank
FROM (
    SELECT *, (exp(predicted_log_return) - 1) * 100 AS predicted_change_pct
    FROM (
        SELECT DISTINCT * REPLACE (
            if(isfinite(predicted_log_return), predicted_log_return, NULL) AS predicted_log_return,
            if(isfinite(p_high_volatility), p_high_volatility, NULL) AS p_high_volatility)
        FROM served_scores))"""

BATCH_RANKINGS = f"""
SELECT batch_id, ticker, bar_date, predicted_change_pct, p_high_volatility, rank
FROM ({SERVED_FORECASTS})"""

BATCH_SIGNALS = f"""
SELECT batch_id, ticker, {SIGNAL_EXPR} AS signal, {WARNING_EXPR} AS warning, {REPORT_LINE_EXPR} AS line
FROM ({SERVED_FORECASTS})"""

BATCH_REPORTS = f"""
SELECT batch_id, count({REPORT_LINE_EXPR})::INT AS line_count, '{REPORT_HEADER}' || {REPORT_BODY_EXPR} AS report
FROM ({SERVED_FORECASTS}) GROUP BY batch_id"""

BATCH_REPORT_PAGES = f"""
SELECT batch_id, page, count({REPORT_LINE_EXPR})::INT AS line_count,
    if(page = 1, '{REPORT_HEADER}', '') || {REPORT_BODY_EXPR} AS text
FROM (
    SELECT *, count({REPORT_LINE_EXPR}) OVER (PARTITION BY batch_id ORDER BY rank) AS place,
        if({REPORT_LINE_EXPR} IS NULL, 1, ceil(place / 20))::INT AS page
    FROM ({SERVED_FORECASTS}))
GROUP BY batch_id, page"""
