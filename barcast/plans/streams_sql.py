"""DuckDB SQL for the final output tables of the streaming jobs that have no batch equivalent."""

from barcast.plans.diagnostics_sql import RETURN_ERROR_AGGS
from barcast.plans.features_sql import SAVED_LABEL
from barcast.plans.ingest_sql import LATEST_BARS, RECENT_BARS
from barcast.plans.inputs_sql import daily_features_sql, grouped_forecasts_sql
from barcast.plans.monitoring_sql import RETURN_FORECASTS_WITH_ACTUALS

CURRENT_REGIMES = f"""
SELECT ticker, bar_date, close_price, rolling_std_7, {SAVED_LABEL}
FROM ({daily_features_sql(LATEST_BARS)})
QUALIFY bar_date = max(bar_date) OVER (PARTITION BY ticker)"""

REQUEST_FORECASTS = grouped_forecasts_sql(RECENT_BARS, "request_id")

DAILY_RELEASE_ERRORS = f"""
SELECT model_version, served_at::DATE AS served_day, count(*) AS pairs, {RETURN_ERROR_AGGS},
    avg(abs(lag_1 - log_return)) AS naive_mae
FROM ({RETURN_FORECASTS_WITH_ACTUALS}) GROUP BY ALL"""
