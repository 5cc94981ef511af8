"""DuckDB SQL equivalents of the ingest jobs."""

from barcast.columns import BAR_VALUES
from barcast.plans.inputs_sql import (
    CLEAN_BARS,
    CLEAN_VALUES,
    IN_HISTORY,
    NOT_EMPTY,
    VALUE_COLUMNS,
)

HAS_PRICE = "isfinite(close_price) AND close_price > 0"

REQUESTED_HISTORY = f"""
FROM ({CLEAN_BARS})
WHERE {IN_HISTORY} AND ticker IN (SELECT unnest(tickers) FROM forecast_requests)"""

RECENT_BARS = f"""
SELECT request_id, as_of, ticker, bar_date, {VALUE_COLUMNS}
FROM (SELECT DISTINCT request_id, requested_at::DATE AS as_of, unnest(tickers) AS ticker
      FROM forecast_requests)
JOIN ({CLEAN_BARS}) USING (ticker)
WHERE bar_date BETWEEN as_of - 59 AND as_of"""

FIRST_WIDE_ROWS = """
SELECT row_number() OVER (ORDER BY download_id, bar_date)::INT AS position, *
FROM (SELECT DISTINCT * FROM wide_bars) QUALIFY position <= 5"""

LONG_BARS_WITH_EMPTY = f"""
WITH cells AS (
    SELECT download_id, bar_date, value, split_part(name, '_', 1) AS field,
        upper(replace(substr(name, strpos(name, '_') + 1), '_', '-')) AS ticker
    FROM wide_bars
    UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS('^(close|volume|open|high|low)_'))))
SELECT download_id, ticker, bar_date, {CLEAN_VALUES}
FROM (
    SELECT download_id, ticker, bar_date,
        max(value) FILTER (field = 'close') AS close_price,
        max(value) FILTER (field = 'volume') AS volume,
        max(value) FILTER (field = 'open') AS open_price,
        max(value) FILTER (field = 'high') AS high_price,
        max(value) FILTER (field = 'low') AS low_price
    FROM cells GROUP BY ALL)"""

LONG_BARS = f"FROM ({LONG_BARS_WITH_EMPTY}) WHERE {NOT_EMPTY}"

LATEST_WIDE_BARS = f"""
SELECT ticker, bar_date, {VALUE_COLUMNS}
FROM ({LONG_BARS})
JOIN (SELECT DISTINCT download_id, bar_date, fetched_at FROM wide_bars)
    USING (download_id, bar_date)
WHERE bar_date < fetched_at::DATE
WINDOW newest_first AS (PARTITION BY ticker, bar_date ORDER BY fetched_at DESC, download_id DESC)
QUALIFY rank() OVER newest_first = 1"""

FEED_VALIDATION_RESULTS = f"""
SELECT feed_id, request_id, count(*) AS copies,
    CASE WHEN ticker IS NULL OR bar_date IS NULL THEN 'no_key'
         WHEN bar_date > fetched_at::DATE THEN 'future'
         WHEN NOT {NOT_EMPTY} THEN 'empty'
         WHEN close_price IS NULL OR close_price <= 0 THEN 'bad_close'
         WHEN bar_date = fetched_at::DATE THEN 'unfinished'
         WHEN {" OR ".join(f"{name} IS NULL" for name in BAR_VALUES)} THEN 'incomplete'
         WHEN high_price < low_price OR volume < 0 THEN 'bad_range'
         ELSE 'ok' END AS verdict
FROM (SELECT * REPLACE ({CLEAN_VALUES}) FROM bar_feed) GROUP BY ALL"""

CLOSE_REVISIONS = f"""
SELECT ticker, bar_date,
    count(*) AS deliveries,
    count(DISTINCT close_price) AS distinct_closes,
    count(*) FILTER (close_price <> previous) AS changes,
    first(close_price ORDER BY fetched_at, feed_id) AS first_close,
    last(close_price ORDER BY fetched_at, feed_id) AS last_close,
    last_close / first_close - 1 AS revision
FROM (
    SELECT *, lag(close_price) OVER (PARTITION BY ticker, bar_date
                                     ORDER BY fetched_at, feed_id) AS previous
    FROM (SELECT DISTINCT * FROM bar_feed)
    WHERE ticker IS NOT NULL AND bar_date IS NOT NULL AND {HAS_PRICE})
GROUP BY ticker, bar_date"""

DOWNLOAD_COMPLETENESS = f"""
WITH lists AS (
    SELECT request_id, list_distinct(coalesce(tickers, [])) AS names, coalesce(got, []) AS got
    FROM (SELECT DISTINCT * FROM forecast_requests)
    LEFT JOIN (SELECT request_id, list(DISTINCT ticker) AS got FROM bar_feed
               WHERE ticker IS NOT NULL AND bar_date IS NOT NULL AND {HAS_PRICE}
               GROUP BY ALL) USING (request_id))
SELECT request_id,
    len(names)::INT AS asked,
    len(list_intersect(names, got))::INT AS delivered,
    list_sort([name FOR name IN names IF NOT list_contains(got, name)]) AS missing_tickers,
    CASE delivered WHEN 0 THEN 'empty' WHEN asked THEN 'complete' ELSE 'short' END AS outcome
FROM lists"""

DAILY_ROLL_UP = f"""
SELECT ticker, bar_time::DATE AS bar_date,
    last(close_price ORDER BY bar_time) AS close_price,
    sum(volume) AS volume,
    first(open_price ORDER BY bar_time) FILTER (open_price IS NOT NULL) AS open_price,
    max(high_price) AS high_price,
    min(low_price) AS low_price,
    count(*) AS bars
FROM (SELECT DISTINCT ticker, bar_time, {CLEAN_VALUES} FROM intraday_bars WHERE {HAS_PRICE})
GROUP BY ALL"""

LATEST_BARS = f"""
SELECT ticker, bar_date, feed_id, {CLEAN_VALUES}
FROM bar_feed
WHERE ticker IS NOT NULL AND bar_date < fetched_at::DATE AND {HAS_PRICE}
QUALIFY row_number() OVER (PARTITION BY ticker, bar_date
                           ORDER BY fetched_at DESC, feed_id DESC) = 1"""

MERGED_BARS = f"""
SELECT ticker, bar_date,
    {", ".join(f"if(feed_id IS NULL, s.{name}, u.{name}) AS {name}" for name in BAR_VALUES)},
    CASE WHEN s.ticker IS NULL THEN 'inserted'
         WHEN feed_id IS NULL THEN 'kept'
         WHEN {" OR ".join(f"s.{name} IS DISTINCT FROM u.{name}" for name in BAR_VALUES)}
             THEN 'updated'
         ELSE 'kept' END AS action
FROM ({CLEAN_BARS}) s FULL JOIN ({LATEST_BARS}) u USING (ticker, bar_date)"""
