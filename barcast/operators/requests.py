"""Operators that resolve forecast requests to tickers, bars and model inputs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barcast.columns import BAR_KEY, BAR_VALUES
from barcast.functions.numbers import is_valid_price
from barcast.operators.bars import deduplicate_bars, flag_complete_bars
from barcast.operators.bounds import bounds
from barcast.operators.features import get_serving_rows, get_serving_rows_by_day
from barcast.operators.feed import HAS_KEY, get_bars_by_request
from barcast.operators.ordered import GroupSizes
from barcast.session import get_shuffle_partitions
from barcast.sources.scratch import materialize


def explode_requested_tickers(requests: DataFrame) -> DataFrame:
    """Return one row per request and distinct ticker, with the request date as ``as_of``."""
    requested_tickers = requests.selectExpr(
        "request_id", "date(requested_at) AS as_of", "explode(tickers) AS ticker"
    )
    return requested_tickers.dropna(subset=["ticker"]).distinct()


def get_requested_bars(requested_tickers: DataFrame, bars: DataFrame) -> DataFrame:
    """Clean and deduplicate the raw ``bars``, keeping only the requested tickers.

    When the tickers are few enough to broadcast, Spark pushes the join down to the scan. Otherwise
    it runs after deduplication, which collapses heavily duplicated bars first.
    """
    return deduplicate_bars(bars).join(
        requested_tickers.select("ticker").distinct(), "ticker", "left_semi"
    )


def join_trailing_bars(
    requested_tickers: DataFrame, bars: DataFrame, days: int
) -> DataFrame:
    """Join each row to the trailing ``days`` of bars for its ``ticker`` and ``as_of`` date.

    Rows are exploded by date and equi-joined on ticker and date. This avoids range comparisons and
    distributes a hot ticker across its dates, each of which adaptive execution can split further.
    Only the requested date range is read from the raw ``bars``.
    """
    [(min_as_of, max_as_of)] = bounds(requested_tickers, "as_of")
    bars_in_range = bars.filter(
        F.col("bar_date").between(F.date_sub(min_as_of, days - 1), max_as_of)
    )
    # Spark sizes tasks and chooses broadcasts from the input size, ignoring the explode's fan-out.
    repartitioned = requested_tickers.repartition(
        get_shuffle_partitions(requested_tickers.sparkSession)
    )
    exploded = repartitioned.withColumn(
        "_age", F.expr(f"explode(sequence(0, {days - 1}))")
    )
    requested_dates = exploded.withColumn("bar_date", F.date_sub("as_of", "_age"))
    # Materialize, since Spark only splits a skewed key if no aggregate separates shuffle and join.
    joined = requested_dates.join(
        materialize(deduplicate_bars(bars_in_range)).hint("merge"), list(BAR_KEY)
    )
    return joined.select(*requested_tickers.columns, "bar_date", *BAR_VALUES)


def build_inputs_from_stored_bars(
    requested_tickers: DataFrame, bars: DataFrame, days: int
) -> DataFrame:
    """Build model inputs per requested ticker and ``as_of`` from the last ``days`` of raw bars."""
    [(min_as_of, max_as_of)] = bounds(requested_tickers, "as_of")
    bars_in_range = bars.filter(
        F.col("bar_date").between(F.date_sub(min_as_of, days - 1), max_as_of)
    )
    inputs = get_serving_rows_by_day(
        flag_complete_bars(get_requested_bars(requested_tickers, bars_in_range)), days
    )
    return inputs.filter(F.col("as_of").between(min_as_of, max_as_of))


def build_inputs_from_feed(
    feed: DataFrame, sizes: GroupSizes | None = None
) -> DataFrame:
    """Build model inputs per request and ticker using only the bars downloaded for that request."""
    return get_serving_rows(get_bars_by_request(feed, sizes), ["request_id", "ticker"])


def filter_known_requests(df: DataFrame, requests: DataFrame) -> DataFrame:
    """Keep the rows whose ``request_id`` exists in ``requests``."""
    # Spark only splits a skewed key if no aggregate separates either side's shuffle from the join.
    return df.join(
        materialize(requests.select("request_id").distinct()), "request_id", "left_semi"
    )


def find_delivery_gaps(requests: DataFrame, feed: DataFrame) -> DataFrame:
    """Count each request's tickers with at least one valid close and list the missing tickers."""
    join_keys = ["request_id", "ticker"]
    requested = requests.select(
        "request_id", F.explode_outer("tickers").alias("ticker")
    ).distinct()
    delivered = (
        feed.filter(HAS_KEY)
        .filter(is_valid_price("close_price"))
        .select(*join_keys)
        .distinct()
    )
    joined = requested.join(
        delivered.withColumn("arrived", F.lit(True)), join_keys, "left"
    )
    # The collected list is bounded by the size of the request's own ticker list.
    totals = joined.groupBy("request_id").agg(
        F.expr("int(count(ticker)) AS asked"),
        F.expr("int(count(arrived)) AS delivered"),
        F.expr(
            "sort_array(collect_list(if(arrived, null, ticker))) AS missing_tickers"
        ),
    )
    outcome = """CASE WHEN delivered = 0 THEN 'empty'
                      WHEN delivered = asked THEN 'complete'
                      ELSE 'short' END"""
    return totals.withColumn("outcome", F.expr(outcome))
