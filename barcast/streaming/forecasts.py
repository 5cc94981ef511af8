"""Streaming sink that serves forecast requests."""

from collections.abc import Callable
from functools import lru_cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.models.store import (
    THRESHOLD_ARTIFACT,
    Release,
    get_latest_release_number,
    load_release,
)
from barcast.operators.bounds import spans
from barcast.operators.report import to_forecasts, with_rank
from barcast.operators.requests import (
    explode_requested_tickers,
    build_inputs_from_stored_bars,
)
from barcast.sources.schemas import TableSpec
from barcast.sources.scratch import staged
from barcast.sources.stored import StoredTable

REQUEST_FORECASTS = TableSpec(
    "request_forecasts",
    "request_id bigint, ticker string, bar_date date, release int, volatility_threshold double, "
    "predicted_change_pct double, p_high_volatility double, rank int",
)


class RequestForecastSink:
    """Appends each request's ranked forecast exactly once, ignoring duplicate requests.

    Each micro-batch uses the bars stored at processing time and a single model release: the one
    deployed in the model directory when the batch starts.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        read_bars: Callable[[], DataFrame],
        model_dir: str,
        days: int,
    ):
        """``days`` is the lookback window over the raw bars returned by ``read_bars``."""
        self._spark, self._model_dir = spark, model_dir
        self._read_bars, self._days = read_bars, days
        self._table = StoredTable(
            spark, output_dir, REQUEST_FORECASTS, sort_by=["request_id"]
        )
        self._load = lru_cache(maxsize=1)(partial(load_release, spark, model_dir))
        self._current_release()

    def apply(self, batch_df: DataFrame) -> None:
        release = self._current_release()
        release_columns = {
            "release": F.lit(release.number),
            THRESHOLD_ARTIFACT: F.lit(release.threshold),
        }
        [request_id_filter] = spans(batch_df, "request_id")
        served_df = self._table.read().filter(request_id_filter).filter("rank = 1")
        with staged(
            explode_requested_tickers(batch_df).join(
                served_df, "request_id", "left_anti"
            )
        ) as pending_df:
            # Score each ticker once per day, regardless of how many requests include it.
            inputs_df = build_inputs_from_stored_bars(
                pending_df, self._read_bars(), self._days
            )
            predictions_df = release.predict(inputs_df)
            forecasts_df = to_forecasts(
                pending_df.join(predictions_df, ["as_of", "ticker"]),
                keep=["request_id"],
            )
            # One slice is enough for ranking, since a request's tickers all fit in one input row.
            self._table.merge(
                with_rank(forecasts_df, ["request_id"], slices=1).withColumns(
                    release_columns
                )
            )

    def read(self) -> DataFrame:
        return self.read_with_releases().drop("release", THRESHOLD_ARTIFACT)

    def read_with_releases(self) -> DataFrame:
        """Read the forecasts with the release number and threshold used to produce each one."""
        return self._table.read()

    def _current_release(self) -> Release:
        return self._load(get_latest_release_number(self._spark, self._model_dir))
