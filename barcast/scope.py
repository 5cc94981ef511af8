"""Ticker and date range configuration for jobs."""

from dataclasses import dataclass
from datetime import date, timedelta


@dataclass(frozen=True)
class Scope:
    """The subset of the bar history that a job reads.

    Attributes:
        tickers: Tickers to read, matched exactly; ``None`` selects all tickers.
        start: Start date of the training history (inclusive).
        end: End date of the training history (exclusive).
        cutoff: Start date of the validation period; earlier rows are used for training.
        threshold_from_training: Fit the volatility threshold on training dates only, instead
            of on the whole history.
        as_of: Date on which the forecast is made.
        lookback_days: Calendar days of bars that a forecast reads, up to and including ``as_of``.
        features_dir: Output directory of a ``feature_table`` job. If set, jobs read the feature
            table and its threshold from there instead of recomputing them.
    """

    tickers: tuple[str, ...] | None = None
    start: date = date(2023, 1, 1)
    end: date = date(2026, 1, 1)
    cutoff: date = date(2025, 6, 1)
    threshold_from_training: bool = False
    as_of: date = date(2026, 1, 15)
    lookback_days: int = 60
    features_dir: str | None = None

    def __post_init__(self) -> None:
        if self.start >= self.end:
            raise ValueError(f"start {self.start} must lie before end {self.end}")
        if self.lookback_days < 1:
            raise ValueError("lookback_days must be at least 1")

    @property
    def threshold_end(self) -> date:
        """The exclusive end date for fitting the volatility threshold."""
        return self.cutoff if self.threshold_from_training else self.end

    @property
    def serving_dates(self) -> tuple[date, date]:
        """The half-open date range that a forecast reads."""
        end = self.as_of + timedelta(days=1)
        return end - timedelta(days=self.lookback_days), end
