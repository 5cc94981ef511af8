"""Column names and column groups shared across jobs."""

BAR_KEY = ("ticker", "bar_date")
INTRADAY_KEY = ("ticker", "bar_time")
BAR_VALUES = ("close_price", "volume", "open_price", "high_price", "low_price")
HAS_ALL_VALUES = "has_all_values"

RETURNS = ("simple_return", "log_return")
HISTORY_FEATURES = (
    "lag_1",
    "lag_7",
    "lag_14",
    "rolling_mean_7",
    "rolling_std_7",
    "price_change_pct",
)
WINDOW_FEATURES = (*RETURNS, *HISTORY_FEATURES)
CALENDAR_FEATURES = ("day_of_week", "month")

VOLATILITY = "rolling_std_7"
LABEL = "high_volatility"
FEATURE_ROW = (*BAR_KEY, *BAR_VALUES, *WINDOW_FEATURES, *CALENDAR_FEATURES)

CONTINUOUS_FEATURES = ("volume", *HISTORY_FEATURES)
NUMERIC_FEATURES = (*CONTINUOUS_FEATURES, *CALENDAR_FEATURES)

TRAIN = "train"
VALIDATION = "validation"
