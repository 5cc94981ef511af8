"""Return and volatility forecasting for panels of price bars, on Apache Spark."""

from barcast.scope import Scope
from barcast.session import build_session

__all__ = ["Scope", "build_session"]
