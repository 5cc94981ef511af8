"""Task definitions for log-return regression and high-volatility classification."""

from dataclasses import dataclass

from barcast.columns import LABEL, NUMERIC_FEATURES, VOLATILITY
from barcast.operators.runs import HIGHEST_F1, LOWEST_MAE, Objective


@dataclass(frozen=True)
class Task:
    """A model's name, features, target, training loss and hyperparameter search objective."""

    name: str
    numeric_features: tuple[str, ...]
    target: str
    is_classifier: bool
    loss: str
    objective: Objective

    @property
    def features(self) -> tuple[str, ...]:
        return ("ticker", *self.numeric_features)


REGRESSOR = Task("regressor", NUMERIC_FEATURES, "log_return", False, "RMSE", LOWEST_MAE)

# The label is derived from the rolling standard deviation, so exclude it to avoid target leakage.
CLASSIFIER = Task(
    "classifier",
    tuple(name for name in NUMERIC_FEATURES if name != VOLATILITY),
    LABEL,
    True,
    "Logloss",
    HIGHEST_F1,
)

TASKS = (REGRESSOR, CLASSIFIER)
