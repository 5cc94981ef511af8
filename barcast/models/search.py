"""Seeded two-phase random search over boosting hyperparameters (Bergstra and Bengio, 2012).

The exploration phase samples the full search space, and the refinement phase samples around the
best result. Trials within a phase are independent, so they run in parallel and resume in any order.
"""

import logging
import random
from collections.abc import Iterable, Mapping
from dataclasses import asdict, dataclass, fields, replace
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from barcast.columns import TRAIN, VALIDATION
from barcast.models.boosting import (
    BoostedModel,
    Fit,
    Settings,
    TrainingSet,
    training_set,
)
from barcast.models.tasks import Task
from barcast.models.tracking import Run, RunLog, derive_run_id
from barcast.operators.datasets import filter_training_rows, filter_validation_rows
from barcast.operators.evaluation import classification_metric_aggs, return_error_aggs
from barcast.operators.runs import (
    FAILED,
    FINISHED,
    RUNNING,
    SEARCH_SPACE,
    TRIALS_PER_SEARCH,
    Range,
)
from barcast.sources import files
from barcast.sources.scratch import cached

logger = logging.getLogger(__name__)

EXPERIMENT = "search"

HYPERPARAMS_DDL = "learning_rate double, depth int, iterations int, leaf_penalty double"

# Maximum distance of a refinement trial from the best exploration trial, as a fraction of each range.
NEIGHBOURHOOD = 0.15


@dataclass(frozen=True)
class SearchBudget:
    """Trial and iteration limits for a hyperparameter search.

    Attributes:
        trials: Total number of trials.
        min_iterations: Minimum number of trees per trial.
        max_iterations: Maximum number of trees per trial.
        exploring_trials: Number of trials that sample the full search space.
        seed: Random seed for sampling.
    """

    trials: int = TRIALS_PER_SEARCH
    min_iterations: int = SEARCH_SPACE["iterations"].low
    max_iterations: int = SEARCH_SPACE["iterations"].high
    exploring_trials: int = 10
    seed: int = 0

    def __post_init__(self) -> None:
        has_trials = self.trials >= 1 and self.exploring_trials >= 1
        if not (has_trials and 1 <= self.min_iterations <= self.max_iterations):
            raise ValueError(f"{self} leaves nothing to try")

    @property
    def space(self) -> dict[str, Range]:
        """The search range of each hyperparameter."""
        return {
            "learning_rate": SEARCH_SPACE["learning_rate"],
            "depth": SEARCH_SPACE["depth"],
            "iterations": Range(self.min_iterations, self.max_iterations, whole=True),
            "leaf_penalty": SEARCH_SPACE["l2_leaf_reg"],
        }

    @property
    def smaller_wave(self) -> int:
        """The number of trials in the smallest non-empty phase of a full search."""
        num_exploration = min(self.trials, self.exploring_trials)
        return min(num_exploration, self.trials - num_exploration) or num_exploration

    def propose(self, trial_number: int, near: Settings | None = None) -> Settings:
        """Sample a trial's hyperparameters from the full space, or around ``near`` if given."""
        rng = random.Random(f"{self.seed}/{trial_number}")
        sampled = {}
        for name, param_range in self.space.items():
            if near is not None:
                param_range = param_range.around(getattr(near, name), NEIGHBOURHOOD)
            sample = rng.randint if param_range.whole else rng.uniform
            sampled[name] = sample(param_range.low, param_range.high)
        return Settings(**sampled)


DEFAULT_BUDGET = SearchBudget()


class Trial(NamedTuple):
    """A finished trial; ``attempt`` is the 1-based number of the search attempt that ran it."""

    number: int
    attempt: int
    settings: Settings
    score: float


def get_best_trial(trials: Iterable[Trial], task: Task) -> Trial:
    """Return the best-scoring trial, breaking ties by lowest trial number."""
    return min(
        trials, key=lambda trial: (task.objective.sign * trial.score, trial.number)
    )


@dataclass(frozen=True)
class SearchResult:
    """The finished trials of a search, and the refitted best model if requested.

    ``saved_at`` is the path where a previous attempt saved that model.
    """

    task: Task
    train_rows: int
    validation_rows: int
    trials: list[Trial]
    model: BoostedModel | None = None
    saved_at: str | None = None

    @property
    def best(self) -> Trial:
        return get_best_trial(self.trials, self.task)


def compute_validation_score(model: BoostedModel, rows: DataFrame) -> float | None:
    """Compute the model's objective metric on the validation split."""
    return _evaluate_objective(model.predict(filter_validation_rows(rows)), model.task)


def _evaluate_objective(scored_df: DataFrame, task: Task) -> float | None:
    aggregates = (
        classification_metric_aggs() if task.is_classifier else return_error_aggs()
    )
    return scored_df.agg(*aggregates).first()[task.objective.metric]


class HyperparameterSearch:
    """A search that keeps all its state in the run log: a parent run with one child per trial.

    The run ID is derived from the task, the budget and a checksum of the rows. Rerunning on
    the same data therefore resumes the search, while changed data starts a new one.
    """

    def __init__(
        self, rows: DataFrame, task: Task, budget: SearchBudget, run_log: RunLog
    ):
        """``rows`` must be staged feature rows with a ``split`` column."""
        self._rows = rows
        self._task = task
        self._budget = budget
        self._log = run_log
        [(self._train_rows, self._validation_rows, checksum)] = rows.selectExpr(
            f"count_if(split = '{TRAIN}')",
            f"count_if(split = '{VALIDATION}')",
            f"bit_xor(xxhash64(split, bar_date, {task.target}, {', '.join(task.features)}))",
        ).collect()
        if not (self._train_rows and self._validation_rows):
            raise ValueError("a search needs both training rows and validation rows")
        self.run_id = derive_run_id(task.name, budget, self._train_rows, checksum)

    def run(
        self, refit: bool = False, stop_after: int | None = None, searches: int = 1
    ) -> SearchResult:
        """Run the trials not yet logged as finished, logging each one as it completes.

        ``stop_after`` limits this call to the first N trials of the budget. With ``refit``, a
        model is then fitted with the best hyperparameters on the training split only, unless
        the run log points to an already saved model. ``searches`` is the number of searches
        sharing the cluster, including this one.
        """
        parent, trials = self._logged()
        finished = {trial.number for trial in trials}
        pending = [
            n for n in range(self._budget.trials)[:stop_after] if n not in finished
        ]
        result = SearchResult(
            self._task, self._train_rows, self._validation_rows, sorted(trials)
        )
        spark = self._rows.sparkSession
        model_path = parent.params.get("model_path")
        if model_path and files.exists(spark, model_path):
            model = BoostedModel.load(spark, model_path, self._task) if refit else None
            return replace(result, model=model, saved_at=model_path)

        train_df = filter_training_rows(self._rows)
        with training_set(
            train_df, self._task, self._budget.smaller_wave, searches
        ) as train_set:
            if pending:
                attempt = int(parent.params.get("attempt", 0)) + 1
                parent = replace(
                    parent, params={**asdict(self._budget), "attempt": attempt}
                )
                self._log.log(parent)
                trials = self._run_waves(train_set, attempt, trials, pending)
                result = replace(result, trials=trials)
            if len(result.trials) == self._budget.trials and parent.status != FINISHED:
                self._finish(parent, result.best)
            if not refit:
                return result
            model = train_set.fit(result.best.settings)
        return replace(result, model=model.with_training_curve(train_df))

    def record_saved(self, model_path: str) -> None:
        """Log the refitted model's path on the parent run, so that a restart skips training."""
        parent, _ = self._logged()
        self._log.log(
            replace(parent, params={**parent.params, "model_path": model_path})
        )

    def _run_waves(
        self,
        train_set: TrainingSet,
        attempt: int,
        finished: list[Trial],
        pending: list[int],
    ) -> list[Trial]:
        exploration = range(self._budget.exploring_trials)
        with cached(
            train_set.encode(filter_validation_rows(self._rows))
        ) as validation_df:

            def run_phase(
                numbers: Iterable[int], near: Settings | None = None
            ) -> list[Trial]:
                candidates = {
                    number: self._budget.propose(number, near) for number in numbers
                }
                return train_set.fit_each(
                    candidates,
                    partial(self._run_trial, validation_df, attempt, candidates),
                )

            trials = finished + run_phase(n for n in pending if n in exploration)
            best = get_best_trial(
                (trial for trial in trials if trial.number in exploration), self._task
            )
            trials += run_phase(
                (n for n in pending if n not in exploration), best.settings
            )
        return sorted(trials)

    def _run_trial(
        self,
        validation_df: DataFrame,
        attempt: int,
        candidates: Mapping[int, Settings],
        number: int,
        fit: Fit,
    ) -> Trial:
        settings = candidates[number]
        run = Run(
            derive_run_id(self.run_id, number),
            EXPERIMENT,
            f"trial-{number}",
            params={**asdict(settings), "attempt": attempt},
            parent_run_id=self.run_id,
            trial=number,
        )
        try:
            scored_df = fit().score(validation_df, [self._task.target])
            score = _evaluate_objective(scored_df, self._task)
        except Exception:
            self._log.log(replace(run, status=FAILED))
            raise
        self._log.log(replace(run, metrics={self._task.objective.metric: score}))
        logger.info(
            "%s trial %d scored %.6g with %s", self._task.name, number, score, settings
        )
        return Trial(number, attempt, settings, score)

    def _finish(self, parent: Run, best: Trial) -> None:
        params = {**parent.params, **asdict(best.settings), "best_trial": best.number}
        metrics = {f"best_{self._task.objective.metric}": best.score}
        self._log.log(replace(parent, status=FINISHED, params=params, metrics=metrics))
        logger.info("the best %s is that of trial %d", self._task.name, best.number)

    def _logged(self) -> tuple[Run, list[Trial]]:
        objective = self._task.objective
        parent = Run(self.run_id, EXPERIMENT, objective.run_name, status=RUNNING)
        trials = []
        runs_df = self._log.read(EXPERIMENT).filter(
            f"{self.run_id} IN (run_id, parent_run_id)"
        )
        for row in runs_df.collect():
            if row.run_id == self.run_id:
                parent = Run(**row.asDict())
            elif row.status == FINISHED:
                settings = Settings(
                    *(field.type(row.params[field.name]) for field in fields(Settings))
                )
                score = row.metrics[objective.metric]
                trials.append(
                    Trial(row.trial, int(row.params["attempt"]), settings, score)
                )
        return parent, trials
