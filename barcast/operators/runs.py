"""Assemble tracked runs with their latest parameters and metrics, and summarise searches.

A *run* is a header row with ``params`` and ``metrics`` maps. A hyperparameter *search* is a run
whose name appears in ``OBJECTIVES``, and its *trials* are its child runs.
"""

import math
from collections.abc import Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barcast.functions.numbers import finite
from barcast.operators.latest import get_latest_rows
from barcast.operators.ordered import (
    with_running_aggregates,
    repartition_by_group,
    running_count,
    running_min,
)

RUNNING = "RUNNING"
FINISHED = "FINISHED"
FAILED = "FAILED"


class Objective(NamedTuple):
    """The metric a search type optimises; ``sign * score`` is a loss (lower is better)."""

    run_name: str
    metric: str
    sign: int


class Range(NamedTuple):
    """The inclusive search bounds for a hyperparameter."""

    low: float
    high: float
    whole: bool = False

    def around(self, value: float, fraction: float) -> "Range":
        """Narrow the range to ``value`` +/- ``fraction`` of its width, clipped to its bounds."""
        radius = fraction * (self.high - self.low)
        if self.whole:
            radius = math.ceil(radius)
        return self._replace(
            low=max(self.low, value - radius), high=min(self.high, value + radius)
        )


LOWEST_MAE = Objective("search_regression", "mae", 1)
HIGHEST_F1 = Objective("search_classification", "f1", -1)
OBJECTIVES = (LOWEST_MAE, HIGHEST_F1)

# The trial budget and hyperparameter space of a full search.
TRIALS_PER_SEARCH = 15
SEARCH_SPACE = {
    "learning_rate": Range(0.01, 0.3),
    "depth": Range(4, 10, whole=True),
    "iterations": Range(100, 1000, whole=True),
    "l2_leaf_reg": Range(1, 10),
}

# Possessive quantifiers prevent backtracking, keeping matching linear in the input length.
DECIMAL_PATTERN = r"[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"


def assemble_runs(
    headers_df: DataFrame, entries_df: DataFrame, names: Iterable[str] | None = None
) -> DataFrame:
    """Join run headers to maps of their latest entries, optionally filtered to ``names``.

    An entry is omitted if its latest value is null or non-finite.
    """
    if names is not None:
        entries_df = entries_df.filter(F.col("entry_name").isin(list(names)))
    by_run_df, _ = repartition_by_group(
        entries_df.filter("kind IN ('param', 'metric')"), ["run_id"]
    )
    latest_df = get_latest_rows(
        by_run_df, ["run_id", "kind", "entry_name"], ["logged_at", "entry_id"]
    )
    cleaned_df = latest_df.withColumn("metric_value", finite("metric_value"))

    def collect_map(kind: str) -> Column:
        is_valid = f"kind = '{kind}' AND {kind}_value IS NOT NULL"
        pairs = f"collect_list(if({is_valid}, struct(entry_name, {kind}_value), null))"
        return F.expr(f"map_from_entries(sort_array({pairs})) AS {kind}s")

    maps_df = cleaned_df.groupBy("run_id").agg(
        collect_map("param"), collect_map("metric")
    )
    return headers_df.join(maps_df, "run_id", "left").withColumns(
        {name: F.expr(f"coalesce({name}, map())") for name in ("params", "metrics")}
    )


def list_runs(runs_df: DataFrame) -> DataFrame:
    """Return each run with its child run count and its entries as arrays sorted by name."""
    child_counts_df = runs_df.groupBy(F.col("parent_run_id").alias("run_id")).count()
    sorted_metrics = "sort_array(map_entries(metrics))"
    return runs_df.join(child_counts_df, "run_id", "left").selectExpr(
        "run_id",
        "parent_run_id",
        "experiment",
        "run_name",
        "trial",
        "status",
        "coalesce(count, 0) AS child_runs",
        "transform(sort_array(map_entries(params)), p -> p.key || '=' || p.value) AS params",
        f"{sorted_metrics}.key AS metric_names",
        f"{sorted_metrics}.value AS metric_values",
    )


def get_best_trials(
    runs_df: DataFrame, params: Iterable[str] = tuple(SEARCH_SPACE)
) -> DataFrame:
    """Return each search's best finished trial and its ``params``; ties go to the earliest."""
    param_exprs = [f"params['{name}'] AS {name}" for name in params]
    trial_struct = f"struct(run_id AS best_run_id, trial, score AS best_score, {', '.join(param_exprs)})"
    best_df = (
        _get_scored_child_runs(runs_df)
        .groupBy("search_run_id", "metric")
        .agg(
            F.expr("count(*) AS scored_trials"),
            F.expr(
                f"min_by({trial_struct}, struct(sign * score, trial IS NULL, trial, run_id)) AS best"
            ),
        )
    )
    joined_df = _get_search_runs(runs_df).join(best_df, ["search_run_id", "metric"])
    return joined_df.select(
        "search_run_id", "experiment", "metric", "scored_trials", "best.*"
    )


def compute_search_progress(runs_df: DataFrame, slices: int) -> DataFrame:
    """Return each finished trial's position in its search and the running best score.

    Trials are joined to their search last, where Spark can split a skewed join on a large search.
    """
    keys = ["search_run_id", "metric"]
    trials_df = _get_scored_child_runs(runs_df)
    losses_df = trials_df.selectExpr(
        *keys, "run_id", "trial", "sign", "score", "sign * score AS loss"
    )
    cumulative_df = with_running_aggregates(
        losses_df,
        keys,
        [F.asc_nulls_last("trial"), "run_id"],
        {"earlier": running_count(), "least_before": running_min("loss")},
        slices,
    )
    return cumulative_df.join(_get_search_runs(runs_df), keys, "left_semi").selectExpr(
        "search_run_id",
        "run_id",
        "metric",
        "int(coalesce(earlier, 0) + 1) AS position",
        "score",
        "sign * least(loss, least_before) AS best_so_far",
        "coalesce(loss < least_before, true) AS improved",
    )


def audit_search_trials(
    runs_df: DataFrame,
    space: Mapping[str, Range] = SEARCH_SPACE,
    budget: int = TRIALS_PER_SEARCH,
) -> DataFrame:
    """Count each search's total, scored and remaining trials, and those outside ``space``."""
    in_space = F.lit(True)
    for name, bounds in space.items():
        in_space &= _is_in_range(F.expr(f"params['{name}']"), bounds)
    counts_df = (
        _get_child_runs(runs_df)
        .groupBy("search_run_id", "metric")
        .agg(
            F.count("*").alias("trials"),
            F.count("score").alias("scored_trials"),
            F.count_if(~in_space).alias("out_of_space"),
        )
    )
    searches_df = (
        _get_search_runs(runs_df)
        .join(counts_df, ["search_run_id", "metric"], "left")
        .fillna(0)
    )
    remaining_expr = f"greatest({budget} - scored_trials, 0) AS trials_left"
    columns = [
        "search_run_id",
        "status",
        "trials",
        "scored_trials",
        remaining_expr,
        "out_of_space",
    ]
    return searches_df.selectExpr(*columns)


def _get_search_runs(runs_df: DataFrame) -> DataFrame:
    cases = " ".join(f"WHEN '{obj.run_name}' THEN '{obj.metric}'" for obj in OBJECTIVES)
    searches_df = runs_df.filter(
        F.col("run_name").isin([obj.run_name for obj in OBJECTIVES])
    )
    return searches_df.selectExpr(
        "run_id AS search_run_id",
        "experiment",
        "status",
        f"CASE run_name {cases} END AS metric",
    )


def _get_child_runs(runs_df: DataFrame) -> DataFrame:
    """Return one row per child run and objective metric, with a ``score`` if finished and finite.

    Expanding over all metrics avoids looking up the parent's metric, so trials can be aggregated
    before the join to their search. This prevents join skew on searches with many trials.
    """
    stack_args = ", ".join(f"'{obj.metric}', {obj.sign}" for obj in OBJECTIVES)
    child_runs_df = runs_df.filter("parent_run_id IS NOT NULL").selectExpr(
        "*",
        "parent_run_id AS search_run_id",
        f"stack({len(OBJECTIVES)}, {stack_args}) AS (metric, sign)",
    )
    score = F.when(F.col("status") == FINISHED, finite("metrics[metric]"))
    return child_runs_df.withColumn("score", score)


def _get_scored_child_runs(runs_df: DataFrame) -> DataFrame:
    return _get_child_runs(runs_df).filter("score IS NOT NULL")


def _is_in_range(text: Column, bounds: Range) -> Column:
    number = F.when(
        text.rlike(rf"\A *+{DECIMAL_PATTERN} *+\z"), text.try_cast("double")
    )
    in_range = number.between(bounds.low, bounds.high)
    if bounds.whole:
        in_range &= number == F.rint(number)
    return F.coalesce(in_range, F.lit(False))
