"""Jobs over experiment tracking data: runs, hyperparameter searches and loss logs.

Search jobs read the tracked run tables by default. With ``own_log``, they read the run log
written by this package's training jobs, and ``data_dir`` is those jobs' output directory.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from barcast.models.search import DEFAULT_BUDGET
from barcast.models.tracking import RUNS, RunLog
from barcast.operators import runs
from barcast.operators.curves import parse_fit_logs
from barcast.operators.ordered import compute_slice_count
from barcast.sources.schemas import FIT_LOGS, MODEL_RUNS, RUN_ENTRIES
from barcast.sources.scratch import resolve_output_dir
from barcast.sources.tables import read_table


def run_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all tracked runs to the run log, then read it back and list its runs.

    Returns one row per run. If a run logged a name more than once, the latest entry takes
    precedence even if its value is invalid. Runs already in the log are skipped.
    """
    headers_df = read_table(spark, data_dir, MODEL_RUNS)
    log = RunLog(spark, resolve_output_dir(spark, output_dir))
    log.record(runs.assemble_runs(headers_df, read_table(spark, data_dir, RUN_ENTRIES)))
    return runs.list_runs(log.read())


def best_trial(spark: SparkSession, data_dir: str, own_log: bool = False) -> DataFrame:
    """Return the best trial of each logged search, with its score and parameters.

    Finished trials with a finite score are ranked by lowest MAE or highest F1, with ties going to
    the earliest. Searches with no such trial are omitted.
    """
    space = _get_search_space(own_log)
    return runs.get_best_trials(
        _load_search_runs(spark, data_dir, own_log, space), space
    )


def search_progress(
    spark: SparkSession, data_dir: str, own_log: bool = False
) -> DataFrame:
    """Return each search's running best score, to assess whether its trial budget was sufficient.

    Returns one row per finished, scored trial. ``improved`` flags trials that set a new best; late
    improvements suggest that more trials would have helped.
    """
    runs_df = _load_search_runs(spark, data_dir, own_log, params=[])
    trials_df = runs_df.dropna(subset=["parent_run_id"])
    return runs.compute_search_progress(
        runs_df, compute_slice_count(trials_df, ["parent_run_id"])
    )


def search_audit(
    spark: SparkSession, data_dir: str, own_log: bool = False
) -> DataFrame:
    """Audit each search for remaining trials and trials outside the search space.

    Returns one row per search. A trial is ``out_of_space`` if any hyperparameter is missing,
    non-numeric or out of range.
    """
    space = _get_search_space(own_log)
    return runs.audit_search_trials(
        _load_search_runs(spark, data_dir, own_log, space), space
    )


def learning_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the trainer's raw TSV and JSON loss logs into one table of loss per iteration.

    Returns one row per log and iteration. Malformed lines and unparseable logs are skipped. If an
    iteration was repeated after a restart, its latest loss is kept.
    """
    return parse_fit_logs(read_table(spark, data_dir, FIT_LOGS))


def _get_search_space(own_log: bool) -> dict[str, runs.Range]:
    return DEFAULT_BUDGET.space if own_log else runs.SEARCH_SPACE


def _load_search_runs(
    spark: SparkSession, data_dir: str, own_log: bool, params: Iterable[str]
) -> DataFrame:
    if own_log:
        return read_table(spark, data_dir, RUNS)
    entry_names = [*params, *(objective.metric for objective in runs.OBJECTIVES)]
    headers_df = read_table(spark, data_dir, MODEL_RUNS)
    return runs.assemble_runs(
        headers_df, read_table(spark, data_dir, RUN_ENTRIES), entry_names
    )
