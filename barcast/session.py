"""Spark session configuration and partition sizing."""

import math
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import SparkSession

SESSION_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
    # Jobs and micro-batches repeat the same query plans, so cache and share the generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


class TaskRowLimits(NamedTuple):
    """Rows per task: the minimum to justify the overhead and the maximum that fits in memory."""

    fewest: int
    most: int


# For window functions over bars, the upper limit is about 1 GB per task.
WINDOW_TASK_LIMITS = TaskRowLimits(15_000, 15_000_000)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Its settings affect performance only, not results."""
    builder = SparkSession.builder.appName("barcast")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the larger of the configured shuffle partition count and the default parallelism."""
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(num_partitions, spark.sparkContext.defaultParallelism)


def estimate_num_partitions(
    spark: SparkSession, row_count: int, limits: TaskRowLimits = WINDOW_TASK_LIMITS
) -> int:
    """Estimate partitions for work with a high per-row cost, where sizing by bytes gives too few.

    Returns at least two, so small and large inputs use the same partitioned plan. The result
    exceeds the session's shuffle partition count if partitions would otherwise be too large.
    """
    target_partitions = min(
        get_shuffle_partitions(spark), math.ceil(row_count / limits.fewest)
    )
    return max(2, target_partitions, math.ceil(row_count / limits.most))
