"""Utilities for running independent Spark jobs concurrently."""

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from threading import Condition
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")


def map_concurrently(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    at_once: int = 10,
) -> list[Result]:
    """Apply ``func`` to each item on up to ``at_once`` threads and return results in input order.

    A boosting fit is a long sequence of short jobs, so a single fit underutilises the cluster.
    Jobs inherit the caller's staging scope, plus its job group and tags to allow cancellation.
    """
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(func), item
            )
            for item in items
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)


class ResourceBudget:
    """Weighted semaphore for a resource shared by concurrent jobs, such as executor memory."""

    def __init__(self) -> None:
        self._taken, self._released = 0, Condition()

    @contextmanager
    def take(self, amount: int, limit: int) -> Iterator[None]:
        """Block until ``amount`` fits within ``limit``, then reserve it until the context exits.

        A request larger than the limit is granted once nothing else is reserved.
        """
        with self._released:
            self._released.wait_for(
                lambda: not self._taken or self._taken + amount <= limit
            )
            self._taken += amount
        try:
            yield
        finally:
            with self._released:
                self._taken -= amount
                self._released.notify_all()
