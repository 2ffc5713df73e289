"""Submit independent Spark actions concurrently, so that small tables don't wait behind large ones."""

import logging
from collections.abc import Callable, Hashable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

MAX_CONCURRENT_ACTIONS = 8

K = TypeVar("K", bound=Hashable)
R = TypeVar("R")


def _submit(spark: SparkSession, actions: Iterable[Callable[[], R]]) -> list[Future[R]]:
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        # Each thread gets its own copy of the caller's job group and tags.
        return [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]


def run_concurrently(spark: SparkSession, *actions: Callable[[], R]) -> list[R]:
    """Run all actions and return their results in order. An error is raised only after all have finished."""
    return [future.result() for future in _submit(spark, actions)]


def map_collecting_errors(
    spark: SparkSession, action: Callable[[K], R], items: Iterable[K]
) -> tuple[dict[K, R], dict[K, Exception]]:
    """Run ``action`` on every item and return the results and the errors, both keyed by item.

    A failure is logged and doesn't block the other items.
    """
    items = list(items)
    results, errors = {}, {}
    for item, future in zip(
        items, _submit(spark, (partial(action, item) for item in items))
    ):
        try:
            results[item] = future.result()
        except Exception as error:
            log.error("%s failed: %s", item, error)
            errors[item] = error
    return results, errors
