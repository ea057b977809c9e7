"""Run independent Spark actions concurrently so that one job can use the cores another leaves idle."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

MAX_CONCURRENT_ACTIONS = 8


def run_concurrently(actions: Iterable[Callable[[], T]]) -> list[T]:
    """Run actions in a thread pool and return their results in order. A failure is raised once all have finished."""
    spark = SparkSession.active()
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
