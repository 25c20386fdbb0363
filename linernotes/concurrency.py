"""Run independent Spark actions concurrently."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark.sql import SparkSession
from pyspark.util import inheritable_thread_target

_T = TypeVar("_T")


def run_concurrently(spark: SparkSession, *actions: Callable[[], _T]) -> list[_T]:
    """Run the actions concurrently so straggler tasks don't idle the cluster, and return the results in order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
