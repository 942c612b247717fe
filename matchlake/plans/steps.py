"""Run a job's independent steps concurrently, so that a small table does not leave the cluster idle."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def concurrently(spark: SparkSession, steps: Iterable[Callable[[], Any]]) -> list[Any]:
    """Run the steps in a thread pool and return their results in input order.

    All steps finish before any exception is propagated. Steps that write to a store must share one open transaction
    and must not write to the same tables.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
    return [future.result() for future in futures]
