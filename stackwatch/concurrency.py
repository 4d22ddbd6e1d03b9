"""Concurrent submission of independent Spark jobs."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_TASKS_CONF_KEY = "spark.stackwatch.concurrentJobs"
_DEFAULT_MAX_TASKS = 8


def in_parallel(spark: SparkSession, tasks: Iterable[Callable[[], Any]]) -> list[Any]:
    """Run the tasks in a thread pool and return their results in input order.

    A model fit or a report runs as a sequence of short jobs, leaving most of the cluster idle between them.
    Running several such tasks concurrently improves cluster utilization.
    """
    with ThreadPoolExecutor(
        int(spark.conf.get(MAX_TASKS_CONF_KEY, str(_DEFAULT_MAX_TASKS)))
    ) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(task))
            for task in tasks
        ]
        return [future.result() for future in futures]
