"""Concurrent execution of independent writes."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def write_concurrently(spark: SparkSession, *writes: Callable[[], object]) -> None:
    """Run writes to different tables concurrently, so that small stages do not leave the cluster idle.

    Blocks until all writes finish, then raises the first failure in submission order, if any.
    """
    with ThreadPoolExecutor(len(writes)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(write)) for write in writes
        ]
    for future in futures:
        future.result()
