"""Helpers for running independent Spark jobs concurrently."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")


def parallel_map(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply `func` to each item in its own thread and return the results in input order.

    Submitting the Spark jobs concurrently keeps cores busy during any one job's straggler tasks and
    query planning. The threads only block on Spark, and inherit the caller's job group and scheduler pool.
    """
    items = list(items)
    with ThreadPoolExecutor(max(1, len(items))) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]


def run_in_parallel(spark: SparkSession, *steps: Callable[[], Any]) -> list:
    """Run independent steps concurrently and return their results in order."""
    return parallel_map(spark, lambda step: step(), steps)
