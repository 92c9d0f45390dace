"""Parallelism helpers: run independent Spark jobs concurrently and repartition small scans."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import partial, wraps
from threading import Lock
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

_MAX_THREADS = 12


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run the actions concurrently under the caller's job group and return their results in order.

    Exceptions are raised only after all actions have finished, so none is left running on failure.
    """
    with ThreadPoolExecutor(max_workers=_MAX_THREADS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def map_concurrently[T, R](
    spark: SparkSession, action: Callable[[T], R], items: Iterable[T]
) -> list[R]:
    """Apply an action to each item using :func:`run_concurrently`."""
    return run_concurrently(spark, *(partial(action, item) for item in items))


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition up to the default parallelism if the DataFrame has fewer partitions.

    Use before expensive per-row work. Large inputs already have enough partitions and are not shuffled.
    """
    min_partitions = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(min_partitions)
        if df.rdd.getNumPartitions() < min_partitions
        else df
    )


def once[R](method: Callable[..., R]) -> Callable[..., R]:
    """Memoize a method per instance and arguments. Concurrent callers share a single invocation."""

    @wraps(method)
    def wrapper(self: Any, *args: Any) -> R:
        lock, result = (
            vars(self)
            .setdefault("_remembered", {})
            .setdefault((method, args), (Lock(), []))
        )
        with lock:
            if not result:
                result.append(method(self, *args))
        return result[0]

    return wrapper
