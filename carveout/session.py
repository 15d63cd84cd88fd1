"""Spark session configuration and concurrent execution of independent actions."""

import math
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor, as_completed
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_ACTIONS = 8

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
STORED_BYTES_PER_PARTITION = 512 * 1024 * 1024

# Performance tuning only; every job is also correct under Spark's defaults.
SPARK_CONFIG = {
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    "spark.sql.codegen.cache.maxEntries": "1000",
}


def build_session(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("carveout").config(
        map={**SPARK_CONFIG, **(config or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def tune_shuffle_partitions(spark: SparkSession, stored_bytes: int) -> None:
    """Set the shuffle partition count from the source size, unless it is already configured.

    Adaptive query execution coalesces small partitions, but never increases the partition count.
    """
    if spark.conf.get(SHUFFLE_PARTITIONS_KEY, None) is None:
        num_partitions = math.ceil(stored_bytes / STORED_BYTES_PER_PARTITION)
        spark.conf.set(
            SHUFFLE_PARTITIONS_KEY,
            max(num_partitions, spark.sparkContext.defaultParallelism),
        )


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``action`` to each item in a thread pool and return the results in input order.

    A database has a few large tables and many small ones. Submitting their jobs concurrently keeps
    the cluster utilized while the small ones run. On failure, pending actions are cancelled and the
    exception is raised once the running actions have finished.
    """
    items = list(items)
    if len(items) <= 1:
        return [action(item) for item in items]
    pool = ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS)
    try:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        for future in as_completed(futures):
            future.result()
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)
