"""Cluster utilities for the operators: code distribution, checkpoints and broadcast size checks."""

import io
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carveout.sources.files import FileSystem
from carveout.sources.scratch import (
    materialize,
    create_scratch_folder,
    get_scratch_root,
)

MAX_BROADCAST_BYTES = 32 * 1024 * 1024
BYTES_PER_FIELD = 16
ARROW_BATCH_BYTES = 3 * 1024 * 1024

_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
_RELEASE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_VECTORED_READS = "parquet.hadoop.vectored.io.enabled"

_initialized_contexts: WeakSet[SparkContext] = WeakSet()


def distribute_library(spark: SparkSession) -> None:
    """Ship this library to the executors, unless it was already submitted as an archive.

    Also limits off-heap memory for the rest of the session, to leave room for the Python workers.
    """
    _limit_off_heap_memory(spark)
    package_dir = Path(__file__).parents[1]
    if spark.sparkContext in _initialized_contexts or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.write(module, module.relative_to(package_dir.parent))
    path = f"{create_scratch_folder(spark, 'code')}/{package_dir.name}-tasks.zip"
    FileSystem(spark, path).write_bytes(path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)
    _initialized_contexts.add(spark.sparkContext)


def _limit_off_heap_memory(spark: SparkSession) -> None:
    """Limit the JVM's off-heap buffers without overriding the user's settings.

    Each Arrow batch is copied several times on its way to and from a Python worker. On a mounted
    file system, each vectored read thread also keeps a buffer the size of a column chunk.
    """
    settings = {_BATCH_BYTES: str(ARROW_BATCH_BYTES)}
    if get_scratch_root(spark).startswith("file:"):
        settings[_VECTORED_READS] = "false"
    for name, value in settings.items():
        if all(
            spark.conf.get(key, None) is None for key in (name, f"spark.hadoop.{name}")
        ):
            spark.conf.set(name, value)


def checkpoint_to_storage(rows: DataFrame, label: str) -> DataFrame:
    """Write an intermediate result to shared storage and clean up its shuffle files.

    By default, Spark keeps those files until the next garbage collection, so the disk would have to
    hold the shuffle output of all steps at once.
    """
    with _temporary_conf_default(rows.sparkSession, _RELEASE_SHUFFLES, "true"):
        return materialize(rows, label)


@contextmanager
def _temporary_conf_default(
    spark: SparkSession, name: str, value: str
) -> Iterator[None]:
    """Set a Spark config value for the duration of the block, unless it is already set."""
    if spark.conf.get(name, None) is not None:
        yield
        return
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.unset(name)


def is_small(stored: DataFrame, variable_bytes: Column | None = None) -> bool:
    """Return whether a materialized DataFrame is small enough to broadcast.

    ``variable_bytes`` is the per-row size of strings and arrays, on top of the fixed-width fields.
    """
    row_bytes = F.lit(BYTES_PER_FIELD * len(stored.columns))
    if variable_bytes is not None:
        row_bytes += F.zeroifnull(variable_bytes)
    return stored.agg(F.zeroifnull(F.sum(row_bytes))).first()[0] <= MAX_BROADCAST_BYTES
