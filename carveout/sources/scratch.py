"""Materialization of intermediate results on shared storage, so they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from carveout.errors import StorageError
from carveout.sources.files import FileSystem, WorkFolder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_scratch_root(spark: SparkSession) -> str:
    """Return the fully qualified path of the shared folder for intermediate results."""
    root = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise StorageError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        root = f"file://{tempfile.gettempdir()}"
    return FileSystem(spark, root).qualified(root)


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """A new, empty folder under ``spark.checkpoint.dir`` that lasts until the application ends."""
    folder = _create_work_folder(spark, label)
    folder.discard_at_exit()
    return folder.path


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write rows to a scratch table and read them back.

    This truncates the lineage like a checkpoint, but the result also has size statistics and
    supports column pruning, which downstream joins rely on.
    """
    return _read_materialized(rows, create_scratch_folder(rows.sparkSession, label))


def materialize_counting(
    rows: DataFrame, label: str, condition: Column
) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and count those matching ``condition`` in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(observation, F.count_if(condition).alias("rows")), label
    )
    return materialized_df, observation.get["rows"]


@contextmanager
def materialized(rows: DataFrame, label: str) -> Iterator[DataFrame]:
    """Materialize ``rows`` for the duration of a ``with`` block, then delete the scratch files.

    Use this for work that repeats throughout a long-running feed.
    """
    folder = _create_work_folder(rows.sparkSession, label)
    try:
        yield _read_materialized(rows, folder.path)
    finally:
        folder.discard()


def _create_work_folder(spark: SparkSession, label: str) -> WorkFolder:
    root = get_scratch_root(spark)
    return FileSystem(spark, root).work_folder(root, f"carveout-{label}")


def _read_materialized(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.parquet(f"{folder}/rows")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{folder}/rows")
