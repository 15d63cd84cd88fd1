"""Read file streams and apply each micro-batch to a database exactly once."""

import uuid
from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from carveout.errors import StorageError
from carveout.jobs.extract import begin_tenant_transaction
from carveout.operators.ownership import Ownership
from carveout.operators.tenants import Tenant, require_known_tenant
from carveout.sources.compaction import CompactionSpec, compact_small_parts
from carveout.sources.database import Database, Draft, Version
from carveout.sources.files import FileSystem

CHECKPOINT_FOLDER = "_feeds"

# Process a backlog in bounded micro-batches, so that a failure replays only the last one.
FILES_PER_BATCH = 10_000

# By default, Spark silently skips files that are over a week older than the newest file.
MAX_FILE_AGE = "36500d"


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream existing and new Parquet files from a directory, or a single Parquet file."""
    options = {"maxFilesPerTrigger": files_per_batch, "maxFileAge": MAX_FILE_AGE}
    if not FileSystem(spark, path).is_folder(path):
        # The file source requires a directory or a glob, so express a single file as a glob.
        folder, _, name = path.rpartition("/")
        path = f"{folder}/{{{name}}}"
    return spark.readStream.schema(schema).options(**options).parquet(path)


@dataclass(frozen=True)
class Batch:
    """A micro-batch's rows and its batch ID, which is unique only within one checkpoint."""

    rows: DataFrame
    feed: str
    progress_id: str
    number: int

    @property
    def facts(self) -> dict[str, Any]:
        """Metadata to commit together with the batch's rows."""
        return {
            f"feed {self.feed}": {"progress_id": self.progress_id, "batch": self.number}
        }

    def is_in(self, version: Version) -> bool:
        """Return whether this batch has already been committed to the database.

        If the checkpoint was lost, batch IDs restart and the same files are read again. Applying
        such a batch would duplicate rows and skipping it would lose data, so ``StorageError`` is
        raised.
        """
        last_commit = version.facts.get(f"feed {self.feed}")
        if last_commit and last_commit["progress_id"] != self.progress_id:
            path = version.database.path
            raise StorageError(
                f"{path} was fed {self.feed} before, but that progress is gone"
            )
        return last_commit is not None and last_commit["batch"] >= self.number


def start_stream(
    stream_df: DataFrame,
    target: str,
    name: str,
    process_batch: Callable[[Batch], None],
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that calls ``process_batch`` on each micro-batch.

    Without a ``trigger_interval``, the query processes all available data and then stops. The
    checkpoint is stored inside ``target``, so that it moves with the data.
    """
    checkpoint_path = f"{target}/{CHECKPOINT_FOLDER}/{name}"
    files = FileSystem(stream_df.sparkSession, target)
    id_path = f"{checkpoint_path}/progress_id.json"
    if not files.exists(id_path):
        files.write_json(id_path, uuid.uuid4().hex)
    progress_id = files.read_json(id_path)

    writer = stream_df.writeStream.foreachBatch(
        lambda batch_df, batch_id: process_batch(
            Batch(batch_df, name, progress_id, batch_id)
        )
    )
    writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    return writer.option("checkpointLocation", checkpoint_path).start()


def stream_to_database(
    stream_df: DataFrame,
    ownership: Ownership,
    tenant: Tenant,
    target: str,
    name: str,
    apply_batch: Callable[[Draft, DataFrame], None],
    compaction_spec: CompactionSpec,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Apply each micro-batch to a draft of the tenant database with ``apply_batch``, then publish.

    The tables in ``compaction_spec`` gain a part per batch, so their small parts are compacted.
    """
    require_known_tenant(ownership.tables, ownership.directory, tenant)
    database = Database(stream_df.sparkSession, target)

    def process_batch(batch: Batch) -> None:
        with begin_tenant_transaction(database, tenant) as draft:
            if not batch.is_in(draft):
                apply_batch(draft, batch.rows)
                compact_small_parts(draft.publish(**batch.facts), compaction_spec)

    return start_stream(stream_df, database.path, name, process_batch, trigger_interval)
