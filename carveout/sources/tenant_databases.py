"""Read and write per-tenant databases under a common root, for all tenants at once.

Each tenant is stored in a ``tenant_db=<id>`` directory. Tenant names are stored in the manifests
rather than in paths, because they may differ only in case, whitespace or Unicode normalization, or
contain slashes.
"""

import re
from collections.abc import Callable, Iterable, Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from carveout.errors import StorageError
from carveout.functions.columns import column
from carveout.functions.frames import create_empty_df, create_local_df
from carveout.operators.joins import estimate_max_bytes
from carveout.operators.tenants import check_tenant_count
from carveout.session import run_concurrently
from carveout.sources.database import (
    DRAFT_PREFIX,
    Database,
    Draft,
    Manifest,
    StoredTable,
    Version,
)
from carveout.sources.files import FileSystem

TENANT_ID = "tenant_db"

# Each task writes one file per tenant, so its input is sized for every file to reach the target.
# Above MAX_FILES_PER_TASK tenants that input gets too large, so rows are rebalanced by tenant.
TARGET_FILE_BYTES = 64 * 1024 * 1024
MAX_FILES_PER_TASK = 64

_MAX_TASKS = 2**31 - 1
_TENANT_FOLDER = re.compile(rf"{TENANT_ID}=(-?\d+)")


class TenantDatabases:
    """Root directory of a split. Each subdirectory is a self-contained, movable ``Database``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.files = FileSystem(spark, path)
        self.path = self.files.qualified(path)
        self._opened: dict[int, Database] = {}

    def database(self, tenant_id: int) -> Database:
        if tenant_id not in self._opened:
            path = f"{self.path}/{TENANT_ID}={tenant_id}"
            self._opened[tenant_id] = Database(self.spark, path, self.files)
        return self._opened[tenant_id]

    def tenant_ids(self) -> list[int]:
        """Return the IDs of all tenants that have a directory, published or not."""
        return _list_tenant_ids(self.files, self.path)

    def published(self) -> dict[int, Version]:
        """Return the latest version of each published database, keyed by tenant ID."""
        ids = self.tenant_ids()
        versions = run_concurrently(
            self.spark, lambda id_: self.database(id_).latest(), ids
        )
        return {id_: version for id_, version in zip(ids, versions) if version}

    def require_published(self) -> dict[int, Version]:
        """Like ``published``, but raise ``StorageError`` if no database has been published."""
        if not (versions := self.published()):
            raise StorageError(f"no database has been published under {self.path}")
        return versions

    def abandoned_drafts(self) -> list[str]:
        """List drafts left by killed runs and never resumed. Cleanup is left to the user."""
        folders = [self.path, *(self.database(id_).path for id_ in self.tenant_ids())]
        return [
            f"{folder}/{name}"
            for folder in folders
            for name in self.files.names(folder)
            if name.startswith(DRAFT_PREFIX)
        ]

    def table(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Read a table across all published databases, with ``tenant`` as the first column.

        If no database has the table, return an empty DataFrame when ``schema`` is given and raise
        ``StorageError`` otherwise.
        """
        return self._named(name, lambda manifest: manifest.tables, schema)

    def report(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Read a report across all published databases. See ``table``."""
        return self._named(name, lambda manifest: manifest.reports, schema)

    def scan(self, stored: Iterable[tuple[Version, StoredTable]]) -> DataFrame:
        """Read a table from multiple databases in a single scan, adding ``TENANT_ID``."""
        stored = list(stored)
        if len({table.schema.simpleString() for _, table in stored}) > 1:
            raise StorageError(
                f"the databases under {self.path} differ in a table's schema"
            )
        paths = [
            version.locate(path) for version, table in stored for path in table.paths
        ]
        reader = self.spark.read.schema(_with_tenant_id(stored[0][1].schema))
        return reader.option("basePath", self.path).parquet(*paths)

    def _named(
        self,
        name: str,
        get_tables: Callable[[Manifest], Mapping[str, StoredTable]],
        schema: StructType | None,
    ) -> DataFrame:
        versions = {
            i: v for i, v in self.published().items() if name in get_tables(v.manifest)
        }
        if versions:
            df = self.scan((v, get_tables(v.manifest)[name]) for v in versions.values())
        elif schema is not None:
            df = create_empty_df(self.spark, _with_tenant_id(schema))
        else:
            raise StorageError(f"no database under {self.path} holds {name!r}")
        tenant_names = {
            id_: version.facts["tenant"] for id_, version in versions.items()
        }
        return with_tenant_names(df, tenant_names)


class JointDraft:
    """Drafts of multiple tenant databases that are written together.

    Each table is written once, partitioned by tenant, and each partition directory is then renamed
    into its draft. Writes are parallelized across tasks regardless of tenant size.
    """

    def __init__(self, root: TenantDatabases, drafts: Mapping[int, Draft]):
        self.drafts = dict(drafts)
        self._root = root

    def __enter__(self) -> "JointDraft":
        return self

    def __exit__(self, *_) -> None:
        self.discard()

    def only(self, tenant_ids: Iterable[int]) -> "JointDraft":
        """Return a view of the same drafts that writes only to the given tenants."""
        return JointDraft(self._root, {id_: self.drafts[id_] for id_ in tenant_ids})

    def table(self, name: str) -> DataFrame:
        """Read a table across all drafts, with ``TENANT_ID``. Valid only until ``publish``."""
        return self._root.scan(
            (draft, draft.stored(name)) for draft in self.drafts.values()
        )

    def write(self, name: str, rows: DataFrame, append: bool = False) -> None:
        """Write rows to the drafts by their ``TENANT_ID``. The write is atomic per draft."""
        schema = rows.drop(TENANT_ID).schema

        def add_partition(
            draft: Draft, write_files: Callable[[str], None], has_rows: bool
        ) -> None:
            if has_rows or not (append and name in draft.manifest.tables):
                draft.put(name, schema, write_files, append)

        self._deal(rows, add_partition)

    def write_report(self, name: str, rows: DataFrame) -> None:
        schema = rows.drop(TENANT_ID).schema
        self._deal(
            rows,
            lambda draft, write_files, has_rows: draft.put_report(
                name, schema, write_files
            ),
        )

    def publish(self, **facts: Any) -> list[Version]:
        """Publish all drafts. Each database is committed independently."""
        drafts = self.drafts.values()
        return run_concurrently(
            self._root.spark, lambda draft: draft.publish(**facts), drafts
        )

    def discard(self) -> None:
        """Delete this run's unpublished drafts."""
        for draft in self.drafts.values():
            draft.discard()

    def _deal(
        self, rows: DataFrame, add_partition: Callable[[Draft, Callable, bool], None]
    ) -> None:
        """Stage rows partitioned by tenant, then move each partition into its draft.

        A tenant with no rows gets an empty Parquet file, so that any reader can infer the schema.
        """
        files = self._root.files
        staging = files.work_folder(self._root.path, DRAFT_PREFIX)

        def add_to_draft(tenant_id: int) -> None:
            partition_path = f"{staging.path}/rows/{TENANT_ID}={tenant_id}"

            def move_partition(target: str) -> None:
                if tenant_id not in ids_with_rows:
                    files.copy(f"{staging.path}/empty", partition_path)
                files.move(partition_path, target)

            add_partition(
                self.drafts[tenant_id], move_partition, tenant_id in ids_with_rows
            )

        try:
            self._in_full_files(rows).write.partitionBy(TENANT_ID).parquet(
                f"{staging.path}/rows"
            )
            ids_with_rows = set(_list_tenant_ids(files, f"{staging.path}/rows"))
            if self.drafts.keys() - ids_with_rows:
                rows.drop(TENANT_ID).limit(0).write.parquet(f"{staging.path}/empty")
            run_concurrently(self._root.spark, add_to_draft, self.drafts)
        finally:
            staging.discard()

    def _in_full_files(self, rows: DataFrame) -> DataFrame:
        """Coalesce toward the target file size, but not below the default parallelism."""
        if len(self.drafts) > MAX_FILES_PER_TASK:
            return rows.hint("rebalance", TENANT_ID)
        num_tasks = estimate_max_bytes(rows) // (
            TARGET_FILE_BYTES * max(1, len(self.drafts))
        )
        parallelism = self._root.spark.sparkContext.defaultParallelism
        return rows.coalesce(min(max(num_tasks, parallelism), _MAX_TASKS))


def with_tenant_names(rows: DataFrame, tenant_names: Mapping[int, str]) -> DataFrame:
    """Replace ``TENANT_ID`` with a leading ``tenant`` column containing the tenant name."""
    check_tenant_count(tenant_names)
    records = ({TENANT_ID: id_, "__name": name} for id_, name in tenant_names.items())
    tenants_df = create_local_df(
        rows.sparkSession, records, f"{TENANT_ID} bigint, __name string"
    )
    data_cols = map(column, rows.drop(TENANT_ID).columns)
    joined_df = rows.join(F.broadcast(tenants_df), TENANT_ID)
    return joined_df.select(F.col("__name").alias("tenant"), *data_cols)


def _with_tenant_id(schema: StructType) -> StructType:
    return StructType([*schema.fields, StructField(TENANT_ID, LongType())])


def _list_tenant_ids(files: FileSystem, folder: str) -> list[int]:
    matches = map(_TENANT_FOLDER.fullmatch, files.names(folder))
    return sorted(int(match[1]) for match in matches if match)
