"""A versioned folder of Parquet tables with atomic commits.

Parquet has no transactions, so changes are staged in a hidden draft folder and published by
renaming that folder::

    <database>/v000001/_manifest.json
    <database>/v000001/<table>/part-*.parquet
    <database>/v000001/_reports/<report>/part-*.parquet

The first version is self-contained and readable by any Parquet reader. Later versions contain only
the changed files; their manifests reference the earlier files still in use. Published files are
never modified or deleted. Only one writer per database may run at a time.
"""

import re
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass, field, replace
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from carveout.errors import StorageError
from carveout.functions.frames import Tables, create_empty_df
from carveout.session import run_concurrently
from carveout.sources.files import FileSystem

MANIFEST_FILE = "_manifest.json"
DRAFT_PREFIX = "_draft"

_VERSION_FOLDER_RE = re.compile(r"v(\d{6,})")
_TABLE_NAME_RE = re.compile(r"[^\W_][\w .$-]*")


@dataclass(frozen=True)
class StoredTable:
    """A table's schema and its folder or file paths, relative to the database root."""

    schema: StructType
    paths: tuple[str, ...]


@dataclass
class Manifest:
    """The tables and reports in a version. ``facts`` holds database metadata recorded by jobs."""

    tables: dict[str, StoredTable] = field(default_factory=dict)
    reports: dict[str, StoredTable] = field(default_factory=dict)
    facts: dict[str, Any] = field(default_factory=dict)

    def to_json(self) -> dict[str, Any]:
        def serialize_tables(tables: Mapping[str, StoredTable]) -> dict[str, Any]:
            return {
                name: {
                    "paths": tables[name].paths,
                    "schema": tables[name].schema.jsonValue(),
                }
                for name in sorted(tables)
            }

        return {
            "facts": self.facts,
            "tables": serialize_tables(self.tables),
            "reports": serialize_tables(self.reports),
        }

    @classmethod
    def from_json(cls, data: Mapping[str, Any]) -> "Manifest":
        def parse_tables(entries: Mapping[str, Any]) -> dict[str, StoredTable]:
            return {
                name: StoredTable(
                    StructType.fromJson(entry["schema"]), tuple(entry["paths"])
                )
                for name, entry in entries.items()
            }

        return cls(
            parse_tables(data["tables"]), parse_tables(data["reports"]), data["facts"]
        )


class Database:
    """A handle to the database at ``path``, which may not have a published version yet."""

    def __init__(self, spark: SparkSession, path: str, fs: FileSystem | None = None):
        self.spark = spark
        self.files = fs or FileSystem(spark, path)
        self.path = self.files.qualified(path)
        self._last_seen = 0

    def latest(self) -> "Version | None":
        """Return the latest published version, or None.

        Once a version has been found, later calls probe for newer ones without listing the folder.
        """
        if number := self._last_seen:
            while self.files.exists(f"{self.path}/{_version_folder(number + 1)}"):
                number += 1
        else:
            matches = map(_VERSION_FOLDER_RE.fullmatch, self.files.names(self.path))
            number = max((int(match[1]) for match in matches if match), default=0)
        self._last_seen = number
        if not number:
            return None
        manifest_json = self.files.read_json(
            f"{self.path}/{_version_folder(number)}/{MANIFEST_FILE}"
        )
        return Version(self, number, Manifest.from_json(manifest_json))

    def open(self) -> "Version":
        """Return the latest published version, raising ``StorageError`` if there is none."""
        version = self.latest()
        if version is None:
            raise StorageError(f"no database has been published at {self.path}")
        return version

    def create(self) -> "Draft":
        """Start the first version, refusing a folder that already holds data."""
        if self.files.visible_names(self.path):
            raise StorageError(f"{self.path} already holds data")
        return Draft(self, 1, Manifest())

    def revise(self) -> "Draft":
        """Start a draft based on the latest version, or a first draft if there is none."""
        version = self.latest()
        return version.revise() if version else self.create()


class Version:
    """A single database version. Its DataFrames remain valid as later versions are published."""

    def __init__(self, database: Database, number: int, manifest: Manifest):
        self.database = database
        self.number = number
        self.manifest = manifest

    @property
    def facts(self) -> Mapping[str, Any]:
        return self.manifest.facts

    def stored(self, name: str) -> StoredTable:
        if name not in self.manifest.tables:
            raise StorageError(f"{self.database.path} has no table {name}")
        return self.manifest.tables[name]

    def table(self, name: str) -> DataFrame:
        return self._read(self.stored(name))

    def tables(self) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in self.manifest.tables}

    def report(self, name: str) -> DataFrame:
        if name not in self.manifest.reports:
            raise StorageError(f"{self.database.path} has no report {name}")
        return self._read(self.manifest.reports[name])

    def added(self, name: str) -> DataFrame:
        """Return the rows this version wrote to a table, excluding those in inherited files."""
        stored_table = self.stored(name)
        version_prefix = f"{_version_folder(self.number)}/"
        paths = tuple(
            path for path in stored_table.paths if path.startswith(version_prefix)
        )
        return self._read(replace(stored_table, paths=paths))

    def read_files(self, name: str, files: Collection[str]) -> DataFrame:
        """Read only the given ``files`` of a table."""
        return self._read(replace(self.stored(name), paths=tuple(files)))

    def files(self, name: str) -> set[str]:
        """Return a published table's data file paths, relative to the database root."""
        return set(map(relative_path, self.table(name).inputFiles()))

    def revise(self) -> "Draft":
        """Start a draft of the next version."""
        base = self.manifest
        manifest = Manifest(dict(base.tables), dict(base.reports), dict(base.facts))
        return Draft(self.database, self.number + 1, manifest)

    def locate(self, path: str) -> str:
        """Resolve a manifest path to an absolute path."""
        return f"{self.database.path}/{path}"

    def _read(self, stored_table: StoredTable) -> DataFrame:
        spark = self.database.spark
        if not stored_table.paths:
            return create_empty_df(spark, stored_table.schema)
        return spark.read.schema(stored_table.schema).parquet(
            *map(self.locate, stored_table.paths)
        )


class Draft(Version):
    """An uncommitted version. It reads its own writes, which others see only after ``publish``.

    When used as a context manager, an unpublished draft is deleted on exit.
    """

    def __init__(self, database: Database, number: int, manifest: Manifest):
        super().__init__(database, number, manifest)
        self._name = _version_folder(number)
        self._own = database.files.work_folder(
            database.path, DRAFT_PREFIX, create=False
        )
        self.folder = self._own.path

    def __enter__(self) -> "Draft":
        return self

    def __exit__(self, *_) -> None:
        self.discard()

    def take_over(self, folder: str, schemas: Mapping[str, StructType]) -> None:
        """Resume an interrupted run's draft, reusing any tables in ``schemas`` that it contains.

        That draft is completed and published, but never deleted, since this run didn't create it.
        """
        self.folder = folder
        for name in schemas.keys() & set(self.database.files.names(folder)):
            self.put(name, schemas[name], fill=lambda path: None)

    def write(self, name: str, df: DataFrame) -> None:
        """Create a table, or overwrite its rows and schema."""
        self.put(name, df.schema, df.write.parquet)

    def write_all(self, tables: Tables) -> None:
        run_concurrently(
            self.database.spark, lambda name: self.write(name, tables[name]), tables
        )

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows to a table with a matching schema, creating the table if needed."""
        self.put(name, df.schema, df.write.parquet, append=True)

    def replace_files(self, name: str, files: Collection[str], df: DataFrame) -> None:
        """Replace the given ``files`` of a table with ``df``, leaving its other files unchanged."""
        if files:
            retained_files = self.files(name) - set(files)
            self.manifest.tables[name] = replace(
                self.stored(name), paths=tuple(sorted(retained_files))
            )
        self.append(name, df)

    def keep_columns(self, name: str, columns: Collection[str]) -> None:
        """Prune a table's schema to ``columns`` without rewriting its data files."""
        stored_table = self.stored(name)
        schema = StructType(
            [column for column in stored_table.schema if column.name in columns]
        )
        self.manifest.tables[name] = replace(stored_table, schema=schema)

    def drop(self, name: str) -> None:
        self.manifest.tables.pop(name, None)

    def write_report(self, name: str, df: DataFrame) -> None:
        """Write a report about the database, stored separately from its data tables."""
        self.put_report(name, df.schema, df.write.parquet)

    def put(
        self,
        name: str,
        schema: StructType,
        fill: Callable[[str], None],
        append: bool = False,
    ) -> None:
        """Write a table's new folder via ``fill``. A draft allows one such folder per table."""
        if not _TABLE_NAME_RE.fullmatch(name):
            raise StorageError(f"{name!r} can't be used as a table's folder name")
        existing = self.manifest.tables.get(name) if append else None
        if existing and existing.schema.simpleString() != schema.simpleString():
            raise StorageError(
                f"table {name} is {existing.schema.simpleString()}, not {schema.simpleString()}"
            )
        path = f"{self._name}/{name}"
        fill(self.locate(path))
        paths = (*existing.paths, path) if existing else (path,)
        self.manifest.tables[name] = StoredTable(schema.toNullable(), paths)

    def put_report(
        self, name: str, schema: StructType, fill: Callable[[str], None]
    ) -> None:
        """Write a report's folder via ``fill``, unless a resumed draft already contains it."""
        path = f"{self._name}/_reports/{name}"
        if self.folder == self._own.path or not self.database.files.exists(
            self.locate(path)
        ):
            fill(self.locate(path))
        self.manifest.reports[name] = StoredTable(schema.toNullable(), (path,))

    def publish(self, **facts: Any) -> Version:
        """Atomically commit all changes, along with any new or updated ``facts``."""
        self.manifest.facts.update(facts)
        fs = self.database.files
        fs.write_json(f"{self.folder}/{MANIFEST_FILE}", self.manifest.to_json())
        fs.move(self.folder, f"{self.database.path}/{self._name}")
        return Version(self.database, self.number, self.manifest)

    def discard(self) -> None:
        """Delete the draft's own staging folder. This is a no-op after ``publish``."""
        self._own.discard()

    def locate(self, path: str) -> str:
        version, _, subpath = path.partition("/")
        return (
            f"{self.folder}/{subpath}"
            if version == self._name
            else super().locate(path)
        )


def _version_folder(number: int) -> str:
    return f"v{number:06d}"


def relative_path(file_uri: str) -> str:
    """Return the ``<version>/<table>/<file>`` path of a data file URI."""
    return unquote("/".join(file_uri.split("/")[-3:]))
