"""Load snapshot tables by name, using their stored schemas."""

import hashlib
from collections.abc import Iterable, Mapping
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carveout.errors import PlanError, StorageError
from carveout.functions.frames import Tables, union_all
from carveout.functions.hashing import row_hash
from carveout.session import run_concurrently
from carveout.sources.database import Database
from carveout.sources.files import FileSystem

PARQUET_SUFFIX = ".parquet"

Source = str | Tables


def load_tables(
    spark: SparkSession, source: Source, names: Iterable[str] | None = None
) -> dict[str, DataFrame]:
    """Lazily load the named tables from a source, or all tables by default. No rows are read.

    A source is a folder with one ``<table>.parquet`` file or folder, or one ``<table>`` folder, per
    table; a database written by this library; or a mapping of table names to DataFrames.
    """
    if isinstance(source, Mapping):
        return {
            name: source[name]
            for name in _select_table_names(source, names, "the source")
        }
    database = Database(spark, source)
    if version := database.latest():
        return {
            n: version.table(n)
            for n in _select_table_names(version.manifest.tables, names, source)
        }
    paths = list_table_paths(database.files, database.path)
    selected_names = _select_table_names(paths, names, source)
    dfs = run_concurrently(
        spark, lambda name: spark.read.parquet(paths[name]), selected_names
    )
    return dict(zip(selected_names, dfs))


def load_catalog_tables(
    spark: SparkSession, namespace: str, names: Iterable[str] | None = None
) -> dict[str, DataFrame]:
    """Load the named tables (default: all) from a catalog namespace, regardless of format."""
    available = [
        table.name
        for table in spark.catalog.listTables(namespace)
        if not table.isTemporary
    ]
    return {
        n: spark.table(f"{namespace}.`{n}`")
        for n in _select_table_names(available, names, namespace)
    }


def snapshot_fingerprint(tables: Tables) -> str:
    """Return a digest of the table names, schemas, and file paths, sizes and modification times.

    Row data is read only for tables that aren't backed by files.
    """
    dfs, spark = [], next(iter(tables.values())).sparkSession
    files_by_table = {name: df.inputFiles() for name, df in tables.items()}
    if paths := sorted(
        {unquote(path) for files in files_by_table.values() for path in files}
    ):
        dfs.append(spark.read.format("binaryFile").load(paths).drop("content"))
    dfs += [df for name, df in tables.items() if not files_by_table[name]]
    hashes_df = union_all(df.select(row_hash(df.schema).alias("hash")) for df in dfs)
    checksum = hashes_df.agg(F.sum(F.col("hash").cast("decimal(28,0)"))).first()[0]
    schemas = sorted((name, df.schema.simpleString()) for name, df in tables.items())
    return hashlib.sha256(f"{schemas} {checksum}".encode()).hexdigest()


def list_table_paths(fs: FileSystem, folder: str) -> dict[str, str]:
    """Return the path of each table in a snapshot folder, keyed by table name."""
    if not fs.is_folder(folder):
        raise StorageError(f"there is no folder {folder}")
    paths: dict[str, str] = {}
    for entry in fs.visible_names(folder):
        name = entry.removesuffix(PARQUET_SUFFIX)
        path = f"{folder}/{entry}"
        if (name != entry or fs.is_folder(path)) and paths.setdefault(
            name, path
        ) != path:
            raise StorageError(f"{folder} holds table {name} twice")
    return paths


def _select_table_names(
    available: Iterable[str], names: Iterable[str] | None, source_name: str
) -> list[str]:
    available = list(available)
    names = available if names is None else list(dict.fromkeys(names))
    if missing := [name for name in names if name not in available]:
        raise PlanError(f"{source_name} has no table {', '.join(missing)}")
    return names
