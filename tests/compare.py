"""Test helpers for comparing results as multisets and inspecting query plans and files."""

from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession

from carveout.operators import joins

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"

# Maps DuckDB type names to their Spark equivalents where the two differ.
SPARK_TYPES = {"integer": "int", "varchar": "string", "timestamp": "timestamp_ntz"}


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Count the occurrences of each row for order-insensitive comparison."""
    return Counter(
        map(_to_hashable, rows.collect() if isinstance(rows, DataFrame) else rows)
    )


def values(df: DataFrame, column: str = "id") -> list:
    """Collect a column's values in ascending order, nulls first."""
    return [row[0] for row in df.select(column).orderBy(column).collect()]


def assert_matches_sql(actual: DataFrame, expected: duckdb.DuckDBPyRelation) -> None:
    """Assert that column names, order and types match, and that the rows match as multisets."""
    types = [
        SPARK_TYPES.get(name, name) for name in (str(t).lower() for t in expected.types)
    ]
    assert actual.dtypes == list(zip(expected.columns, types))
    actual_rows = to_multiset(actual)
    expected_rows = to_multiset(expected.fetchall())
    extra = list(actual_rows - expected_rows)[:3]
    missing = list(expected_rows - actual_rows)[:3]
    assert (
        not extra and not missing
    ), f"surplus {extra!s:.600}, lacking {missing!s:.600}"


def get_file_mtimes(folder: str) -> dict[Path, int]:
    """Return the modification time of every file under a local directory."""
    paths = Path(folder.removeprefix("file:")).rglob("*")
    return {path: path.stat().st_mtime_ns for path in paths if path.is_file()}


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def plans_for_huge_tables(spark: SparkSession) -> Iterator[None]:
    """Force small tables to use the large-table join plans: packed, shuffled and salted."""
    original_threshold = spark.conf.get(BROADCAST_THRESHOLD_KEY)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(joins, "SAMPLE_FRACTION", 1.0)
        patch.setattr(joins, "MIN_SKEWED_BYTES", 0)
        spark.conf.set(BROADCAST_THRESHOLD_KEY, "-1")
        try:
            yield
        finally:
            spark.conf.set(BROADCAST_THRESHOLD_KEY, original_threshold)


def _to_hashable(value):
    if isinstance(value, float):
        return f"{value:.12g}"
    if isinstance(value, dict):
        return tuple(sorted((key, _to_hashable(item)) for key, item in value.items()))
    if isinstance(value, list | tuple):
        return tuple(map(_to_hashable, value))
    return bytes(value) if isinstance(value, bytearray) else value
