"""Copy-on-write merges into a stored table that rewrite only the files containing changed keys."""

import json
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carveout.functions.columns import column, is_integral
from carveout.operators.joins import lookup_join, estimate_max_bytes
from carveout.sources.database import Draft, relative_path
from carveout.sources.scratch import materialize_counting, materialized

# Below this size, rewriting all rows on the next merge is cheaper than clustering them by key now.
MIN_CLUSTERED_BYTES = 256 * 1024 * 1024

_FILE_COL = "__file"
_MERGE_KEY_COL = "__merge_key"


def find_files_with_keys(
    draft: Draft, table: str, key: str, keys_df: DataFrame
) -> list[str]:
    """Return the table's files that contain a ``key`` value from ``keys_df``, including null.

    Each file's min/max key statistics are computed once and cached in the database's facts. Files
    whose range covers no requested key are skipped, so the cost scales with the requested keys
    rather than the table size.
    """
    ranges = _get_file_key_ranges(draft, table, key)
    boundaries = sorted(
        {bound for low, high, _ in ranges.values() for bound in (low, high)} - {None}
    )
    segments_df = keys_df.select(
        _segment_index(key_position(keys_df, key), boundaries)
    ).distinct()
    segments = {segment for (segment,) in segments_df.collect()}
    sorted_segments = sorted(segments - {None})

    def may_contain_keys(low: int | None, high: int | None, has_null: bool) -> bool:
        if has_null and None in segments:
            return True
        if low is None:
            return False
        first, last = (2 * bisect_left(boundaries, bound) + 1 for bound in (low, high))
        return bisect_left(sorted_segments, first) < bisect_right(sorted_segments, last)

    if not (
        candidates := [
            file for file, stats in ranges.items() if may_contain_keys(*stats)
        ]
    ):
        return []
    null_safe_key = F.struct(column(key)).alias(_MERGE_KEY_COL)
    stored_df = _with_file_path(draft.read_files(table, candidates)).select(
        null_safe_key, _FILE_COL
    )
    return _collect_file_paths(
        lookup_join(stored_df, keys_df.select(null_safe_key), [_MERGE_KEY_COL], "semi")
    )


def replace_by_key(
    draft: Draft, table: str, key: str, keys_df: DataFrame, df: DataFrame
) -> bool:
    """Replace the table's rows for the distinct keys in ``keys_df`` with the rows of ``df``.

    Applies inserts, updates and deletes in a single merge. Unchanged rows do not trigger a file
    rewrite. Returns whether the table changed.
    """
    stored_df = _with_file_path(draft.table(table))
    current_df = lookup_join(
        stored_df, keys_df.select(column(key)), [key], "semi", sample=False
    )
    diff_df = (
        current_df.unionByName(df.withColumn(_FILE_COL, F.lit(None)))
        .groupBy(*map(column, df.columns))
        .agg(F.max(_FILE_COL).alias(_FILE_COL), F.count("*").alias("__sides"))
        .filter(F.col("__sides") == 1)
        .drop("__sides")
    )
    diff_df, diff_count = materialize_counting(diff_df, "merge", F.lit(True))
    if not diff_count:
        return False
    stale_df = diff_df.filter(F.col(_FILE_COL).isNotNull())
    incoming_df = diff_df.filter(F.col(_FILE_COL).isNull()).drop(_FILE_COL)
    files = _collect_file_paths(stale_df)
    affected_df = draft.read_files(table, files)
    retained_df = lookup_join(
        affected_df, stale_df.select(column(key)), [key], "anti", sample=False
    )
    draft.replace_files(
        table, files, _cluster_by_key(retained_df.unionByName(incoming_df), key)
    )
    return True


def upsert_aggregates(
    draft: Draft,
    table: str,
    key: str,
    df: DataFrame,
    agg_funcs: Mapping[str, Callable[[str], Column]],
) -> None:
    """Upsert ``df`` into a table with one row per ``key``, aggregating each non-key column.

    The functions in ``agg_funcs`` must support re-aggregating their results, like sum, min and max.
    """

    def aggregate_by_key(input_df: DataFrame) -> DataFrame:
        return input_df.groupBy(column(key)).agg(
            *(f(name).alias(name) for name, f in agg_funcs.items())
        )

    if table not in draft.manifest.tables:
        draft.write(table, _cluster_by_key(aggregate_by_key(df), key))
        return
    with materialized(aggregate_by_key(df), "increments") as increments_df:
        files = find_files_with_keys(draft, table, key, increments_df)
        totals_df = aggregate_by_key(
            draft.read_files(table, files).unionByName(increments_df)
        )
        draft.replace_files(table, files, _cluster_by_key(totals_df, key))


def _cluster_by_key(df: DataFrame, key: str) -> DataFrame:
    """Range-partition large inputs by key, so changes (mostly to recent keys) touch few files."""
    is_large = estimate_max_bytes(df) > MIN_CLUSTERED_BYTES
    return df.repartitionByRange(key_position(df, key)) if is_large else df


def key_position(df: DataFrame, key: str) -> Column:
    """Map the key to a bigint: its value if integral, otherwise its hash. Nulls are preserved."""
    if is_integral(df, key):
        return column(key).cast("bigint")
    return F.when(column(key).isNotNull(), F.xxhash64(column(key)))


def _get_file_key_ranges(draft: Draft, table: str, key: str) -> dict[str, list]:
    """Return each file's min and max key position and whether it contains a null key."""
    fact_name = f"ranges of {table}.{key}"
    files = draft.files(table)
    ranges = {
        file: stats
        for file, stats in draft.facts.get(fact_name, {}).items()
        if file in files
    }
    if new_files := files - ranges.keys():
        df = _with_file_path(draft.read_files(table, sorted(new_files)))
        position = key_position(df, key)
        has_null = F.bool_or(position.isNull())
        stats_df = df.groupBy(_FILE_COL).agg(F.min(position), F.max(position), has_null)
        ranges |= dict.fromkeys(new_files, [None, None, False])
        ranges |= {relative_path(file): stats for file, *stats in stats_df.collect()}
    draft.manifest.facts[fact_name] = ranges
    return ranges


def _segment_index(position: Column, boundaries: list[int]) -> Column:
    """Binary search ``boundaries``, returning 2n + 1 on boundary n and 2n in the gap before it."""
    boundary_array = F.from_json(F.lit(json.dumps(boundaries)), "array<bigint>")
    steps = F.lit([2**bit for bit in range(len(boundaries).bit_length(), -1, -1)])

    def advance(index: Column, step: Column) -> Column:
        return F.when(
            F.get(boundary_array, index + step - 1) < position, index + step
        ).otherwise(index)

    def to_segment(index: Column) -> Column:
        return 2 * index + F.get(boundary_array, index).eqNullSafe(position).cast("int")

    return F.when(
        position.isNotNull(), F.aggregate(steps, F.lit(0), advance, to_segment)
    )


def _with_file_path(df: DataFrame) -> DataFrame:
    return df.withColumn(_FILE_COL, F.col("_metadata.file_path"))


def _collect_file_paths(df: DataFrame) -> list[str]:
    """Collect distinct file paths. The result is bounded by Spark's file listing for the scan."""
    return [
        relative_path(row[_FILE_COL])
        for row in df.select(_FILE_COL).distinct().collect()
    ]
