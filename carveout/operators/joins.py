"""Skew-tolerant many-to-one join for inputs of any size, used by every ownership check.

Child tables are skewed: a single standing order, an anonymous client or the null key can account
for a third of the rows. ``lookup_join`` picks one of three strategies based on its input sizes:

* The parent side fits under ``spark.sql.autoBroadcastJoinThreshold``: it is broadcast.
* Only the child side is small, as in a micro-batch: the parent side is semi-joined to the child
  keys and the matches are broadcast, so the large table is never shuffled.
* Neither side fits: both are shuffled. Each hot key is salted to spread its rows over several
  tasks, and its parent row is replicated for each salt.
"""

import math
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carveout.functions.columns import column, is_integral

# A key is hot if sampling shows that it would fill half a shuffle partition by itself. Keys and
# tables below these minimums are too small to cause a straggler task.
SAMPLE_FRACTION = 0.01
MIN_SAMPLED_ROWS = 20
MIN_SKEWED_BYTES = 256 * 1024

# Only the most frequent keys are salted; every other key has less than 0.1% of the rows.
MAX_SALTED_KEYS = 1000
SALTS_PER_PARTITION = 8

MAX_REMEMBERED_COUNTS = 10_000
_row_count_cache: dict[tuple[int, int], int] = {}

_SALT = "__salt"
_PARENT_SALT = "__parent_salt"

Sample = DataFrame | bool


def lookup_join(
    rows: DataFrame,
    parents: DataFrame,
    on: Mapping[str, str] | Sequence[str],
    how: str = "left",
    sample: Sample = True,
) -> DataFrame:
    """Join ``rows`` to ``parents``, which must have at most one row per join key.

    Args:
        on: The join keys of ``rows``, mapped to those of ``parents`` if their names differ.
        how: ``left`` and ``inner`` add the parent's non-key columns; ``semi`` and ``anti`` filter.
        sample: What to sample for hot keys if a shuffle is needed. ``True`` samples ``rows``.
            Pass the source table of ``rows`` if that is cheaper to rescan, or ``False`` if
            ``rows`` is already aggregated by the join key.
    """
    on = dict(on) if isinstance(on, Mapping) else dict(zip(on, on))
    keys = {name: f"__parent_key_{i}" for i, name in enumerate(on)}
    parents = parents.withColumnsRenamed(
        {on[name]: alias for name, alias in keys.items()}
    )
    join_conditions = [column(name) == F.col(alias) for name, alias in keys.items()]

    if fits_broadcast(parents):
        joined_df = rows.join(F.broadcast(parents), join_conditions, how)
    elif fits_broadcast(parents, as_many_as=rows):
        child_keys_df = rows.select(*map(column, keys)).distinct()
        matched_parents_df = parents.join(
            F.broadcast(child_keys_df), join_conditions, "semi"
        )
        joined_df = rows.join(F.broadcast(matched_parents_df), join_conditions, how)
    else:
        join_hint = _choose_shuffle_join_hint(parents)
        if salt_counts := _plan_salts(
            rows if sample is True else sample, parents, keys
        ):
            rows, parents = _add_salts(rows, parents, keys, salt_counts)
            join_conditions.append(F.col(_SALT) == F.col(_PARENT_SALT))
        joined_df = rows.join(parents.hint(join_hint), join_conditions, how)
    return joined_df.drop(*keys.values(), _SALT, _PARENT_SALT)


def estimate_max_bytes(df: DataFrame, as_many_as: DataFrame | None = None) -> int:
    """Estimate an upper bound on the stored size of ``df`` from the leaves of its logical plan.

    Assumes that ``df`` has no more rows than its inputs, or than ``as_many_as`` if given. Each
    input counts in full, ignoring filters and column pruning, and is scaled up if ``df`` has wider
    rows. An input of unknown size is treated as very large. Spark's own estimate is unsuitable: it
    multiplies the sizes of joined inputs, which greatly overestimates even a small chain of joins.
    """
    row_width = _estimate_row_width(df)
    total_bytes = 0
    for leaf in _get_plan_leaves(df if as_many_as is None else as_many_as):
        leaf_width = max(1, leaf.schema().defaultSize())
        total_bytes += (
            leaf.stats().sizeInBytes() * max(row_width, leaf_width) // leaf_width
        )
    return total_bytes


def fits_within(
    max_bytes: int, df: DataFrame, as_many_as: DataFrame | None = None
) -> bool:
    """Return whether both ``estimate_max_bytes`` and input rows times row width fit ``max_bytes``.

    Stored size alone is not a safe bound, as a million sequential ids compress to a few kilobytes.
    It is checked first so that rows are only counted for inputs with small files.
    """
    if estimate_max_bytes(df, as_many_as) > max_bytes:
        return False
    leaves = _get_plan_leaves(df if as_many_as is None else as_many_as)
    return (
        sum(_get_leaf_row_count(df.sparkSession, leaf) for leaf in leaves)
        * _estimate_row_width(df)
        <= max_bytes
    )


def fits_broadcast(df: DataFrame, as_many_as: DataFrame | None = None) -> bool:
    """Return whether ``df`` fits within the session's broadcast threshold. See ``fits_within``."""
    return fits_within(_get_broadcast_threshold(df), df, as_many_as)


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _get_broadcast_threshold(df: DataFrame) -> int:
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def _choose_shuffle_join_hint(parents: DataFrame) -> str:
    """Choose a shuffled hash join if each parent partition is small, otherwise a sort-merge join.

    The hash join avoids sorting the child side. A hint is needed either way, or Spark could still
    choose a broadcast based on the stored size.
    """
    max_hash_join_bytes = _get_broadcast_threshold(parents) * get_shuffle_partitions(
        parents
    )
    return "shuffle_hash" if fits_within(max_hash_join_bytes, parents) else "merge"


def _get_plan_leaves(df: DataFrame) -> list:
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return [leaves.apply(i) for i in range(leaves.size())]


def _estimate_row_width(df: DataFrame) -> int:
    return df._jdf.schema().defaultSize()


def _get_leaf_row_count(spark: SparkSession, leaf) -> int:
    """Return a plan leaf's row count. Stored tables are counted from file footers and cached."""
    if (max_rows := leaf.maxRows()).isDefined():
        return max_rows.get()
    cache_key = leaf.semanticHash(), leaf.stats().sizeInBytes()
    if (row_count := _row_count_cache.get(cache_key)) is None:
        if len(_row_count_cache) >= MAX_REMEMBERED_COUNTS:
            _row_count_cache.clear()
        leaf_jdf = spark._jvm.org.apache.spark.sql.classic.Dataset.ofRows(
            spark._jsparkSession, leaf
        )
        row_count = _row_count_cache[cache_key] = leaf_jdf.count()
    return row_count


def _plan_salts(
    sample: Sample, parents: DataFrame, keys: Mapping[str, str]
) -> dict[int, int]:
    """Map the hash of each hot key to its number of salts, most frequent key first.

    Sampling only affects load balancing: a hot key that it misses is joined correctly, unsalted.
    """
    if sample is False or fits_within(MIN_SKEWED_BYTES, sample):
        return {}
    if _key_types(sample, keys) != _key_types(parents, keys.values()):
        return {}
    key_counts = (
        sample.select(_key_hash(sample, keys).alias("hash"))
        .sample(SAMPLE_FRACTION, seed=0)
        .rollup("hash")
        .count()
        .orderBy(F.desc("count"), F.asc_nulls_first("hash"))
        .take(MAX_SALTED_KEYS + 1)
    )
    if not key_counts:
        return {}
    (_, sample_size), *top_keys = key_counts
    rows_per_partition = sample_size / get_shuffle_partitions(sample)
    return {
        key_hash: math.ceil(SALTS_PER_PARTITION * count / rows_per_partition)
        for key_hash, count in top_keys
        if count >= max(MIN_SAMPLED_ROWS, rows_per_partition / 2)
    }


def _key_hash(df: DataFrame, keys: Iterable[str]) -> Column:
    return F.xxhash64(*_widen_integral_keys(df, keys))


def _key_types(df: DataFrame, keys: Iterable[str]) -> list[str]:
    return [
        data_type for _, data_type in df.select(_widen_integral_keys(df, keys)).dtypes
    ]


def _widen_integral_keys(df: DataFrame, keys: Iterable[str]) -> list[Column]:
    """Return the key columns with integral types cast to bigint, so equal values hash equally."""
    return [column(k).cast("bigint") if is_integral(df, k) else column(k) for k in keys]


def _add_salts(
    rows: DataFrame,
    parents: DataFrame,
    keys: Mapping[str, str],
    salt_counts: Mapping[int, int],
) -> tuple[DataFrame, DataFrame]:
    """Assign each child row one of its key's salts, and replicate each parent row for all of them.

    The salt is a hash of selected columns and the input partition id, which spreads even exact
    duplicates. Unlike a random salt, it is deterministic across task retries.
    """
    row_hash = F.xxhash64(F.spark_partition_id(), *_select_salt_columns(rows))
    num_salts = _salt_count(_key_hash(rows, keys), salt_counts)
    parent_salts = F.sequence(
        F.lit(0), _salt_count(_key_hash(parents, keys.values()), salt_counts) - 1
    )
    return (
        rows.withColumn(_SALT, F.pmod(row_hash, num_salts).cast("int")),
        parents.withColumn(_PARENT_SALT, F.explode(parent_salts)),
    )


def _select_salt_columns(rows: DataFrame) -> list[Column]:
    """Pick cheap columns likely to vary within a key: the first timestamp, or else all integers."""
    timestamp_cols = [
        name for name, data_type in rows.dtypes if data_type.startswith("timestamp")
    ]
    integral_cols = [name for name in rows.columns if is_integral(rows, name)]
    return [column(name) for name in timestamp_cols[:1] or integral_cols]


def _salt_count(key_hash: Column, salt_counts: Mapping[int, int]) -> Column:
    salt_count_map = F.map_from_arrays(
        F.lit(list(salt_counts)), F.lit(list(salt_counts.values()))
    )
    return F.when(key_hash.isin(*salt_counts), salt_count_map[key_hash]).otherwise(1)
