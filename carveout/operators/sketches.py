"""Probabilistic sketches that provide planning estimates at a fraction of the cost of a split."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carveout.functions.columns import column, holds, shift_left_by_column
from carveout.functions.hashing import unit_hash
from carveout.operators.joins import lookup_join, get_shuffle_partitions
from carveout.sources.database import Database
from carveout.sources.scratch import materialize

# Sketches are merged in two stages, so that no task receives one from every input partition.
MERGE_GROUPS = 512

# With 2^14 registers, the standard error of a distinct count is 0.8%.
DISTINCT_PRECISION = 14

# With this many hashes per group, the standard error of an overlap is under 0.2% of the union.
OVERLAP_HASHES = 2**18

# One 8-word block per 32 keys costs 2.25 bytes per key and gives a 0.1% false positive rate.
WORDS_PER_BLOCK = 8
KEYS_PER_BLOCK = 32
MIN_BLOCKS_PER_FILE = 256

_GROUP_COL = "__group"
_BLOCK_COL = "__block"
_WORDS_COL = "__words"


def build_hll_sketches(df: DataFrame, by: Sequence[str], value_col: str) -> DataFrame:
    """Build partial HyperLogLog sketches of ``value_col`` per group, in column ``sketch``.

    They can be merged with ``hll_union_agg`` into any coarser grouping without rescanning the data.
    """
    sketch = F.hll_sketch_agg(column(value_col), DISTINCT_PRECISION).alias("sketch")
    return (
        _with_merge_group(df, *by, value_col)
        .groupBy(*by, _GROUP_COL)
        .agg(sketch)
        .drop(_GROUP_COL)
    )


def find_frequent_keys(
    df: DataFrame, columns: Sequence[str], min_fraction: float
) -> DataFrame:
    """Find non-null values in at least ``min_fraction`` of rows, as ``column, key, approx_rows``.

    A single scan builds one frequent-items sketch per column. There are no false negatives. Counts
    are off by at most a tenth of the threshold, so values just below it may also be returned.
    """
    max_items_tracked = math.ceil(35 / min_fraction)
    top_k = math.ceil(2 / min_fraction)
    sketches = {
        name: F.call_function(
            "approx_top_k_accumulate", column(name), F.lit(max_items_tracked)
        ).alias(name)
        for name in columns
    }

    def estimate_top_k(col_name: str) -> Column:
        merged_sketch = F.call_function(
            "approx_top_k_combine", column(col_name), F.lit(max_items_tracked)
        )
        top_items = F.call_function(
            "approx_top_k_estimate", merged_sketch, F.lit(top_k)
        )
        return F.struct(F.lit(col_name).alias("column"), top_items.alias("top"))

    return (
        _with_merge_group(df, *columns)
        .groupBy(_GROUP_COL)
        .agg(F.count("*").alias("__rows"), *sketches.values())
        .groupBy(F.lit(True))
        .agg(
            F.sum("__rows").alias("total"),
            F.array(*map(estimate_top_k, columns)).alias("tops"),
        )
        .select("total", F.inline("tops"))
        .select("total", "column", F.inline("top"))
        .filter(
            F.col("item").isNotNull()
            & (F.col("count") >= 0.9 * min_fraction * F.col("total"))
        )
        .select(
            "column", F.col("item").alias("key"), F.col("count").alias("approx_rows")
        )
    )


def approx_overlaps(
    df: DataFrame, group_col: str, member_col: str, sketch_size: int = OVERLAP_HASHES
) -> DataFrame:
    """Estimate the number of ``shared`` members for each pair ``group_a`` < ``group_b``.

    This is a theta sketch stored as rows. Each group retains about ``sketch_size`` members, those
    whose hash is below its sampling rate, and each pair is estimated at the lower of its two rates.
    Smaller groups are counted exactly. Only sampled members are shuffled. The group column must
    have low cardinality (e.g. tenants), since the result has one row per pair.
    """
    members_df = df.select(
        column(group_col).alias("name"), column(member_col).alias("member")
    ).dropna()
    sampling_rate = F.least(
        F.lit(1.0), sketch_size / F.approx_count_distinct("member")
    ).alias("rate")
    rates_df = materialize(members_df.groupBy("name").agg(sampling_rate), "rates")

    group_set = F.sort_array(F.collect_set(F.struct("name", "rate"))).alias("circle")
    group_set_counts_df = (
        lookup_join(members_df, rates_df, ["name"], "inner")
        .filter(unit_hash(F.col("member")) < F.col("rate"))
        .groupBy("member")
        .agg(group_set)
        .groupBy("circle")
        .count()
    )
    zero_count_df = rates_df.agg(group_set, F.lit(0).alias("count"))
    subsequent_groups = F.slice("circle", F.col("position") + 2, F.size("circle"))
    overlap_estimate = F.sum(F.col("count") / F.least("a.rate", "b.rate"))
    return (
        group_set_counts_df.unionByName(zero_count_df)
        .select("*", F.posexplode("circle").alias("position", "a"))
        .select("count", "a", F.explode(subsequent_groups).alias("b"))
        .groupBy(F.col("a.name").alias("group_a"), F.col("b.name").alias("group_b"))
        .agg(F.rint(overlap_estimate).cast("bigint").alias("shared"))
    )


@dataclass(frozen=True)
class KeySummary:
    """A split-block Bloom filter over integer keys, stored as a table with one row per block.

    The filter is built, stored and probed across all executors, so it need not fit on any one.
    """

    blocks: DataFrame
    block_count: int

    @classmethod
    def of(cls, keys_df: DataFrame, key_col: str) -> "KeySummary":
        """Build a Bloom filter from a DataFrame of distinct keys."""
        block_count = max(1, math.ceil(keys_df.count() / KEYS_PER_BLOCK))
        num_partitions = min(
            get_shuffle_partitions(keys_df), max(1, block_count // MIN_BLOCKS_PER_FILE)
        )
        words = [
            F.bit_or(mask).alias(name)
            for name, mask in _bit_masks(F.col("key")).items()
        ]
        blocks_df = (
            keys_df.select(
                _block_index(column(key_col), block_count).alias("block"),
                column(key_col).alias("key"),
            )
            .repartition(num_partitions, "block")
            .groupBy("block")
            .agg(*words)
        )
        return cls(blocks_df, block_count)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "KeySummary":
        snapshot = Database(spark, path).open()
        return cls(snapshot.table("blocks"), snapshot.facts["block_count"])

    def save(self, path: str) -> "KeySummary":
        """Write the filter to an empty directory and return the persisted copy."""
        spark = self.blocks.sparkSession
        with Database(spark, path).create() as draft:
            draft.write("blocks", self.blocks)
            draft.publish(block_count=self.block_count)
        return self.load(spark, path)

    def screen(
        self, df: DataFrame, key_col: str, flag_col: str, sample: bool = True
    ) -> DataFrame:
        """Add ``flag_col``, true for every key in the filter and for rare false positives."""
        masks = _bit_masks(column(key_col))
        blocks_df = self.blocks.select("block", F.struct(*masks).alias(_WORDS_COL))
        all_bits_set = reduce(
            and_,
            (F.col(_WORDS_COL)[w].bitwiseAND(mask) != 0 for w, mask in masks.items()),
        )
        probe_df = df.withColumn(
            _BLOCK_COL, _block_index(column(key_col), self.block_count)
        )
        return (
            lookup_join(probe_df, blocks_df, {_BLOCK_COL: "block"}, sample=sample)
            .withColumn(flag_col, column(key_col).isNotNull() & holds(all_bits_set))
            .drop(_BLOCK_COL, _WORDS_COL)
        )


def _with_merge_group(df: DataFrame, *columns: str) -> DataFrame:
    return df.select(
        *map(column, columns), (F.spark_partition_id() % MERGE_GROUPS).alias(_GROUP_COL)
    )


def _block_index(key: Column, block_count: int) -> Column:
    return F.pmod(F.xxhash64(key.cast("bigint")), F.lit(block_count))


def _bit_masks(key: Column) -> dict[str, Column]:
    """Return the key's single-bit mask for each word, selected by six bits of a second hash."""
    secondary_hash = F.xxhash64(F.lit(1), key.cast("bigint"))
    return {
        f"word_{i}": shift_left_by_column(
            F.lit(1), F.shiftright(secondary_hash, 6 * i).bitwiseAND(63)
        )
        for i in range(WORDS_PER_BLOCK)
    }
