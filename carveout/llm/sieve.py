"""Bloom filter join of a corpus to a stored table that only a few of its rows match.

A table measured to be small is broadcast. For a larger table, only a blocked Bloom filter of its
keys is broadcast, capped at ``2 ** SIEVE_BITS`` words regardless of the number of keys. Rows that
the filter rejects are guaranteed to have no match and are never shuffled. The rest go through an
exact join, so a saturated filter costs time but never changes the result. The false positive rate
is about 1 in 1,000 with a million keys, and 1 in 17 with ten million.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carveout.llm.cluster import is_small, checkpoint_to_storage
from carveout.llm.columns import unique_column_name

# Sized so that a fully populated Bloom filter is at the broadcast size limit.
SIEVE_BITS = 20
BITS_PER_KEY = 3
SALTS = 16


def sparse_join(
    rows: DataFrame,
    stored: DataFrame,
    key: str,
    variable_bytes: Column | None = None,
    spread_by: str | None = None,
    keep_unmatched: bool = False,
) -> DataFrame:
    """Inner join on ``key``, which must have the same type on both sides. Null keys never match.

    Args:
        variable_bytes: Size in bytes of a stored row's strings and arrays; see ``is_small``.
        spread_by: For skewed keys, a column that varies among ``rows`` with the same key. Those
            rows are salted across ``SALTS`` tasks, and the key's stored rows replicated to each.
        keep_unmatched: Use a left join. On the Bloom filter path, this scans ``rows`` twice.
    """
    how = "left" if keep_unmatched else "inner"
    if is_small(stored, variable_bytes):
        return rows.join(F.broadcast(stored), key, how)

    word_col, bits_col, salt_col = (
        unique_column_name(rows, name) for name in ("word", "bits", "salt")
    )
    word_index, bit_mask = _bloom_filter_position(key)
    bloom_filter = stored.groupBy(word_index.alias(word_col)).agg(
        F.bit_or(bit_mask).alias(bits_col)
    )
    bloom_filter = F.broadcast(checkpoint_to_storage(bloom_filter, "sieve"))
    might_match = (word_index == F.col(word_col)) & (
        bit_mask.bitwiseAND(F.col(bits_col)) == bit_mask
    )

    candidates_df = rows.join(bloom_filter, might_match, "semi")
    join_keys = [key]
    if spread_by:
        candidates_df = candidates_df.withColumn(
            salt_col, F.pmod(F.hash(spread_by), F.lit(SALTS))
        )
        stored = stored.withColumn(salt_col, F.explode(F.lit(list(range(SALTS)))))
        join_keys.append(salt_col)
    # Force a sort-merge join. Without the hint, Spark uses the compressed size and may broadcast.
    joined_df = candidates_df.join(stored.hint("merge"), join_keys, how).drop(salt_col)
    if keep_unmatched:
        return joined_df.unionByName(
            rows.join(bloom_filter, might_match, "anti"), allowMissingColumns=True
        )
    return joined_df


def _bloom_filter_position(key: str) -> tuple[Column, Column]:
    """Return a key's word index (high hash bits) and bit mask (six low hash bits per position)."""
    key_hash = F.xxhash64(key)
    one = F.lit(1).cast("bigint")
    bit_positions = (
        F.shiftright(key_hash, 6 * i).bitwiseAND(63) for i in range(BITS_PER_KEY)
    )
    masks = (
        F.call_function("shiftleft", one, position.cast("int"))
        for position in bit_positions
    )
    return F.shiftrightunsigned(key_hash, 64 - SIEVE_BITS), reduce(
        lambda acc, x: acc.bitwiseOR(x), masks
    )
