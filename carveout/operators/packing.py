"""A bitmap index that compresses a large parent table before child tables are joined to it.

Sequence-generated IDs are dense, so 64 consecutive keys fit in one row, using one 64-bit word per
bit of the lookup value. The parent table can then be up to 64 times larger before its children
have to be shuffled, and beyond that the index still shrinks the parent side of the shuffle. Sparse
IDs do not compress, but produce the same results.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carveout.functions.columns import column, is_integral, shift_left_by_column
from carveout.operators.joins import Sample, fits_broadcast, lookup_join
from carveout.sources.scratch import materialize

_OFFSET_BITS = 6
_BLOCK_COL = "__block"
_MEMBER_COL = "__member"
_BLOCK_ROWS_COL = "__block_rows"


class PackedIndex:
    """Maps integer keys to codes from 1 to ``largest``. The index is materialized once.

    Duplicate keys are allowed. A key with conflicting codes maps to the reserved code ``mixed``,
    which is greater than ``largest``.

    Args:
        scope_cols: Additional key columns, which must have the same names on the probe side.
    """

    def __init__(
        self,
        rows: DataFrame,
        key: str,
        code: Column,
        largest: int,
        scope_cols: Sequence[str] = (),
    ):
        bit_positions = range((largest + 1).bit_length() if largest > 1 else 1)
        self.mixed = 2 ** len(bit_positions) - 1
        self._on = [_BLOCK_COL, *scope_cols]
        self._words = [f"__bit_{bit}" for bit in bit_positions]

        def build_bitmap(flag: Column) -> Column:
            return F.bit_or(shift_left_by_column(flag, _block_offset(key)))

        words = [build_bitmap(F.getbit(code, F.lit(bit))) for bit in bit_positions]
        if largest > 1:
            unset_words = (
                build_bitmap(F.getbit(code, F.lit(bit)) == 0) for bit in bit_positions
            )
            conflicts = (
                word.bitwiseAND(unset_word)
                for word, unset_word in zip(words, unset_words)
            )
            conflict_mask = reduce(lambda acc, x: acc.bitwiseOR(x), conflicts)
            words = [word.bitwiseOR(conflict_mask) for word in words]
        by_block = _with_block_id(rows, key).groupBy(*map(column, self._on))
        blocks_df = by_block.agg(
            *(word.alias(name) for word, name in zip(words, self._words))
        )
        self.blocks = materialize(blocks_df, "index")

    def attach(
        self, rows: DataFrame, key: str, output_col: str, sample: Sample = True
    ) -> DataFrame:
        """Add ``output_col`` with the code for ``key``, or 0 if the key is null or not indexed."""
        if isinstance(sample, DataFrame):
            sample = _with_block_id(sample, key)
        code_bits = (
            F.shiftleft(F.getbit(word, _block_offset(key)).cast("int"), bit)
            for bit, word in enumerate(self._words)
        )
        return (
            lookup_join(_with_block_id(rows, key), self.blocks, self._on, sample=sample)
            .withColumn(output_col, F.zeroifnull(sum(code_bits)))
            .drop(_BLOCK_COL, *self._words)
        )


class KeySet:
    """A set of keys for membership tests. Large sets of integer keys use a bitmap index.

    The first column of ``keys`` is the key. Any other columns define the key's scope.
    """

    def __init__(self, keys: DataFrame):
        self._keys = keys
        self._key, *self._within = keys.columns
        self._index = None
        if is_integral(keys, self._key) and not fits_broadcast(keys):
            self._index = PackedIndex(keys, self._key, F.lit(1), 1, self._within)

    @property
    def is_small(self) -> bool:
        """Whether the set can be broadcast, so that membership tests need no shuffle."""
        return fits_broadcast(self._index.blocks if self._index else self._keys)

    def mark(
        self, rows: DataFrame, join_key: str, flag_col: str, sample: Sample = True
    ) -> DataFrame:
        """Add a non-null boolean ``flag_col`` that is true where ``join_key`` is in the set."""
        if self._index and is_integral(rows, join_key):
            return self._index.attach(rows, join_key, flag_col, sample).withColumn(
                flag_col, F.col(flag_col) == 1
            )
        members_df = (
            coalesce_if_small(self._keys).distinct().withColumn(flag_col, F.lit(True))
        )
        joined_df = lookup_join(rows, members_df, self._on(join_key), sample=sample)
        return joined_df.withColumn(flag_col, F.col(flag_col).isNotNull())

    def select(
        self, rows: DataFrame, join_key: str, inside: bool, sample: Sample = True
    ) -> DataFrame:
        """Semi-join ``rows`` to the set on ``join_key`` if ``inside``, otherwise anti-join."""
        if self._index:
            flagged_df = self.mark(rows, join_key, _MEMBER_COL, sample)
            return flagged_df.filter(F.col(_MEMBER_COL) == inside).drop(_MEMBER_COL)
        return lookup_join(
            rows, self._keys, self._on(join_key), "semi" if inside else "anti", sample
        )

    def _on(self, join_key: str) -> dict[str, str]:
        return {join_key: self._key, **{name: name for name in self._within}}


def coalesce_if_small(rows: DataFrame) -> DataFrame:
    """Coalesce a broadcast-sized DataFrame to one partition so it aggregates without a shuffle."""
    return rows.coalesce(1) if fits_broadcast(rows) else rows


def _with_block_id(rows: DataFrame, key: str) -> DataFrame:
    return rows.withColumn(
        _BLOCK_COL, F.shiftright(column(key).cast("bigint"), _OFFSET_BITS)
    )


def _block_offset(key: str) -> Column:
    return column(key).bitwiseAND(2**_OFFSET_BITS - 1).cast("int")
