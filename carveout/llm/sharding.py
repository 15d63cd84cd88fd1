"""Cutting a corpus into shards so that the largest is as small as possible.

Documents with equal texts form a group that is never split. The groups lie in the order of a hash
of their text, and a shard is a contiguous stretch of them. A binary search finds the smallest
capacity at which a greedy pass needs no more shards than allowed, and the cuts are made under it.

The search never sees all groups. It starts from the sizes of ``FANOUT`` ranges of the hash and
pretends that those can be cut anywhere, which gives a lower bound on the capacity. The ranges that
cuts fall into are then summed up more finely, until every cut lies between two groups. At that
point the bound is met, so the partition is exactly optimal. All work on rows is done by built-in
functions.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carveout.functions.columns import column
from carveout.llm.cluster import checkpoint_to_storage
from carveout.llm.columns import unique_column_name, add_group_row_number

FANOUT = 1024


class KeyRange(NamedTuple):
    """The groups whose keys lie from ``low`` to ``high``, and the bytes of all and the largest."""

    low: int
    high: int
    groups: int
    size: int
    largest: int


def assign_shards(documents: DataFrame, shards: int, fanout: int = FANOUT) -> DataFrame:
    """Add each row's ``size``, its ``shard`` from 0, and its ``slot`` there, gapless from 0.

    The size is the text's UTF-8 bytes plus 1 for a separator. A null text counts as an empty one.
    Of the partitions with the smallest largest shard, an even one is taken. A group larger than a
    fair share makes its shard larger, and with few groups some shards stay empty. Slots follow a
    hash of id and text, so copies are spread through their shard. Repeated rows and null ids each
    get a slot of their own. Other columns pass through, except that ones with these three names are
    replaced.

    Args:
        fanout: Into how many parts a range is refined. Each step of the search collects at most
            ``3 * shards * fanout`` sums, whatever the size of the corpus.
    """
    if shards < 1 or fanout < 4:
        raise ValueError("there must be a shard, and a fanout of at least 4")
    key = unique_column_name(documents, "key")
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    sized = documents.withColumns(
        {
            "size": F.octet_length(text).cast("bigint") + 1,
            key: F.shiftrightunsigned(F.xxhash64(text), 1),
        }
    )
    groups = sized.groupBy(F.col(key).alias("key")).agg(F.sum("size").alias("size"))
    last_keys = find_shard_boundaries(
        checkpoint_to_storage(groups, "groups"), shards, fanout
    )
    placed = sized.withColumn("shard", _binary_search_index(F.col(key), last_keys))
    numbered = add_group_row_number(placed, "shard", F.xxhash64("doc_id", key), "slot")
    others = documents.drop("size", "shard", "slot").columns
    return numbered.select(*map(column, others), "size", "shard", "slot")


def write_shards(assigned: DataFrame, target: str) -> None:
    """Write one folder per shard to a new ``target``; files in name order hold it in slot order."""
    ordered = assigned.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(target)


def find_shard_boundaries(
    groups: DataFrame, shards: int, fanout: int = FANOUT
) -> list[int]:
    """The highest key of every shard but the last, for groups with a ``key`` ≥ 0 and a ``size``."""
    stretches = _refine_ranges(
        groups, [KeyRange(0, 2**63 - 1, fanout + 1, 0, 0)], fanout
    )
    while stretches:
        line = _RangePartitioner(stretches)
        cuts = line.even_cuts(shards, line.smallest_capacity(shards))
        inside = {
            bisect_right(line.edges, cut) - 1 for cut in cuts if not line.is_edge(cut)
        }
        if not inside:
            return [stretches[bisect_left(line.edges, cut) - 1].high for cut in cuts]
        # Refining moves the cuts a little, so the neighbours are refined along.
        near = {near for at in inside for near in stretches[max(at - 1, 0) : at + 2]}
        coarse = {stretch for stretch in near if stretch.groups > 1}
        stretches = sorted(
            [*set(stretches) - coarse, *_refine_ranges(groups, sorted(coarse), fanout)]
        )
    return []


def _refine_ranges(
    groups: DataFrame, coarse: Sequence[KeyRange], fanout: int
) -> list[KeyRange]:
    """Each stretch in at most ``fanout`` parts: its groups, or else equal ranges of their keys."""
    key, at = F.col("key"), F.col("at")
    lows = [stretch.low for stretch in coarse]
    highs = [stretch.high for stretch in coarse]
    widths = [
        1 if s.groups <= fanout else (s.high - s.low) // fanout + 1 for s in coarse
    ]
    offset = key - F.lit(lows)[at]
    parts = (
        groups.filter(key <= highs[-1])
        .withColumn("at", _binary_search_index(key, highs[:-1]))
        .filter(offset >= 0)
        .groupBy(at, F.call_function("div", offset, F.lit(widths)[at]))
        .agg(F.min(key), F.max(key), F.count("*"), F.sum("size"), F.max("size"))
    )
    return sorted(KeyRange(*row[2:]) for row in parts.collect())


def _binary_search_index(key: Column, highs: Sequence[int], first: int = 0) -> Column:
    """How many of the ascending ``highs`` lie below the key, as a binary search."""
    if not highs:
        return F.lit(first)
    middle = len(highs) // 2
    below = _binary_search_index(key, highs[:middle], first)
    above = _binary_search_index(key, highs[middle + 1 :], first + middle + 1)
    return F.when(key <= highs[middle], below).otherwise(above)


class _RangePartitioner:
    """The corpus as a line of bytes that may be cut anywhere but inside a known single group."""

    def __init__(self, stretches: Sequence[KeyRange]):
        self.stretches = stretches
        self.edges = [0, *accumulate(stretch.size for stretch in stretches)]
        self.total = self.edges[-1]

    def is_edge(self, position: int) -> bool:
        return self.edges[bisect_left(self.edges, position)] == position

    def cuts_around(self, position: int) -> tuple[int, int]:
        """The nearest allowed cuts at or before, and at or after, a position."""
        position = min(max(position, 0), self.total)
        at = bisect_right(self.edges, position) - 1
        if self.is_edge(position) or self.stretches[at].groups > 1:
            return position, position
        return self.edges[at], self.edges[at + 1]

    def smallest_capacity(self, shards: int) -> int:
        def suffices(capacity: int) -> bool:
            position = 0
            for _ in range(shards):
                position, _ = self.cuts_around(position + capacity)
            return position == self.total

        capacities = range(
            max(stretch.largest for stretch in self.stretches), self.total + 1
        )
        return capacities[bisect_left(capacities, True, key=suffices)]

    def even_cuts(self, shards: int, capacity: int) -> list[int]:
        """Cuts under the capacity, each as near a fair share of the rest as later shards allow.

        Filling greedily would leave all the slack to the last shards. Groups above the mean size of
        a shard are set aside when the fair share is worked out.
        """
        earliest = [self.total]
        for _ in range(shards - 1):
            earliest.append(self.cuts_around(earliest[-1] - capacity)[1])
        giants = [
            (end, stretch.largest)
            for end, stretch in zip(self.edges[1:], self.stretches)
            if stretch.largest * shards > self.total
        ]
        cuts, position = [], 0
        for later in range(shards - 1, 0, -1):
            ahead = [size for end, size in giants if end - size >= position]
            share = (self.total - position - sum(ahead)) // max(
                1, later + 1 - len(ahead)
            )
            low = max(earliest[later], self.cuts_around(position + 1)[1])
            high, _ = self.cuts_around(position + capacity)
            aim = min(max(position + share, low), high)
            before, after = self.cuts_around(aim)
            position = before if aim - before <= after - aim else after
            cuts.append(position)
        return cuts
