import random
from bisect import bisect_left
from collections import Counter
from itertools import accumulate
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from carveout.llm.sharding import assign_shards, find_shard_boundaries, write_shards
from tests.compare import to_multiset, physical_plan
from tests.llm.corpora import DOCUMENT_SCHEMA, EDGE_CASE_ROWS, random_sentence


def min_max_partition_size(sizes: list[int], num_partitions: int) -> int:
    """Return the minimum size of the largest contiguous partition, using dynamic programming."""
    best = prefix_sums = [0, *accumulate(sizes)]
    for _ in range(num_partitions - 1):
        best = [
            min(
                max(best[split], total - prefix_sums[split])
                for split in range(stop + 1)
            )
            for stop, total in enumerate(prefix_sums)
        ]
    return best[-1]


@pytest.mark.parametrize(
    ("groups", "shards", "fanout", "giant"),
    [
        (300, 16, 1024, 0),
        (300, 5, 8, 0),
        (200, 7, 16, 30_000),
        (3, 8, 4, 0),
        (50, 1, 4, 0),
    ],
)
def test_boundaries_minimize_largest_shard(frame, groups, shards, fanout, giant):
    rng = random.Random(groups + shards)
    keys = sorted(rng.getrandbits(63) for _ in range(groups))
    sizes = [1 + int(rng.lognormvariate(4, 1.2)) for _ in keys]
    sizes[-2] += giant
    boundaries = find_shard_boundaries(
        frame(zip(keys, sizes), "key bigint, size bigint"), shards, fanout
    )
    shard_sizes = Counter()
    for key, size in zip(keys, sizes):
        shard_sizes[bisect_left(boundaries, key)] += size
    assert max(shard_sizes.values()) == min_max_partition_size(sizes, shards)
    assert sorted(shard_sizes) == list(range(min(shards, groups)))


def test_duplicates_share_a_shard_and_slots_are_consecutive(frame, cluttered):
    rng = random.Random(1)
    rows = [
        (n, random_sentence(rng, rng.randint(1, 90)) if n % 3 else "é copy")
        for n in range(600)
    ]
    assigned_df = assign_shards(
        cluttered(frame(rows + EDGE_CASE_ROWS, DOCUMENT_SCHEMA)), 16
    )
    plan = physical_plan(assigned_df)
    assert not any(
        keyword in plan for keyword in ("Python", "Arrow", "SinglePartition")
    )
    assigned_rows = assigned_df.collect()
    assert to_multiset(
        (row.doc_id, row.text, row.size, row.key) for row in assigned_rows
    ) == to_multiset(
        (doc_id, text, len((text or "").encode()) + 1, "extra")
        for doc_id, text in rows + EDGE_CASE_ROWS
    )
    text_shard_pairs = {(row.text or "", row.shard) for row in assigned_rows}
    assert len(text_shard_pairs) == len(dict(text_shard_pairs))
    for shard in range(16):
        slots = sorted(row.slot for row in assigned_rows if row.shard == shard)
        assert slots and slots == list(range(len(slots)))


def test_equal_sized_documents_are_distributed_evenly_and_written_in_slot_order(
    frame, target
):
    write_shards(
        assign_shards(frame([(n, f"{n:03}") for n in range(101)], DOCUMENT_SCHEMA), 4),
        target,
    )
    slots_per_shard = [
        [
            slot
            for path in sorted(shard_dir.glob("*.parquet"))
            for slot in pq.read_table(path)["slot"]
        ]
        for shard_dir in Path(target).glob("shard=*")
    ]
    assert sorted(map(len, slots_per_shard)) == [25, 25, 25, 26]
    assert all(
        [slot.as_py() for slot in slots] == list(range(len(slots)))
        for slots in slots_per_shard
    )


def test_handles_empty_input(frame):
    assert assign_shards(frame([], DOCUMENT_SCHEMA), 16).collect() == []
