"""Near-duplicate detection with SimHash, pruning candidate pairs by the pigeonring principle.

Each 64-bit fingerprint is split into m segments arranged in a ring. If two fingerprints differ in
at most d bits, there is a start segment from which the first j segments contain at most j * d / m
differing bits, for every j (Qin and Xiao, "Pigeonring", 2018). With d = 2 and m = 6, a chain of
five segments has the cumulative budgets 0, 0, 1, 1, 1.

Fingerprints are grouped by the value of each chain. Chains are self-joined on the segments that
their budgets require to be equal (at least 42 bits), then filtered against every budget. The full
Hamming distance is computed only for members of the remaining chain pairs. This avoids hot keys:
fingerprints are deduplicated first, and the members of a chain, like the chains that share a join
key, can differ in only 11 bits.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial, reduce
from itertools import combinations, repeat
from operator import and_

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carveout.functions.columns import column
from carveout.llm.cluster import checkpoint_to_storage
from carveout.llm.columns import document_key, unique_column_name
from carveout.llm.components import connected_components
from carveout.llm.texts import TextBlock, apply_text_udf
from carveout.operators.joins import lookup_join

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
NUM_SEGMENTS = 6

FINGERPRINT_BITS = 64
HASH_SEED = 42


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``document_key``, ``fingerprint`` and ``component_id`` for each input row.

    Fingerprints are connected if they differ in at most ``max_distance`` bits, and ``component_id``
    is the minimum id in the connected component. Texts are lowercased (ASCII only) and split on
    ASCII whitespace. A text shorter than a shingle is treated as a single shingle. A null or blank
    text has fingerprint 0 and is matched like any other. A tied bit vote resolves to 0.

    Each row is fingerprinted independently, even if its id is duplicated. A null id is assigned to
    a group but never used as its id, so a group with only null ids has a null ``component_id``.
    Other columns are ignored.
    """
    fingerprint = apply_text_udf(
        documents.sparkSession,
        partial(_compute_fingerprints, shingle_words),
        "bigint",
        F.col("text"),
    )
    fingerprinted = documents.select(
        "doc_id", document_key().alias("document_key"), fingerprint.alias("fingerprint")
    )
    fingerprinted = checkpoint_to_storage(fingerprinted, "fingerprints")
    min_ids = checkpoint_to_storage(
        fingerprinted.groupBy("fingerprint").agg(F.min("doc_id").alias("lowest")),
        "classes",
    )
    roots = connected_components(
        find_hamming_pairs(min_ids.select("fingerprint"), max_distance)
    )
    with_roots = min_ids.join(roots, min_ids.fingerprint == roots.node, "left").select(
        "fingerprint", "lowest", F.coalesce("root", "fingerprint").alias("root")
    )
    with_roots = checkpoint_to_storage(with_roots, "classes")
    component_ids = checkpoint_to_storage(
        with_roots.groupBy("root").agg(F.min("lowest").alias("component_id")), "names"
    )
    assignments = checkpoint_to_storage(
        lookup_join(with_roots, component_ids, ["root"]).select(
            "fingerprint", "component_id"
        ),
        "classes",
    )
    return lookup_join(fingerprinted, assignments, ["fingerprint"])


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one row per near-duplicate group: the document with the lowest id, with all columns."""
    key_col = unique_column_name(documents, "key")
    groups = near_duplicate_groups(documents, shingle_words, max_distance)
    representatives = groups.filter(F.col("doc_id").eqNullSafe(F.col("component_id")))
    return (
        documents.withColumn(key_col, document_key())
        .join(
            representatives.select(F.col("document_key").alias(key_col)),
            key_col,
            "semi",
        )
        .dropDuplicates([key_col, "doc_id"])
        .select(*map(column, documents.columns))
    )


@dataclass(frozen=True)
class SegmentRing:
    """Ring of fingerprint segments. A chain starts at any segment and spans all but one of them."""

    segments: int
    max_distance: int

    @property
    def budgets(self) -> list[int]:
        """Maximum number of differing bits for each chain prefix, starting at one segment."""
        return [
            length * self.max_distance // self.segments
            for length in range(1, self.segments)
        ]

    def mask(self, start: int, offsets: Iterable[int]) -> Column:
        """Return the bitmask of the segments at the given offsets from ``start``."""
        selected = {(start + offset) % self.segments for offset in offsets}
        bits = sum(
            1 << bit
            for bit in range(FINGERPRINT_BITS)
            if bit * self.segments // FINGERPRINT_BITS in selected
        )
        return F.lit(int.from_bytes(bits.to_bytes(8), signed=True)).cast("bigint")

    def key_masks(self, start: int) -> list[Column]:
        """Return a join key mask (the segments that must match) for each budget allocation."""
        offsets = range(len(self.budgets))
        return [
            self.mask(start, set(offsets) - set(wildcards))
            for wildcards in combinations(offsets, min(self.budgets[-1], len(offsets)))
            if all(
                num_diffs <= self.budgets[offset]
                for num_diffs, offset in enumerate(wildcards, 1)
            )
        ]

    def viable(self, start: int, diff_bits: Column) -> Column:
        """Return whether every prefix of the chain is within its budget."""
        prefix_checks = (
            F.bit_count(diff_bits.bitwiseAND(self.mask(start, range(length)))) <= budget
            for length, budget in enumerate(self.budgets, 1)
        )
        return reduce(and_, prefix_checks)


def find_hamming_pairs(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    segments: int = NUM_SEGMENTS,
) -> DataFrame:
    """Return each pair (``one``, ``other``) of distinct fingerprints within the distance once."""
    if not 0 <= max_distance < segments:
        raise ValueError("the ring needs more segments than the distance has bits")
    ring = SegmentRing(segments, max_distance)
    starts = range(segments)
    start = F.col("start")

    def case_by_start(build_expr) -> Column:
        return F.coalesce(*(F.when(start == i, build_expr(i)) for i in starts))

    chain_masks = [ring.mask(i, range(segments - 1)) for i in starts]
    key_masks = case_by_start(lambda i: F.array(*ring.key_masks(i)))
    chains = (
        fingerprints.select(
            "*", F.posexplode(F.array(*chain_masks)).alias("start", "mask")
        )
        .groupBy("start", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("chain"))
        .agg(F.collect_list("fingerprint").alias("members"))
        .select("*", F.posexplode(key_masks).alias("way", "mask"))
        .withColumn("key", F.col("chain").bitwiseAND(F.col("mask")))
    )
    left = F.col("left.chain")
    right = F.col("right.chain")
    is_self_pair = (left == right) & (F.col("way") == 0) & (F.size("left.members") > 1)
    is_cross_pair = (left < right) & case_by_start(
        lambda i: ring.viable(i, left.bitwiseXOR(right))
    )

    def is_match(other: Column) -> Column:
        """Check the Hamming distance, accepting a pair only for its first matching chain and key."""
        diff_bits = F.col("one").bitwiseXOR(other)
        first_start = F.coalesce(
            *(F.when(ring.viable(i, diff_bits), i) for i in starts)
        )
        key_matches = F.transform(
            key_masks, lambda mask: diff_bits.bitwiseAND(mask) == 0
        )
        return (
            (F.bit_count(diff_bits) <= max_distance)
            & ((left != right) | (F.col("one") < other))
            & (start == first_start)
            & (F.col("way") == F.array_position(key_matches, True) - 1)
        )

    return (
        chains.alias("left")
        .join(chains.alias("right"), ["start", "way", "key"])
        .filter(is_self_pair | is_cross_pair)
        .withColumn("one", F.explode("left.members"))
        .select("one", F.explode(F.filter("right.members", is_match)).alias("other"))
    )


def _compute_fingerprints(shingle_words: int, block: TextBlock) -> list[int]:
    fingerprints = []
    for text in block.texts:
        words = text.lower().split()
        shifted = (words[offset:] for offset in range(min(shingle_words, len(words))))
        shingles = map(b" ".join, zip(*shifted))
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
        )
        votes = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, FINGERPRINT_BITS)
            .sum(axis=0, dtype=np.uint32)
        )
        fingerprints.append(np.packbits(votes > len(hashes) // 2).view("<i8").item())
    return fingerprints
