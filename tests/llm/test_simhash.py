import random
from itertools import combinations

import pytest
import xxhash
from pyspark.sql import functions as F

from carveout.llm.simhash import (
    SegmentRing,
    drop_near_duplicates,
    find_hamming_pairs,
    near_duplicate_groups,
)
from tests.compare import to_multiset
from tests.llm.corpora import DOCUMENT_SCHEMA, EDGE_CASE_ROWS, words


def to_signed_int64(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def fingerprint(text: str | None) -> int:
    tokens = (text or "").encode().lower().split()
    shingle_starts = range(max(1, len(tokens) - 2)) if tokens else []
    hashes = [
        xxhash.xxh64(b" ".join(tokens[i : i + 3]), seed=42).intdigest()
        for i in shingle_starts
    ]
    bit_counts = [sum(value >> bit & 1 for value in hashes) for bit in range(64)]
    return to_signed_int64(
        sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))
    )


def brute_force(rows: list[tuple]) -> list[tuple]:
    fingerprints = [fingerprint(text) for _, text in rows]
    groups = {value: {value} for value in fingerprints}
    for left, right in combinations(list(groups), 2):
        if distance(left, right) <= 2:
            merged = groups[left] | groups[right]
            groups.update(dict.fromkeys(merged, merged))
    docs_with_id = [
        (doc_id, value)
        for (doc_id, _), value in zip(rows, fingerprints)
        if doc_id is not None
    ]
    return [
        (
            doc_id,
            value,
            min(
                (n for n, other in docs_with_id if other in groups[value]), default=None
            ),
        )
        for (doc_id, _), value in zip(rows, fingerprints)
    ]


@pytest.fixture(scope="module")
def corpus() -> list[tuple]:
    """Build texts by successive one-word edits, so near-duplicate groups are connected transitively."""
    rng = random.Random(1)
    texts = ["One two", "one  TWO", "a b c d", "É", "é"] + ["copy"] * 60
    for _ in range(3):
        tokens = words(rng, 400)
        for _ in range(25):
            tokens[rng.randrange(400)] = "edited"
            texts.append(" ".join(tokens))
    texts.append(" ".join(words(rng, 20_000)))
    return [*zip(rng.sample(range(1000), len(texts)), texts), *EDGE_CASE_ROWS]


def test_every_difference_within_max_distance_has_a_viable_chain(frame):
    bit_flips = [
        (to_signed_int64(1 << a | 1 << b),) for a in range(64) for b in range(a, 64)
    ]
    in_two_segments = (0b11 << 20 | 0b11,)
    in_one_segment = (0b111,)
    differences_df = frame(
        [*bit_flips, in_two_segments, in_one_segment], "difference bigint"
    )
    is_viable = F.greatest(
        *(SegmentRing(6, 2).viable(start, F.col("difference")) for start in range(6))
    )
    assert to_multiset(differences_df.filter(~is_viable)) == to_multiset(
        [in_two_segments]
    )


@pytest.mark.parametrize(("max_distance", "segments"), [(2, 6), (3, 6), (2, 3), (0, 4)])
def test_hamming_pairs_match_brute_force_without_duplicates(
    frame, max_distance, segments
):
    rng = random.Random(segments)
    centres = [rng.getrandbits(64) for _ in range(3)]
    flippable_bits = rng.sample(range(63), 15) + [63]
    fingerprints = {
        to_signed_int64(
            centre
            ^ sum(1 << bit for bit in rng.sample(flippable_bits, rng.randint(0, 4)))
        )
        for centre in centres * 120
    }
    fingerprints_df = frame([(value,) for value in fingerprints], "fingerprint bigint")
    actual = to_multiset(
        map(
            sorted,
            find_hamming_pairs(fingerprints_df, max_distance, segments).collect(),
        )
    )
    all_pairs = combinations(sorted(fingerprints), 2)
    assert actual == to_multiset(
        pair for pair in all_pairs if distance(*pair) <= max_distance
    )


def test_groups_match_brute_force(frame, corpus, cluttered, no_broadcast):
    groups_df = near_duplicate_groups(cluttered(frame(corpus, DOCUMENT_SCHEMA)))
    expected = brute_force(corpus)
    assert to_multiset(
        groups_df.select("doc_id", "fingerprint", "component_id")
    ) == to_multiset(expected)
    assert any(
        a[2] == b[2] and distance(a[1], b[1]) > 2 for a, b in combinations(expected, 2)
    )


def test_deduplication_keeps_one_row_per_group(frame, corpus, cluttered):
    docs_df = cluttered(frame(corpus, DOCUMENT_SCHEMA))
    deduped_df = drop_near_duplicates(docs_df)
    expected = {
        row
        for row, (_, _, min_doc_id) in zip(corpus, brute_force(corpus))
        if row[0] == min_doc_id
    }
    assert deduped_df.columns == docs_df.columns
    assert to_multiset(deduped_df.select("doc_id", "text", "key")) == to_multiset(
        (*row, "extra") for row in expected
    )


def test_handles_empty_input(frame):
    assert drop_near_duplicates(frame([], DOCUMENT_SCHEMA)).collect() == []
