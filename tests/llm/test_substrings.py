import random
import zlib

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from carveout.llm import substrings
from carveout.llm.substrings import difference_cover, remove_repeated_passages
from tests.compare import to_multiset, physical_plan
from tests.llm.corpora import DOCUMENT_SCHEMA, EDGE_CASE_ROWS, words


def brute_force(rows: list[tuple], width: int) -> list[tuple]:
    seen_windows, remaining_by_doc = set(), {}
    documents = {(doc_id, text or "") for doc_id, text in rows if doc_id is not None}
    for doc_id, text in sorted(
        documents, key=lambda row: (row[0], zlib.crc32(row[1].encode()))
    ):
        tokens, removed_indices = text.encode().split(), set()
        for start in range(len(tokens) - width + 1):
            window = tuple(tokens[start : start + width])
            if window in seen_windows:
                removed_indices.update(range(start, start + width))
            seen_windows.add(window)
        remaining_by_doc[doc_id, text] = [
            word for i, word in enumerate(tokens) if i not in removed_indices
        ]
    expected = []
    for doc_id, text in rows:
        tokens = (text or "").encode().split()
        remaining = remaining_by_doc.get((doc_id, text or ""), tokens)
        expected.append((doc_id, len(tokens), len(tokens) - len(remaining), remaining))
    return expected


def collect_results(deduped_df) -> list[tuple]:
    rows = deduped_df.collect()
    return [
        (r.doc_id, r.n_words, r.n_removed, (r.text or "").encode().split())
        for r in rows
    ]


@pytest.mark.parametrize("period", range(1, 40))
def test_difference_cover_generates_every_residue(period):
    cover = difference_cover(period)
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))


@pytest.mark.parametrize("partitions", [1, 7])
def test_detects_full_windows_at_every_alignment_and_ignores_shorter_matches(
    frame, partitions
):
    rows = []
    for case in range(2 * 13 * 13):
        passage = [f"shared{case}-{n}" for n in range(20 - case % 2)]
        for doc_id, offset in ((case, case // 2 % 13), (1000 + case, case // 26)):
            rows.append(
                (
                    doc_id,
                    " ".join([*(f"own{doc_id}-{n}" for n in range(offset)), *passage]),
                )
            )
    results = collect_results(
        remove_repeated_passages(frame(rows, DOCUMENT_SCHEMA).repartition(partitions))
    )
    assert to_multiset(results) == to_multiset(brute_force(rows, 20))
    assert sum(n_removed for _, _, n_removed, _ in results) == 13 * 13 * 20


@pytest.mark.parametrize(("width", "period"), [(20, 13), (20, 20), (6, 3), (1, 1)])
def test_messy_corpus_matches_brute_force(
    frame, cluttered, no_broadcast, width, period
):
    rng = random.Random(period)
    passages = [words(rng, rng.randint(5, 70)) for _ in range(12)]
    passages += [["echo"] * 45, ["a", "b"] * 30]
    rows = list(EDGE_CASE_ROWS)
    for doc_id in rng.sample(range(-(2**40), 2**40), 150):
        parts = [
            rng.choice([*passages, words(rng, 30)])[rng.randint(0, 4) :]
            for _ in range(4)
        ]
        rows.append(
            (doc_id, "".join(w + rng.choice("   \n\t") for part in parts for w in part))
        )
    shared_suffix = " ".join(words(rng, 50))
    rows += [
        *rows[20:25],
        (None, rows[30][1]),
        (7, f"a {shared_suffix}"),
        (7, f"b {shared_suffix}"),
    ]
    rows += [(doc_id, rows[40][1]) for doc_id in range(100, 180)]
    rows.append((8, " ".join(words(rng, 30_000) * 2)))
    deduped_df = remove_repeated_passages(
        cluttered(frame(rows, DOCUMENT_SCHEMA)), width, period
    )
    assert to_multiset(collect_results(deduped_df)) == to_multiset(
        brute_force(rows, width)
    )


@pytest.mark.parametrize("order", ["doc_id", "-doc_id", "xxhash64(doc_id)"])
def test_duplicates_across_batches_in_a_partition_match_brute_force(
    frame, setting, order
):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "5")
    rng = random.Random(4)
    passages = [" ".join(words(rng, 30)) for _ in range(3)]
    rows = [
        (n // 2, " ".join([*words(rng, n % 14), *rng.choices(passages, k=1 + n % 2)]))
        for n in range(120)
    ]
    rows += [(-1, f"{passages[0]} {passages[0]}")] * 12
    sorted_df = (
        frame(rows, DOCUMENT_SCHEMA).coalesce(1).sortWithinPartitions(F.expr(order))
    )
    assert to_multiset(
        collect_results(remove_repeated_passages(sorted_df))
    ) == to_multiset(brute_force(rows, 20))


def test_frequent_passage_is_probed_once_per_task():
    text = " ".join(f"word{n}" for n in range(40)).encode()
    row = {"checksum": 0, "text": text, "spans": [{"start": 0, "stop": 40}]}
    batches = [
        pa.RecordBatch.from_pylist([{"doc_id": first_id + n, **row} for n in range(2)])
        for first_id in range(0, 100, 2)
    ]

    def count_unresolved(probes) -> int:
        return sum(batch["settled"].to_pylist().count(0) for batch in probes)

    assert count_unresolved(substrings._generate_anchor_probes(20, 13, batches)) == 11
    assert count_unresolved(substrings._generate_extension_probes(20, batches)) == 21


def test_preserves_whitespace_and_extra_columns(frame):
    rows = [
        (1, " a b c\n\nd ", "x"),
        (2, "one\ntwo a\tb c three\n", "y"),
        (3, "four  a b c\n", None),
        (4, "a b c", "z"),
        (5, None, "n"),
    ]
    deduped_df = remove_repeated_passages(
        frame(rows, f"{DOCUMENT_SCHEMA}, note string"), 3, 3
    )
    assert to_multiset(deduped_df) == to_multiset(
        [
            (1, " a b c\n\nd ", "x", 4, 0, []),
            (2, "one\ntwo three\n", "y", 6, 3, [(2, 5)]),
            (3, "four", None, 4, 3, [(1, 4)]),
            (4, "", "z", 3, 3, [(0, 3)]),
            (5, None, "n", 0, 0, []),
        ]
    )


def test_texts_are_shuffled_once(spark, frame, target, no_broadcast):
    rows = [(n, " ".join(words(random.Random(n % 3), 40)), "note") for n in range(9)]
    frame(rows, f"{DOCUMENT_SCHEMA}, note string").write.parquet(target)
    deduped_df = remove_repeated_passages(spark.read.parquet(target))
    deduped_df.collect()
    final_plan = physical_plan(deduped_df).split("== Initial Plan ==")[0]
    assert [
        line
        for line in final_plan.splitlines()
        if "ReusedExchange" in line and "text" in line
    ]


def test_handles_empty_input_and_rejects_invalid_period(frame):
    assert remove_repeated_passages(frame([], DOCUMENT_SCHEMA)).collect() == []
    with pytest.raises(ValueError, match="period"):
        remove_repeated_passages(frame([], DOCUMENT_SCHEMA), window_words=5, period=7)
