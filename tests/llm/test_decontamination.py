import random
import re

import pytest

from carveout.llm import cluster
from carveout.llm.decontamination import find_leaks, flag_contaminated
from tests.compare import to_multiset, physical_plan
from tests.llm.corpora import DOCUMENT_SCHEMA, EDGE_CASE_ROWS, words

BENCHMARK_SCHEMA = "item_id bigint, text string"


def shingles(text: str | None) -> set[tuple]:
    tokens = re.findall(r"[^\W_]+", (text or "").lower())
    return {tuple(tokens[start : start + 5]) for start in range(len(tokens) - 4)}


def brute_force(
    documents: list[tuple], items: list[tuple], threshold: float
) -> list[tuple]:
    item_shingles = [
        (item_id, shingles(text)) for item_id, text in set(items) if shingles(text)
    ]
    doc_shingles = [(doc_id, shingles(text)) for doc_id, text in set(documents)]
    pairs = [
        (d, i, len(item_set & doc_set) / len(item_set))
        for d, doc_set in doc_shingles
        for i, item_set in item_shingles
    ]
    return [pair for pair in pairs if pair[2] >= threshold]


@pytest.fixture(scope="module")
def planted() -> tuple[list[tuple], list[tuple]]:
    """Return synthetic documents of varying length and the benchmark items injected into them.

    Items are injected in full or truncated, with altered case and punctuation.
    """
    rng = random.Random(1)
    items = [words(rng, size, "bb") for size in (5, 6, 9, 14, 19, 24, 40, 59, 300)]
    documents = list(EDGE_CASE_ROWS)
    for doc_id in range(240):
        item, doc_words = rng.choice(items), words(rng, rng.choice([0, 30, 400, 2000]))
        item = item[: round(len(item) * rng.choice([1, 1, 0.9, 0.85, 0.8, 0.5, 0]))]
        doc_words.insert(
            rng.randint(0, len(doc_words)),
            rng.choice([" ", ",\n", " | "]).join(item).upper(),
        )
        documents.append((doc_id, " ".join(doc_words)))
    documents.append((500, " ".join(words(rng, 60_000) + items[2] + items[3])))
    documents += [(None, " ".join(items[4]))] * 2
    benchmark = [(item_id, " ".join(item)) for item_id, item in enumerate(items)]
    edge_case_items = [
        (20, None),
        (21, ""),
        (22, "twice the same row"),
        (None, benchmark[6][1]),
    ]
    return documents, [*benchmark, benchmark[3], *edge_case_items]


@pytest.mark.parametrize(
    ("threshold", "broadcast_bytes"), [(0.8, 10**9), (0.8, 0), (0.4, 10**9)]
)
@pytest.mark.usefixtures("no_broadcast")
def test_leaks_match_brute_force(
    frame, planted, monkeypatch, threshold, broadcast_bytes
):
    monkeypatch.setattr(cluster, "MAX_BROADCAST_BYTES", broadcast_bytes)
    documents, items = planted
    leaks_df = find_leaks(
        frame(documents, DOCUMENT_SCHEMA), frame(items, BENCHMARK_SCHEMA), 5, threshold
    )
    assert not any(
        operator in physical_plan(leaks_df)
        for operator in ("Python", "Arrow", "NestedLoop")
    )
    expected = brute_force(documents, items, threshold)
    assert to_multiset(
        leaks_df.select("doc_id", "item_id", "containment")
    ) == to_multiset(expected)
    assert any(containment == 0.8 for _, _, containment in expected)


@pytest.mark.parametrize("limit", [10**9, 0])
def test_flags_contaminated_documents_and_preserves_all_rows(
    frame, planted, cluttered, monkeypatch, limit
):
    monkeypatch.setattr(cluster, "MAX_BROADCAST_BYTES", limit)
    documents, items = planted
    flagged_df = flag_contaminated(
        cluttered(frame(documents, DOCUMENT_SCHEMA)),
        cluttered(frame(items, BENCHMARK_SCHEMA)),
    )
    expected = []
    for document in documents:
        leaks = brute_force([document], items, 0.8)
        item_ids = sorted(item_id for _, item_id, _ in leaks if item_id is not None)
        max_containment = max((containment for _, _, containment in leaks), default=0.0)
        expected.append((document[0], "extra", bool(leaks), item_ids, max_containment))
    columns = ["doc_id", "key", "contaminated", "item_ids", "containment"]
    assert to_multiset(flagged_df.select(columns)) == to_multiset(expected)


def test_handles_empty_tables(frame):
    rows = [(1, "one two three four five")]
    assert (
        flag_contaminated(
            frame([], DOCUMENT_SCHEMA), frame(rows, BENCHMARK_SCHEMA)
        ).collect()
        == []
    )
    assert (
        not flag_contaminated(frame(rows, DOCUMENT_SCHEMA), frame([], BENCHMARK_SCHEMA))
        .first()
        .contaminated
    )
