import os
import random
from collections import Counter
from functools import cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from carveout.llm import tokens
from carveout.llm.bins import Batch, best_fit_decreasing, reduce_by_dominance
from carveout.llm.packing import assemble_sequences, pack_documents, pack_pieces
from carveout.llm.queries import resolve_tokenizer_path
from carveout.llm.texts import TextBlock
from tests.compare import to_multiset
from tests.llm.corpora import DOCUMENT_SCHEMA, EDGE_CASE_ROWS, random_sentence

CAPACITY = 30
PIECE_SCHEMA = "doc_id bigint, piece int, length bigint"


def histogram(lengths: list[int], capacity: int = CAPACITY) -> np.ndarray:
    return np.bincount(np.array(lengths, int), minlength=capacity + 1)


def packed_lengths(batches: list[Batch]) -> list[int]:
    return [
        n for b in batches for n, copies in b.contents for _ in range(copies * b.bins)
    ]


@cache
def fewest_bins(lengths: tuple[int, ...], room: int = 0) -> int:
    """Return the minimum number of bins by brute force over all item orderings."""
    bin_counts = []
    for i, length in enumerate(lengths):
        remaining = lengths[:i] + lengths[i + 1 :]
        needs_new_bin = length > room
        bin_counts.append(
            needs_new_bin
            + fewest_bins(remaining, (CAPACITY if needs_new_bin else room) - length)
        )
    return min(bin_counts, default=0)


@settings(deadline=None, max_examples=300)
@given(st.lists(st.integers(4, 22) | st.integers(1, CAPACITY), max_size=9))
def test_dominance_reduction_preserves_optimal_bin_count(lengths):
    fixed_batches, remaining_counts = reduce_by_dominance(histogram(lengths))
    remaining_lengths = np.repeat(np.arange(CAPACITY + 1), remaining_counts).tolist()
    assert sorted(packed_lengths(fixed_batches) + remaining_lengths) == sorted(lengths)
    assert all(batch.room >= 0 for batch in fixed_batches)
    num_bins = sum(batch.bins for batch in fixed_batches) + fewest_bins(
        tuple(remaining_lengths)
    )
    assert num_bins == fewest_bins(tuple(sorted(lengths)))


def test_dominance_reduction_packs_a_billion_triples_in_one_batch():
    fixed_batches, remaining_counts = reduce_by_dominance(
        histogram([18, 15, 14, 7, 5]) * 10**9
    )
    assert Batch(0, 10**9, ((18, 1), (7, 1), (5, 1))) in fixed_batches
    assert not remaining_counts.any()


@given(st.lists(st.integers(1, CAPACITY), max_size=12), st.integers(1, 7))
def test_histogram_best_fit_matches_per_item_best_fit(lengths, copies):
    free_space: list[int] = []
    for length in sorted(lengths * copies, reverse=True):
        if candidates := [space for space in free_space if space >= length]:
            free_space[free_space.index(min(candidates))] -= length
        else:
            free_space.append(CAPACITY - length)
    batches = best_fit_decreasing(histogram(lengths * copies))
    assert sorted(batch.room for batch in batches for _ in range(batch.bins)) == sorted(
        free_space
    )
    assert sorted(packed_lengths(batches)) == sorted(lengths * copies)


@pytest.mark.parametrize(
    ("name", "by_word"), [("word_bpe_49k", True), ("byte_bpe_50k", False)]
)
def test_cached_encoding_matches_tokenizer_ids(monkeypatch, name, by_word):
    monkeypatch.setattr(tokens, "MAX_CACHE_BYTES", 9000)
    monkeypatch.setattr(tokens, "CACHE_SLOTS", 256)
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], f"{name}.json")
    )
    encoder = tokens.TokenEncoder(tokenizer.to_str())
    rng = random.Random(1)
    fragments = [
        *"ab Z9'.Σé\u0301\u00a0\u2003\x1c\x85\0 \t\n\v\f\r😀",
        "'s",
        "<|endoftext|>",
    ]
    assert encoder.by_word is by_word
    assert encoder(TextBlock([b"", b""])) == [b"", b""]
    for iteration in range(20):
        texts = [
            "".join(rng.choices(fragments, k=rng.randint(0, 60))) for _ in range(30)
        ]
        texts += [f"x^{iteration} ^"] * (iteration % 2)
        encoded = encoder(TextBlock([text.encode() for text in texts]))
        assert [np.frombuffer(ids, "<u4").tolist() for ids in encoded] == [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]


def test_packed_sequences_round_trip_every_document(frame, cluttered):
    rng = random.Random(2)
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path())
    rows = [
        (n, random_sentence(rng, rng.randint(1, 60)) if n % 3 else "copy")
        for n in range(400)
    ]
    packed_df = pack_documents(
        cluttered(frame(rows + EDGE_CASE_ROWS, DOCUMENT_SCHEMA)),
        resolve_tokenizer_path(),
        64,
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist()
        for row in assemble_sequences(packed_df).collect()
    }
    expected = []
    for doc_id, text in rows + EDGE_CASE_ROWS:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        expected += [
            (doc_id, start // 64, start, ids[start : start + 64])
            for start in range(0, len(ids), 64)
        ]
    assert to_multiset(expected) == to_multiset(
        (
            row.doc_id,
            row.piece,
            row.start,
            sequences[row.sequence_id][row.offset :][: row.length],
        )
        for row in packed_df.collect()
    )
    total_tokens = sum(len(piece[-1]) for piece in expected)
    assert (
        sum(map(len, sequences.values())) == total_tokens
        and max(map(len, sequences.values())) == 64
    )
    assert sorted(sequences) == list(range(len(sequences)))
    assert len(sequences) <= 1.01 * total_tokens / 64


def test_packing_is_independent_of_partitioning_and_preserves_extra_columns(
    frame, cluttered
):
    rng = random.Random(3)
    pieces_df = cluttered(
        frame([(n, 0, rng.randint(1, CAPACITY)) for n in range(300)], PIECE_SCHEMA)
    )
    packed_df = pack_pieces(pieces_df, CAPACITY)
    assert to_multiset(packed_df) == to_multiset(
        pack_pieces(pieces_df.repartition(3), CAPACITY)
    )
    assert Counter(row.seat for row in packed_df.collect()) == {"extra": 300}


def test_handles_empty_input_and_rejects_invalid_piece_lengths(frame):
    assert (
        pack_documents(frame([], DOCUMENT_SCHEMA), resolve_tokenizer_path()).collect()
        == []
    )
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(
            frame([(1, 0, 31), (2, 0, None), (3, 0, 5)], PIECE_SCHEMA), CAPACITY
        )
