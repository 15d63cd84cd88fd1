"""Exact substring deduplication using difference-cover anchors.

A difference cover is a set of residues such that any two positions can be shifted by the same small
offset to both fall in the set. Two identical word windows therefore both contain, at the same
offset, a shorter *anchor* that starts on the cover. Only those anchors are hashed and shuffled: 4
out of every 13 positions.

A unique anchor rules out every window that contains it. A duplicate anchor is extended left and
right to the full windows that contain it, which are then matched by a 96-bit hash. There are no
pairwise comparisons, so the cost per document is the same whether a passage occurs in two documents
or a billion. Like a partial aggregation, each task resolves its local duplicates before the shuffle
and emits one occurrence of a frequent hash, which prevents skew from frequent passages.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from carveout.functions.columns import column
from carveout.llm.cluster import distribute_library, checkpoint_to_storage
from carveout.llm.texts import (
    MIX_FIRST,
    TextBlock,
    WordSpans,
    range_coverage_mask,
    expand_group_indices,
    iter_text_blocks,
    window_hashes,
)

WINDOW_WORDS = 20
PERIOD = 13
REPEAT_CACHE_SIZE = 1 << 16

# Minimal difference covers, keyed by period: every difference occurs exactly once.
PERFECT_COVERS = {
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
}

_DOCUMENT_KEY_COLUMNS = ["doc_id", "checksum"]
_PROBE_SCHEMA = (
    "hash bigint, check int, doc_id bigint, checksum bigint, start int, settled int"
)
_RESULT_SCHEMA = (
    "text binary, n_words bigint, n_removed bigint, "
    "removed_spans array<struct<start: int, stop: int>>"
)


def remove_repeated_passages(
    documents: DataFrame, window_words: int = WINDOW_WORDS, period: int = PERIOD
) -> DataFrame:
    """Remove from ``text`` every word in a window that duplicates an earlier window.

    Words are split on ASCII whitespace and compared exactly. Earlier means a lower ``doc_id``, or a
    lower position in the same text; all windows are evaluated against the original input.
    Whitespace between retained words is preserved, so a text without duplicates is unchanged. Adds
    ``n_words``, ``n_removed`` and ``removed_spans`` (half-open ranges of removed word positions).

    Null texts and texts shorter than a window are unchanged. Rows with the same id and text are
    treated as one document and get the same result. Different texts with the same id are ordered by
    CRC-32. Rows with a null id are excluded from matching and returned unchanged. Other columns
    pass through, unless their names collide with the result columns, which replace them.

    Args:
        period: Period of the difference cover, at most ``window_words``. It does not affect the
            result: a longer period gives fewer but shorter anchors, which match by chance more
            often.
    """
    if not 1 <= period <= window_words:
        raise ValueError("the period must lie between 1 and the length of a window")
    distribute_library(documents.sparkSession)
    result_schema = StructType.fromDDL(_RESULT_SCHEMA)
    passthrough_cols = [
        name for name in documents.columns if name.lower() not in result_schema.names
    ]
    text = F.col("text").cast("string").cast("binary")
    keyed = documents.select(
        F.col("doc_id").cast("bigint"),
        F.zeroifnull(F.crc32(text)).alias("checksum"),
        text.alias("text"),
        F.struct(*map(column, passthrough_cols)).alias("others"),
    )

    anchors = keyed.drop("others").mapInArrow(
        partial(_generate_anchor_probes, window_words, period), _PROBE_SCHEMA
    )
    is_shared = F.count("*").over(Window.partitionBy("hash")) > 1
    candidates = checkpoint_to_storage(
        _collect_matched_spans(is_shared, anchors, period), "anchors"
    )

    # Both joins have the same left side, so the texts are shuffled once and read twice.
    windows = keyed.join(candidates, _DOCUMENT_KEY_COLUMNS, "left").mapInArrow(
        partial(_generate_extension_probes, window_words), _PROBE_SCHEMA
    )
    is_duplicate = (
        F.rank().over(
            Window.partitionBy("hash", "check").orderBy(*_DOCUMENT_KEY_COLUMNS, "start")
        )
        > 1
    )
    deduplicated = keyed.join(
        _collect_matched_spans(is_duplicate, windows, window_words),
        _DOCUMENT_KEY_COLUMNS,
        "left",
    ).mapInArrow(
        partial(_remove_spans_from_batches, to_arrow_schema(result_schema)),
        StructType([*result_schema, keyed.schema["others"]]),
    )
    column_exprs = {name: F.col("others")[name] for name in passthrough_cols}
    column_exprs["text"] = F.col("text").cast("string")
    output_cols = [
        column_exprs[name].alias(name)
        for name in documents.columns
        if name in column_exprs
    ]
    return deduplicated.select(*output_cols, *result_schema.names[1:])


def difference_cover(period: int) -> tuple[int, ...]:
    """Return at most 2 * sqrt(period) residues whose differences cover every value mod ``period``."""
    step = math.isqrt(period - 1) + 1
    residues = {
        value % period for value in (*range(step), *range(step, period + step, step))
    }
    return PERFECT_COVERS.get(period, tuple(sorted(residues)))


def _collect_matched_spans(
    is_matched: Column, probes: DataFrame, length: int
) -> DataFrame:
    """Collect each document's ``spans`` from matched probes and from runs resolved within a task."""
    start = F.col("start")
    run_length = F.col("settled")
    stop = start + F.when(run_length > 0, run_length).otherwise(length)
    return (
        probes.withColumn("matched", is_matched)
        .where(F.col("matched") | (run_length > 0))
        .groupBy(*_DOCUMENT_KEY_COLUMNS)
        .agg(F.collect_list(F.struct(start, stop.alias("stop"))).alias("spans"))
    )


@dataclass(frozen=True)
class _DocumentBlock:
    """A block of rows whose words are indexed consecutively across documents."""

    rows: pa.RecordBatch
    block: TextBlock

    @cached_property
    def words(self) -> WordSpans:
        return self.block.words()

    @cached_property
    def positions(self) -> tuple[np.ndarray, np.ndarray]:
        """Each word's document index and its position within that document."""
        return expand_group_indices(self.words.counts)

    def starts_of(self, width: int, mask: np.ndarray) -> np.ndarray:
        """Return the word indices in ``mask`` where a ``width``-word window fits in the document."""
        doc_idx, word_pos = self.positions
        starts = np.flatnonzero(mask)
        return starts[word_pos[starts] + width <= self.words.counts[doc_idx[starts]]]

    def ids_at(self, word_idx: np.ndarray) -> np.ndarray:
        return self.rows["doc_id"].to_numpy()[self.positions[0][word_idx]]

    def in_spans(self) -> np.ndarray:
        """Return a mask of the words covered by their document's ``spans``."""
        spans = self.rows["spans"]
        doc_offsets = np.repeat(
            self.words.bounds[:-1], spans.value_lengths().fill_null(0).to_numpy()
        )
        starts, stops = (
            doc_offsets + field.to_numpy().clip(0)
            for field in spans.flatten().flatten()
        )
        return range_coverage_mask(starts, stops, len(self.words.starts))

    def runs(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the first and last word index of each run in ``mask``, within a document."""
        continues_run = mask & np.roll(mask, 1) & (self.positions[1] > 0)
        return np.flatnonzero(mask & ~continues_run), np.flatnonzero(
            mask & ~np.roll(continues_run, -1)
        )

    def probes(
        self, word_idx: np.ndarray, hashes, check_hashes=0, back: int = 0, settled=0
    ) -> pa.RecordBatch:
        """Build one probe row per word in ``word_idx``, its span starting ``back`` words earlier."""
        doc_idx, word_pos = (values[word_idx] for values in self.positions)
        return pa.record_batch(
            {
                "hash": hashes,
                "check": np.broadcast_to(check_hashes, word_idx.shape).astype(np.int32),
                **{
                    name: self.rows[name].to_numpy()[doc_idx]
                    for name in _DOCUMENT_KEY_COLUMNS
                },
                "start": (word_pos - back).astype(np.int32),
                "settled": np.broadcast_to(settled, word_idx.shape).astype(np.int32),
            }
        )

    def settled(self, mask: np.ndarray) -> pa.RecordBatch:
        """Build one row per locally resolved run in ``mask``. Its hash is only for partitioning."""
        run_starts, run_ends = self.runs(mask)
        return self.probes(
            run_starts, self.ids_at(run_starts), settled=run_ends - run_starts + 1
        )


def _iter_sorted_documents(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[_DocumentBlock]:
    """Yield blocks of documents with non-null ids, deduplicated and sorted by key per batch."""
    for batch in batches:
        batch = batch.filter(batch["doc_id"].is_valid())
        keys = pd.DataFrame(
            {name: batch[name].to_numpy() for name in _DOCUMENT_KEY_COLUMNS}
        )
        batch = batch.take(
            keys.drop_duplicates().sort_values(_DOCUMENT_KEY_COLUMNS).index.to_numpy()
        )
        for row_slice, block in iter_text_blocks(batch["text"]):
            yield _DocumentBlock(batch[row_slice], block)


def _first_occurrences(hashes: np.ndarray) -> np.ndarray:
    """Return the index of the first occurrence of each hash."""
    codes, _ = pd.factorize(hashes)
    return np.flatnonzero(np.diff(np.maximum.accumulate(codes), prepend=-1))[codes]


class _LocalRepeatFinder:
    """Finds duplicates within a task: all of them within a block, and frequent ones across blocks.

    A hash is cached once it occurs twice in a block. The cache has a fixed size; evicting a hash
    only means that it is shuffled one more time.
    """

    def __init__(self):
        self._notes = np.zeros(
            REPEAT_CACHE_SIZE, [(n, "i8") for n in ("hash", "check", "rank")]
        )
        self._notes["rank"] = np.iinfo(np.int64).max

    def among(
        self, hashes: np.ndarray, check_hashes, ranks
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return masks of a block's duplicates and of the first occurrences duplicated within it.

        Occurrences within a block must be in order. Across blocks, an occurrence is a duplicate
        only if the cached one has a lower rank.
        """
        hashes, check_hashes, ranks = np.broadcast_arrays(hashes, check_hashes, ranks)
        first_idx = _first_occurrences(hashes)
        slots = hashes & (REPEAT_CACHE_SIZE - 1)
        is_duplicate = (first_idx != np.arange(len(first_idx))) & (
            check_hashes == check_hashes[first_idx]
        )
        has_duplicates = np.zeros(len(first_idx), bool)
        has_duplicates[first_idx[is_duplicate]] = True
        hits = np.flatnonzero(self._notes["hash"][slots] == hashes)
        cached = self._notes[slots[hits]]
        is_duplicate[hits] |= (cached["check"] == check_hashes[hits]) & (
            cached["rank"] < ranks[hits]
        )
        has_duplicates &= ~is_duplicate
        self._notes[slots[has_duplicates]] = np.rec.fromarrays(
            [
                hashes[has_duplicates],
                check_hashes[has_duplicates],
                ranks[has_duplicates],
            ]
        )
        return is_duplicate, has_duplicates


def _generate_anchor_probes(
    window_words: int, period: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield anchor probes. Each span covers the starts of the windows that contain the anchor."""
    anchor_width = window_words - period + 1
    lookback = period - 1
    on_cover = np.isin(np.arange(period), difference_cover(period))
    repeat_finder = _LocalRepeatFinder()
    for block_idx, documents in enumerate(_iter_sorted_documents(batches)):
        _, word_pos = documents.positions
        starts = documents.starts_of(anchor_width, on_cover[word_pos % period])
        hashes = window_hashes(
            documents.block.hashes(documents.words), starts, anchor_width
        )
        is_duplicate, has_duplicates = repeat_finder.among(hashes, 0, block_idx)
        yield documents.probes(
            starts[~is_duplicate], hashes[~is_duplicate], back=lookback
        )
        shared_starts = starts[is_duplicate | has_duplicates]
        clamped_lookback = np.minimum(word_pos[shared_starts], lookback)
        yield documents.settled(
            range_coverage_mask(
                shared_starts - clamped_lookback, shared_starts + 1, len(word_pos)
            )
        )


def _generate_extension_probes(
    window_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield probes for the windows around shared anchors. Each span covers the window's words."""
    repeat_finder = _LocalRepeatFinder()
    for documents in _iter_sorted_documents(
        batch.filter(batch["spans"].is_valid()) for batch in batches
    ):
        starts = documents.starts_of(window_words, documents.in_spans())
        word_hashes = documents.block.hashes(documents.words)
        hashes = window_hashes(word_hashes, starts, window_words)
        check_hashes = window_hashes(word_hashes, starts, window_words, base=MIX_FIRST)
        is_new = ~repeat_finder.among(hashes, check_hashes, documents.ids_at(starts))[0]
        yield documents.probes(starts[is_new], hashes[is_new], check_hashes[is_new])
        yield documents.settled(
            range_coverage_mask(
                starts[~is_new], starts[~is_new] + window_words, len(word_hashes)
            )
        )


def _remove_spans_from_batches(
    schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice, block in iter_text_blocks(batch["text"]):
            documents = _DocumentBlock(batch[row_slice], block)
            words, (doc_idx, word_pos) = documents.words, documents.positions
            texts = documents.rows["text"].to_pylist()
            spans: list[list[tuple[int, int]]] = [[] for _ in texts]
            for first, last in zip(*documents.runs(documents.in_spans())):
                spans[doc_idx[first]].append((word_pos[first], word_pos[last] + 1))
            for index in filter(spans.__getitem__, range(len(texts))):
                starts = words.starts[words.bounds[index] : words.bounds[index + 1]]
                texts[index] = _remove_spans(
                    texts[index], starts - block.bounds[index], spans[index]
                )
            removed_counts = [
                sum(stop - start for start, stop in doc_spans) for doc_spans in spans
            ]
            result_batch = pa.record_batch(
                [texts, words.counts, removed_counts, spans], schema=schema
            )
            yield result_batch.append_column("others", documents.rows["others"])


def _remove_spans(
    text: bytes, word_starts: np.ndarray, spans: list[tuple[int, int]]
) -> bytes:
    """Remove the given word spans, and the whitespace after each, from the text."""
    offsets = np.append(word_starts, len(text))[np.ravel(spans)]
    fragments = [
        text[start:stop]
        for start, stop in zip([0, *offsets[1::2]], [*offsets[::2], len(text)])
    ]
    return b"".join(fragments) if fragments[-1] else b"".join(fragments).rstrip()
