"""Vectorized word splitting and hashing within a task, over size-bounded blocks of texts."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from carveout.llm.cluster import distribute_library

BLOCK_BYTES = 512 * 1024

WHITE_SPACE = b" \t\n\v\f\r"
NOT_WHITE_SPACE = bytes(byte not in WHITE_SPACE for byte in range(256))

# SplitMix64 constants (all odd): the increment and the two multipliers.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_FIRST = np.uint64(0xBF58476D1CE4E5B9)
MIX_SECOND = np.uint64(0x94D049BB133111EB)

_LANE_BYTES = 8


@dataclass(frozen=True)
class WordSpans:
    """Byte ranges of the words in a block. Text ``i`` has words ``bounds[i]:bounds[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)


@dataclass(frozen=True)
class TextBlock:
    """A batch of UTF-8 texts. ``data`` concatenates them, each terminated by a newline."""

    texts: Sequence[bytes]

    @cached_property
    def data(self) -> bytes:
        return b"\n".join([*self.texts, b""])

    @cached_property
    def bounds(self) -> np.ndarray:
        return counts_to_offsets([len(text) + 1 for text in self.texts])

    def mapped(self, table: bytes) -> np.ndarray:
        """Translate each byte of ``data`` through a 256-entry lookup table."""
        return np.frombuffer(self.data.translate(table), np.uint8)

    def words(self, word_bytes: bytes = NOT_WHITE_SPACE) -> WordSpans:
        """Return the maximal runs of bytes that the ``word_bytes`` lookup table maps to 1."""
        boundaries = np.flatnonzero(
            np.diff(self.mapped(word_bytes).view(bool), prepend=False)
        )
        starts, ends = boundaries.reshape(-1, 2).T.copy()
        return WordSpans(starts, ends, np.searchsorted(starts, self.bounds))

    def hashes(self, words: WordSpans) -> np.ndarray:
        """Compute a 64-bit hash of each word, reading eight bytes at a time."""
        if not len(words.starts):
            return np.zeros(0, np.uint64)
        padded = self.data + bytes(_LANE_BYTES)
        lane_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))

        def hash_lanes(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
            remaining = ends - starts
            excess_bits = (8 * np.maximum(_LANE_BYTES - remaining, 0)).view(np.uint64)
            return mix_hash64(
                (lane_view[starts] << excess_bits)
                + remaining.view(np.uint64) * GOLDEN_GAMMA
            )

        hashes = hash_lanes(words.starts, words.ends)
        word_idx, lane_idx = expand_group_indices(
            (words.ends - words.starts - 1).clip(0) // _LANE_BYTES
        )
        tail_hashes = hash_lanes(
            words.starts[word_idx] + (lane_idx + 1) * _LANE_BYTES, words.ends[word_idx]
        )
        np.add.at(hashes, word_idx, tail_hashes)
        return hashes


def iter_text_blocks(texts: pa.Array) -> Iterator[tuple[slice, TextBlock]]:
    """Yield (row slice, block) pairs of about ``BLOCK_BYTES`` each, treating nulls as empty.

    Python workers outlive their tasks and share executor memory with later stages, so unused
    memory in the Arrow pools is released to the OS after the last block.
    """
    start = size = 0
    for stop, length in enumerate(pc.binary_length(texts).fill_null(0).to_pylist(), 1):
        size += length
        if size >= BLOCK_BYTES or stop == len(texts):
            yield slice(start, stop), TextBlock(
                [t or b"" for t in texts[start:stop].to_pylist()]
            )
            start, size = stop, 0
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def apply_text_udf(
    spark: SparkSession,
    function: Callable[[TextBlock], Sequence],
    returns: str,
    text: Column,
) -> Column:
    """Apply ``function`` to blocks of ``text`` as an Arrow UDF with return type ``returns``.

    ``function`` must return one value per text in the block.
    """
    distribute_library(spark)
    arrow_type = to_arrow_type(DataType.fromDDL(returns))

    @F.arrow_udf(returns)
    def text_udf(texts: pa.Array) -> pa.Array:
        chunks = [
            pa.array(function(block), arrow_type)
            for _, block in iter_text_blocks(texts)
        ]
        return pa.chunked_array(chunks, arrow_type).combine_chunks()

    return text_udf(text.cast("string").cast("binary"))


def counts_to_offsets(counts: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def expand_group_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand group sizes into each element's group index and position within its group."""
    group_idx = np.repeat(np.arange(len(counts)), counts)
    return group_idx, np.arange(len(group_idx)) - counts_to_offsets(counts)[group_idx]


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum the integers in each segment delimited by ``bounds``. Segments may be empty."""
    return np.diff(counts_to_offsets(values)[bounds])


def range_coverage_mask(starts: np.ndarray, stops: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking the positions covered by any half-open range."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        stops, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mix of 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * MIX_FIRST
    values = (values ^ (values >> np.uint64(27))) * MIX_SECOND
    return values ^ (values >> np.uint64(31))


def window_hashes(
    hashes: np.ndarray, starts: np.ndarray, width: int, base: np.uint64 = GOLDEN_GAMMA
) -> np.ndarray:
    """Combine the ``width`` consecutive hashes at each start into a signed 64-bit hash."""
    combined = np.zeros(len(starts), np.uint64)
    for offset in range(width):
        combined *= base
        combined += hashes[offset:][starts]
    return mix_hash64(combined).view(np.int64)


def is_duplicate_in_group(hashes: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the hashes that already occurred earlier in the same group."""
    keys = hashes.view(np.uint64) + group_ids.astype(np.uint64) * GOLDEN_GAMMA
    return pd.Series(keys, copy=False).duplicated().to_numpy()
