"""Tokenize documents and split the token ids into chunks that each fit one training sequence."""

from array import array
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import accumulate, batched
from pathlib import Path
from struct import pack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from carveout.llm.cluster import distribute_library
from carveout.llm.texts import TextBlock, WordSpans, iter_text_blocks

ID_BYTES = 4
MAX_CACHE_BYTES = 32 * 1024 * 1024
CACHE_SLOTS = 1 << 22
WORDS_PER_CALL = 128

# A rare single-token word, used as the delimiter between words tokenized in the same call.
_DIVIDER = b"^"

# Synthetic text with every ASCII whitespace character, to detect whether whitespace affects tokens.
_PROBE = "  One two  Two's\tthree.\n\n4 5\r\n(six) é\v, \f<x> "

# Use the system allocator: Arrow's default pool would retain the memory of every outgrown array.
_POOL = pa.system_memory_pool()

_PIECES = pa.schema(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
    }
)


def tokenize_and_chunk(
    documents: DataFrame, tokenizer_file: str, max_tokens: int, eos_id: int = 0
) -> DataFrame:
    """Tokenize each full text, append ``eos_id``, and split into chunks of up to ``max_tokens``.

    Returns ``doc_id``, the zero-based chunk index ``piece``, the chunk's ``start`` offset in the
    document, its ``length``, and its ``ids`` packed as little-endian uint32. Only a document's last
    chunk can be shorter than ``max_tokens``. A null or empty text yields just ``eos_id``. Rows are
    processed independently, so duplicate rows produce duplicate chunks and ``doc_id`` may be null.
    Other columns are ignored.

    ``tokenizer_file`` is the path on the driver to a file in the ``tokenizers`` library's format.
    """
    if max_tokens < 1:
        raise ValueError("a piece must have room for a token")
    spark = documents.sparkSession
    distribute_library(spark)
    definition = spark.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )
    eos_bytes = _pack_ids([eos_id])

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _get_encoder(definition.value)
        for batch in batches:
            for row_slice, block in iter_text_blocks(batch["text"]):
                chunks = []
                for doc_id, ids in zip(
                    batch["doc_id"][row_slice].to_pylist(), encoder(block)
                ):
                    ids += eos_bytes
                    for chunk_idx, start in enumerate(
                        range(0, len(ids) // ID_BYTES, max_tokens)
                    ):
                        chunk_ids = ids[
                            start * ID_BYTES : (start + max_tokens) * ID_BYTES
                        ]
                        chunks.append(
                            (
                                doc_id,
                                chunk_idx,
                                start,
                                len(chunk_ids) // ID_BYTES,
                                chunk_ids,
                            )
                        )
                yield pa.record_batch(list(zip(*chunks)), schema=_PIECES)

    texts = documents.select(
        F.col("doc_id").cast("bigint"),
        F.col("text").cast("string").cast("binary").alias("text"),
    )
    return texts.mapInArrow(
        chunk_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


class _ByteStringBuffer:
    """Byte strings stored contiguously in a buffer that grows in place. Entry 0 is empty."""

    def __init__(self):
        self._data = bytearray()
        self._bounds = array("i", [0, 0])

    def __len__(self) -> int:
        return len(self._bounds) - 1

    @property
    def nbytes(self) -> int:
        return len(self._data) + len(self._bounds) * self._bounds.itemsize

    def extend(self, strings: Sequence[bytes]) -> None:
        self._bounds.extend(accumulate(map(len, strings), initial=self._bounds.pop()))
        self._data += b"".join(strings)

    def keep_first(self, count: int) -> None:
        del self._data[self._bounds[count] :]
        del self._bounds[count + 1 :]

    def take(self, indices: np.ndarray) -> pa.Array:
        buffers = [None, pa.py_buffer(self._bounds), pa.py_buffer(self._data)]
        strings = pa.Array.from_buffers(pa.binary(), len(self), buffers)
        return pc.take(strings, indices, memory_pool=_POOL)


class TokenEncoder:
    """Encodes texts as packed token ids.

    If the tokenizer discards whitespace, a text's ids are the concatenated ids of its words. Each
    word is then tokenized once and cached, which is several times faster. Cached words and their
    ids are stored in two flat, size-bounded buffers, indexed by a hash table.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = _ByteStringBuffer()
        self._ids = _ByteStringBuffer()
        self._places = np.zeros(CACHE_SLOTS, np.int32)
        text_ids, *word_ids = self._encode([_PROBE.encode(), *_PROBE.encode().split()])
        self.by_word = text_ids == b"".join(word_ids)
        (self._divider,) = self._encode([_DIVIDER])

    def __call__(self, block: TextBlock) -> list[bytes]:
        if not self.by_word:
            return self._encode(block.texts)
        while self._words.nbytes + self._ids.nbytes > MAX_CACHE_BYTES:
            self._forget_newer_half()
        words = block.words()
        cache_idx = self._places_of(block, words)
        ids_per_text = pa.LargeListArray.from_arrays(
            words.bounds, self._ids.take(cache_idx)
        )
        return pc.binary_join(ids_per_text, b"", memory_pool=_POOL).to_pylist()

    def _places_of(self, block: TextBlock, words: WordSpans) -> np.ndarray:
        """Return the cache index of each word, tokenizing and inserting any cache misses."""
        offsets = np.append(
            np.column_stack([words.starts, words.ends]), len(block.data)
        )
        buffers = [
            None,
            pa.py_buffer(offsets.astype(np.int32)),
            pa.py_buffer(block.data),
        ]
        words_and_gaps = pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
        word_strings = pc.take(
            words_and_gaps, 2 * np.arange(len(words.starts)), memory_pool=_POOL
        )

        slots = block.hashes(words).view(np.int64) & (CACHE_SLOTS - 1)
        cache_idx = self._places[slots]
        misses = np.flatnonzero(pc.not_equal(self._words.take(cache_idx), word_strings))
        missed_words = pc.dictionary_encode(
            pc.take(word_strings, misses, memory_pool=_POOL), memory_pool=_POOL
        )
        cache_idx[misses] = self._places[slots[misses]] = (
            len(self._words) + missed_words.indices.to_numpy()
        )
        new_words = missed_words.dictionary.to_pylist()
        self._ids.extend(list(self._encode_together(new_words)))
        self._words.extend(new_words)
        return cache_idx

    def _forget_newer_half(self) -> None:
        """Evict the newer half of the cache, since frequent words tend to be cached early."""
        half = len(self._words) // 2
        self._words.keep_first(half)
        self._ids.keep_first(half)
        self._places[self._places >= half] = 0

    def _encode_together(self, words: list[bytes]) -> Iterator[bytes]:
        """Encode words in batches, falling back to one call each if the delimiter is ambiguous."""
        for batch in batched(words, WORDS_PER_CALL):
            (joined,) = self._encode([(b" %b " % _DIVIDER).join(batch)])
            parts = joined.split(self._divider)
            is_valid_split = len(parts) == len(batch) and not any(
                len(part) % ID_BYTES for part in parts
            )
            yield from parts if is_valid_split else self._encode(batch)

    def _encode(self, texts: Sequence[bytes]) -> list[bytes]:
        """Encode one text per call, as batching would use cores Spark allocated to other tasks."""
        encode = self._tokenizer.encode_batch_fast
        decoded = (text.decode(errors="replace") for text in texts)
        return [
            _pack_ids(encode([text], add_special_tokens=False)[0].ids)
            for text in decoded
        ]


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> TokenEncoder:
    """Return one encoder per worker process, so its word cache is reused across tasks."""
    return TokenEncoder(definition)


def _pack_ids(ids: Sequence[int]) -> bytes:
    return pack(f"<{len(ids)}I", *ids)
