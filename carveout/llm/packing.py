"""Bin packing of documents into fixed-length sequences, without splitting documents that fit.

Packing runs on a histogram of chunk lengths, which has at most ``max_tokens`` entries regardless of
corpus size. The Martello-Toth reduction fixes the provably optimal sequences, and best-fit
decreasing packs the rest (see ``bins``). Chunks of each length are then numbered on the cluster,
and each chunk's row number determines its sequence. The packing is therefore global rather than
per partition, and independent of how the input is partitioned.
"""

from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carveout.functions.columns import column
from carveout.functions.frames import create_local_df
from carveout.llm.bins import Batch, best_fit_decreasing, reduce_by_dominance
from carveout.llm.cluster import checkpoint_to_storage
from carveout.llm.columns import unique_column_name, add_group_row_number
from carveout.llm.tokens import tokenize_and_chunk

MAX_TOKENS = 2048

_PLACEMENT_SCHEMA = (
    "length long, first long, stop long, sequence long, copies long, offset long"
)


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str,
    max_tokens: int = MAX_TOKENS,
    end_id: int = 0,
) -> DataFrame:
    """Run ``tokenize_and_chunk`` followed by ``pack_pieces``, keeping the token ids."""
    return pack_pieces(
        tokenize_and_chunk(documents, tokenizer_file, max_tokens, end_id), max_tokens
    )


def pack_pieces(chunks: DataFrame, max_tokens: int = MAX_TOKENS) -> DataFrame:
    """Add each chunk's ``sequence_id`` and ``offset`` in that sequence, both contiguous from 0.

    ``chunks`` needs ``doc_id``, ``piece`` and a ``length`` from 1 to ``max_tokens``; any other
    length raises ``ValueError``. Chunks of equal length are placed in hash order of ``doc_id`` and
    ``piece``. Duplicate rows and rows with null ids each get their own position, and empty input
    gives an empty result. Other columns pass through; existing ``sequence_id`` and ``offset``
    columns are overwritten.
    """
    chunks = checkpoint_to_storage(chunks.drop("sequence_id", "offset"), "pieces")
    counts = np.zeros(max_tokens + 1, np.int64)
    valid_length = F.when(F.col("length").between(1, max_tokens), F.col("length"))
    for length, count in chunks.groupBy(valid_length).count().collect():
        if length is None:
            raise ValueError(
                f"{count} pieces don't have between 1 and {max_tokens} tokens"
            )
        counts[length] = count
    fixed_batches, remaining_counts = reduce_by_dominance(counts)
    placements = _generate_placements(
        [*fixed_batches, *best_fit_decreasing(remaining_counts)]
    )

    row_number_col = unique_column_name(chunks, "turn")
    placement_col = unique_column_name(chunks, "seat")
    placements_df = create_local_df(
        chunks.sparkSession, placements, _PLACEMENT_SCHEMA
    ).select(F.struct("*").alias(placement_col))
    numbered_df = add_group_row_number(
        chunks, "length", F.struct("doc_id", "piece"), row_number_col
    )
    placement = F.col(placement_col)
    length = F.col("length")
    index_in_batch = F.col(row_number_col) - placement["first"]
    join_condition = (
        (length == placement["length"])
        & (index_in_batch >= 0)
        & (F.col(row_number_col) < placement["stop"])
    )
    return numbered_df.join(F.broadcast(placements_df), join_condition).select(
        *map(column, chunks.columns),
        (
            placement["sequence"]
            + F.call_function("div", index_in_batch, placement["copies"])
        ).alias("sequence_id"),
        (placement["offset"] + index_in_batch % placement["copies"] * length).alias(
            "offset"
        ),
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with concatenated ``ids``, ``doc_ids`` and ``offsets``."""
    sorted_chunks = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"))
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def _generate_placements(batches: Sequence[Batch]) -> Iterator[dict[str, int]]:
    """Yield the row number range, first sequence id and offset for each batch and chunk length."""
    assigned_counts: dict[int, int] = {}
    sequence_id = 0
    for batch in batches:
        offset = 0
        for length, copies in batch.contents:
            first_row = assigned_counts.get(length, 0)
            assigned_counts[length] = first_row + batch.bins * copies
            yield {
                "length": length,
                "first": first_row,
                "stop": assigned_counts[length],
                "sequence": sequence_id,
                "copies": copies,
                "offset": offset,
            }
            offset += length * copies
        sequence_id += batch.bins
