"""Detect benchmark contamination with size-partitioned MinHash containment search.

A benchmark item has leaked into a document if the document contains most of its word shingles.
Jaccard similarity is unsuitable because it decreases as the document grows. Instead, as in LSH
Ensemble (Zhu et al., 2016), documents and items are partitioned by shingle count, and the size
bounds of each pair of partitions determine how many min-hashes are compared: more for longer
documents and for shorter items.

Signatures are bottom-k MinHashes (the k lowest values of a single hash function), with one value
per LSH band. An item's signature is long enough to guarantee that it includes the lowest shared
hash. A document's signature misses that hash only if all shared hashes rank beyond its cutoff, and
is sized for a miss probability of one in a million. Candidates are then verified against the exact
shingles, so there are no false positives.

Only built-in Spark functions are used. No text or signature is shuffled as long as the measured
sizes of the benchmark and the leaks allow a broadcast. Otherwise, only rows that pass a prefilter
are shuffled (see ``sieve``).
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carveout.functions.columns import column
from carveout.llm.cluster import BYTES_PER_FIELD, checkpoint_to_storage
from carveout.llm.columns import document_key, unique_column_name
from carveout.llm.sieve import sparse_join

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8
MISS_PROBABILITY = 1e-6

PARTITIONS_PER_DOUBLING = 4

_SEPARATORS = r"[^\p{L}\p{M}\p{N}]+"
_ROUNDING_TOLERANCE = 1e-9


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_containment: float = MIN_CONTAINMENT,
) -> DataFrame:
    """Return one row per leak: ``doc_id``, ``document_key``, ``item_id`` and exact ``containment``.

    Containment is the fraction of an item's distinct shingles that occur anywhere in the document.
    The ``min_containment`` threshold is inclusive. Words are case-insensitive runs of letters and
    digits, so punctuation and line breaks do not affect matching. A document or item that is null
    or shorter than one shingle has no shingles and never matches. Both inputs are deduplicated by
    id and text; ids may be null or non-unique. Benchmark columns other than ``item_id`` and
    ``text`` are ignored.
    """
    if not 0 < min_containment <= 1:
        raise ValueError("the containment must lie above 0, and not above 1")
    items = benchmark.select(
        F.xxhash64("item_id", "text").alias("item"), "item_id", "text"
    )
    items = items.distinct()
    keyed_docs = documents.select(
        document_key().alias("document_key"), "doc_id", "text"
    )
    candidates = checkpoint_to_storage(
        _candidates(keyed_docs, items, shingle_words, min_containment), "candidates"
    )

    shingles = _shingles(shingle_words, lambda words: F.array_join(words, " "))
    candidate_items = items.join(
        candidates.select(F.explode("items").alias("item")).distinct(), "item"
    )
    item_shingles = candidate_items.select(
        "item", "item_id", shingles.alias("all")
    ).select(
        "item",
        "item_id",
        F.size("all").alias("size"),
        F.explode_outer("all").alias("shingle"),
    )
    item_shingles = checkpoint_to_storage(item_shingles, "shingles")
    candidate_docs = sparse_join(
        keyed_docs, candidates, "document_key", BYTES_PER_FIELD * F.size("items")
    )
    doc_shingles = candidate_docs.select(
        "document_key", "doc_id", "items", F.explode(shingles).alias("shingle")
    )
    return (
        sparse_join(
            doc_shingles,
            item_shingles,
            "shingle",
            F.octet_length("shingle"),
            spread_by="document_key",
        )
        .filter(F.array_contains("items", F.col("item")))
        .groupBy("doc_id", "document_key", "item_id", "item", "size")
        .agg((F.count_distinct("shingle") / F.col("size")).alias("containment"))
        .filter(F.col("containment") >= min_containment)
        .drop("item", "size")
    )


def flag_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_containment: float = MIN_CONTAINMENT,
) -> DataFrame:
    """Add ``contaminated``, the sorted leaked ``item_ids`` and their maximum ``containment``.

    Leaks are detected with ``find_leaks``. Uncontaminated rows get an empty ``item_ids`` array and
    a containment of 0. All input rows and columns are preserved, except that existing columns with
    these three names are overwritten.
    """
    key_col = unique_column_name(documents, "key")
    summary_col = unique_column_name(documents, "found")
    summary = F.struct(
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        F.max("containment").alias("containment"),
    )
    leaks = find_leaks(documents, benchmark, shingle_words, min_containment)
    leaks = leaks.groupBy(F.col("document_key").alias(key_col)).agg(
        summary.alias(summary_col)
    )
    leaks = checkpoint_to_storage(leaks, "leaks")
    leak_bytes = 8 * F.octet_length(F.to_json(summary_col))
    keyed_docs = documents.withColumn(key_col, document_key())
    passthrough_cols = documents.drop("contaminated", "item_ids", "containment").columns
    return sparse_join(
        keyed_docs, leaks, key_col, leak_bytes, keep_unmatched=True
    ).select(
        *map(column, passthrough_cols),
        F.col(summary_col).isNotNull().alias("contaminated"),
        F.coalesce(F.col(summary_col).item_ids, F.array()).alias("item_ids"),
        F.coalesce(F.col(summary_col).containment, F.lit(0.0)).alias("containment"),
    )


def _candidates(
    keyed_docs: DataFrame, items: DataFrame, shingle_words: int, min_containment: float
) -> DataFrame:
    """Return, per ``document_key``, the ``items`` that share a min-hash within the rank cutoff."""
    size = F.size("hashes")
    hashes = F.sort_array(_shingles(shingle_words, F.xxhash64))
    max_missing = size - F.ceil(min_containment * size - _ROUNDING_TOLERANCE)
    index = (
        items.select("item", hashes.alias("hashes"))
        .select(
            "item",
            _size_bounds(size)[0].alias("least"),
            F.explode(F.slice("hashes", 1, (max_missing + 1).cast("int"))).alias(
                "min_hash"
            ),
        )
        .select(
            "min_hash",
            "item",
            _hash_sample_fraction("least", min_containment).alias("share"),
        )
    )
    index = checkpoint_to_storage(index, "signatures")
    max_fraction = index.agg(F.max("share")).first()[0] or 0.0

    max_size = _size_bounds(size)[1]
    signature = F.slice("hashes", 1, F.ceil(max_size * max_fraction).cast("int"))
    probes = (
        keyed_docs.select("document_key", hashes.alias("hashes"))
        .select("document_key", max_size.alias("most"), signature.alias("signature"))
        .select(
            "document_key",
            "most",
            F.posexplode_outer("signature").alias("rank", "min_hash"),
        )
    )
    return (
        sparse_join(probes, index, "min_hash", spread_by="document_key")
        .filter(F.col("rank") < F.col("most") * F.col("share"))
        .groupBy("document_key")
        .agg(F.collect_set("item").alias("items"))
    )


def _size_bounds(size: Column) -> tuple[Column, Column]:
    """Return the lower and upper bounds of the size partition that contains ``size``."""
    partition = F.floor(PARTITIONS_PER_DOUBLING * F.log2(F.greatest(size, F.lit(1))))
    lower, upper = (
        F.pow(2.0, (partition + offset) / PARTITIONS_PER_DOUBLING) for offset in (0, 1)
    )
    return F.ceil(lower - _ROUNDING_TOLERANCE), F.ceil(upper)


def _hash_sample_fraction(item_size_col: str, min_containment: float) -> Column:
    """Return the fraction of a document's hashes, lowest first, needed to detect a leaked item.

    Each of s shared hashes falls outside the lowest fraction p with probability at most 1 - p, so
    p is chosen such that (1 - p) ** s equals ``MISS_PROBABILITY``.
    """
    min_shared = F.greatest(
        F.ceil(min_containment * F.col(item_size_col) - _ROUNDING_TOLERANCE), F.lit(1)
    )
    return 1 - F.pow(MISS_PROBABILITY, 1 / min_shared)


def _shingles(shingle_words: int, encode: Callable[[Column], Column]) -> Column:
    """Return the distinct encoded shingles of the ``text`` column.

    The word array is bound to a lambda argument so that the optimizer cannot inline the expression
    and split the text again for every shingle.
    """

    def build_shingles(words: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(words) - shingle_words + 1)
        shingles = F.transform(
            starts, lambda start: encode(F.slice(words, start, shingle_words))
        )
        return F.when(F.size(words) >= shingle_words, shingles)

    words = F.array_remove(F.split(F.lower("text"), _SEPARATORS), "")
    return F.array_distinct(F.transform(F.array(words), build_shingles)[0])
