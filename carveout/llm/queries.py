"""Queries that run each operator on the full tables of a corpus, with production parameters.

The corpus folder contains the Parquet tables ``documents``, ``labels``, ``benchmark``, ``pages``
and ``embeddings``. The classifiers exclude one fold of the documents from training and flag it as
``held_out``, so that accuracy can be evaluated from the output.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carveout.llm.decontamination import flag_contaminated
from carveout.llm.extraction import extract_main_text
from carveout.llm.language import fit_language, identify_language
from carveout.llm.neighbours import build_index
from carveout.llm.packing import MAX_TOKENS, pack_pieces
from carveout.llm.quality import fit_quality, score_quality
from carveout.llm.sharding import assign_shards
from carveout.llm.simhash import near_duplicate_groups
from carveout.llm.substrings import remove_repeated_passages
from carveout.llm.tokens import tokenize_and_chunk

QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.5
QUERY_STRIDE = 20
NUM_SHARDS = 16
TOKENIZER_NAME = "word_bpe_49k.json"

# (number of folds, index of the held-out fold)
LABEL_FOLDS = (5, 0)
LANGUAGE_FOLDS = (4, 2)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def resolve_tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the production tokenizer's path. The directory defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_NAME)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality score and whether it meets the quality threshold."""
    documents = read_table(spark, folder, "documents")
    model = fit_quality(documents, _read_training_labels(spark, folder, "quality"))
    return _threshold_predictions(
        score_quality(documents, model), "quality", QUALITY_THRESHOLD
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's count of words removed as duplicates and a SHA-256 of the rest."""
    deduplicated_df = remove_repeated_passages(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )
    text = F.coalesce("text", F.lit(""))
    normalized_text = F.trim(F.regexp_replace(text, r"\s(?:\s+|(?<! ))", " "))
    return deduplicated_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


REPEATED_PASSAGES_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), windows AS (
    SELECT doc_id, start, array_to_string(words[start:start + 19], ' ') AS passage
    FROM (SELECT doc_id, words, unnest(range(1, len(words) - 18)) AS start FROM split)
), repeats AS (
    SELECT doc_id, start FROM windows
    QUALIFY row_number() OVER (PARTITION BY passage ORDER BY doc_id, start) > 1
), removed AS (
    SELECT DISTINCT doc_id, unnest(range(start, start + 20)) AS place FROM repeats
), kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM (SELECT doc_id, unnest(words) AS word, unnest(range(1, len(words) + 1)) AS place
          FROM split)
    ANTI JOIN removed USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(text, '')) AS kept_sha256
FROM split LEFT JOIN kept USING (doc_id)
"""


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Return the approximate top 20 other vectors by inner product for every 20th vector."""
    vectors = read_table(spark, folder, "embeddings")
    return build_index(vectors).search(
        vectors.filter(F.col("vec_id") % QUERY_STRIDE == 0)
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each page."""
    return extract_main_text(read_table(spark, folder, "pages")).select(
        "page_id",
        "url",
        "text",
        F.length("text").cast("bigint").alias("n_chars"),
        "repeated_blocks",
        "marked_blocks",
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the lowest id in its near-duplicate group."""
    return near_duplicate_groups(read_table(spark, folder, "documents")).select(
        "doc_id",
        F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        "component_id",
    )


def shard_assignments(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's shard, slot and checksum, using 16 shards balanced by byte size."""
    checksum = F.zeroifnull(F.crc32(F.col("text").cast("binary")))
    documents = read_table(spark, folder, "documents").withColumn(
        "text_crc32", checksum
    )
    return assign_shards(documents, NUM_SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the most likely language of each document."""
    documents = read_table(spark, folder, "documents")
    held_out = _is_held_out(*LANGUAGE_FOLDS)
    labels = documents.filter(~held_out).select("doc_id", F.col("lang").alias("label"))
    return identify_language(documents, fit_language(documents, labels)).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("language").alias("lang_pred"),
        F.col("language_score").alias("score"),
    )


def packed_pieces(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document chunk's sequence id and offset, with a checksum of its token ids."""
    documents = read_table(spark, folder, "documents")
    chunks = tokenize_and_chunk(
        documents, resolve_tokenizer_path(tokenizer_dir), MAX_TOKENS
    )
    return pack_pieces(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), MAX_TOKENS
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's contamination flag and the ids of the benchmark items it contains."""
    documents, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    flagged_df = flag_contaminated(documents, benchmark)
    return flagged_df.select("doc_id", "contaminated", "containment", "item_ids")


def _is_held_out(num_folds: int, held_out_fold: int) -> Column:
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
        == held_out_fold
    )


def _read_training_labels(
    spark: SparkSession, folder: str, label_col: str
) -> DataFrame:
    labels = read_table(spark, folder, "labels").filter(~_is_held_out(*LABEL_FOLDS))
    return labels.select("doc_id", F.col(label_col).alias("label"))


def _threshold_predictions(
    scored_df: DataFrame, score_col: str, threshold: float
) -> DataFrame:
    return scored_df.select(
        "doc_id",
        _is_held_out(*LABEL_FOLDS).alias("held_out"),
        F.col(score_col).alias("score"),
        (F.col(score_col) >= threshold).cast("int").alias("predicted"),
    )
