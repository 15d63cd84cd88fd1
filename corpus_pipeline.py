"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the corpus directory. Its result
is checkpointed as Parquet under ``spark.checkpoint.dir`` and read back by the next stage, so losing
an executor recomputes at most part of one stage. Every stage but the last returns documents with
exactly the input columns, regardless of their names. Texts are never truncated, and empty input
produces empty output. The second stage also removes duplicate rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carveout.llm.cluster import checkpoint_to_storage
from carveout.llm.columns import pack_passthrough_columns, taken_back
from carveout.llm.decontamination import flag_contaminated
from carveout.llm.language import (
    UNDETERMINED,
    fit_language,
    has_letter,
    identify_language,
)
from carveout.llm.packing import pack_documents
from carveout.llm.queries import read_table, resolve_tokenizer_path
from carveout.llm.simhash import drop_near_duplicates
from carveout.llm.substrings import remove_repeated_passages

# Low enough to keep a text that mixes three languages evenly.
MIN_LANGUAGE_SCORE = 0.3


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no language in the corpus.

    The language model is trained on the ``lang`` column, but unlabeled rows can still pass the
    filter. If no row is labeled, every text that contains a letter is kept.
    """
    model = fit_language(docs, docs.select("doc_id", F.col("lang").alias("label")))
    if not model.languages:
        return docs.filter(has_letter())
    is_known_language = (F.col("language") != UNDETERMINED) & (
        F.col("language_score") >= MIN_LANGUAGE_SCORE
    )
    return taken_back(
        identify_language(pack_passthrough_columns(docs), model).filter(
            is_known_language
        ),
        docs,
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping one row with the lowest ID per near-duplicate cluster.

    Null and blank texts form a single cluster.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages, recompute ``n_chars`` and drop documents with no words left.

    Documents with nothing to remove, including null and empty ones, are returned unchanged.
    """
    deduped_df = remove_repeated_passages(pack_passthrough_columns(docs, "n_chars"))
    is_unchanged = F.col("n_removed") == 0
    if "n_chars" in docs.columns:
        text_length = F.length("text").cast(docs.schema["n_chars"].dataType)
        deduped_df = deduped_df.withColumn(
            "n_chars", F.when(is_unchanged, F.col("n_chars")).otherwise(text_length)
        )
    return taken_back(
        deduped_df.filter(is_unchanged | (F.col("n_removed") < F.col("n_words"))), docs
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a ``benchmark`` item. Null and short texts never match."""
    flagged_df = flag_contaminated(
        pack_passthrough_columns(docs), read_table(spark, sf_dir, "benchmark")
    )
    return taken_back(flagged_df.filter(~F.col("contaminated")), docs)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token IDs, their checksum and its position.

    A null or empty text produces a single chunk containing only the EOS token.
    """
    return pack_documents(docs, resolve_tokenizer_path()).select(
        "doc_id",
        "piece",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("best_fit_packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed chunks."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = checkpoint_to_storage(stage(spark, docs, sf_dir), name)
    return docs
