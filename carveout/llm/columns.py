"""Helpers for adding temporary columns without colliding with the caller's columns."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carveout.functions.columns import column
from carveout.functions.hashing import unit_hash
from carveout.operators.joins import get_shuffle_partitions


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it matches no lowercased column name in ``df``."""
    existing_names = {col_name.lower() for col_name in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def pack_passthrough_columns(documents: DataFrame, *keep_cols: str) -> DataFrame:
    """Pack all columns except ``doc_id``, ``text`` and ``keep_cols`` into a struct named ``aside``.

    This prevents operators from overwriting them, regardless of their names.
    """
    top_level = [
        name for name in documents.columns if name in ("doc_id", "text", *keep_cols)
    ]
    passthrough = [name for name in documents.columns if name not in top_level]
    return documents.select(
        *top_level, F.struct("doc_id", *map(column, passthrough)).alias("aside")
    )


def taken_back(df: DataFrame, documents: DataFrame) -> DataFrame:
    """Undo ``pack_passthrough_columns``, returning only the columns of ``documents``, in order."""
    passthrough = df.schema["aside"].dataType.names
    return df.select(
        *(
            (F.col("aside")[n] if n in passthrough else column(n)).alias(n)
            for n in documents.columns
        )
    )


def document_key() -> Column:
    """Return a non-null join key that is equal for rows with the same id and text."""
    return F.xxhash64("doc_id", "text")


def add_group_row_number(
    df: DataFrame, group_col: str, identity: Column, output_col: str
) -> DataFrame:
    """Add a consecutive, zero-based row number per group, ordered by a hash of ``identity``.

    Groups may be of any size: each is split into hash-range buckets that are numbered in parallel.
    The result doesn't depend on the partitioning. ``group_col`` must not contain nulls.
    """
    bucket_col = unique_column_name(df, "lane")
    offset_col = unique_column_name(df, "before")
    hash_value = unit_hash(identity)
    bucketed_df = df.withColumn(
        bucket_col, F.floor(hash_value * get_shuffle_partitions(df))
    )
    preceding = (
        Window.partitionBy(group_col)
        .orderBy(bucket_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = bucketed_df.groupBy(group_col, bucket_col).agg(
        F.zeroifnull(F.sum(F.count("*")).over(preceding)).alias(offset_col)
    )
    row_num = F.row_number().over(
        Window.partitionBy(group_col, bucket_col).orderBy(hash_value, identity)
    )
    numbered_df = bucketed_df.join(offsets_df, [group_col, bucket_col]).withColumn(
        output_col, F.col(offset_col) + row_num - 1
    )
    return numbered_df.select(*map(column, df.drop(output_col).columns), output_col)
