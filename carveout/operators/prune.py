"""Row deletion operators. Only definite matches are deleted; null or dangling keys never match."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carveout.functions.columns import Predicate, column, is_false, holds
from carveout.operators.joins import lookup_join
from carveout.operators.ownership import Ownership
from carveout.plans.model import Path

_JOIN_KEY_COL = "__link"


def delete_where(df: DataFrame, condition: Predicate) -> DataFrame:
    """Delete rows where ``condition`` is true, keeping those where it is false or null."""
    return df.filter(~holds(condition))


def empty_table(df: DataFrame) -> DataFrame:
    """Return an empty DataFrame with the same schema, without scanning the source."""
    return df.limit(0)


def delete_by_keys(
    df: DataFrame, keys_df: DataFrame, on: Mapping[str, str]
) -> DataFrame:
    """Delete rows whose key is in ``keys_df``. ``on`` maps ``df`` columns to ``keys_df`` columns."""
    return lookup_join(
        df, keys_df.select(*map(column, on.values())).distinct(), on, "anti"
    )


def prune(
    df: DataFrame,
    resolver: Ownership,
    path: Path,
    tenant: str,
    spare: Predicate | None = None,
) -> DataFrame:
    """Delete rows that ``path`` resolves to another tenant, keeping own and shared rows.

    The path may lead directly to the tenant, through a department, through any chain of parents,
    from a subtype to its supertype, or from a header to its line items. On a to-many path, one
    foreign match is enough to delete the row. Rows where ``spare`` is true or null are always kept.
    """
    if not path:
        return df
    join_key = path[0].column
    foreign_key_set = resolver.foreign_key_set(path, tenant)
    if spare is None:
        return foreign_key_set.select(df, join_key, inside=False)
    keyed_df = df.withColumn(_JOIN_KEY_COL, F.when(is_false(spare), column(join_key)))
    return foreign_key_set.select(keyed_df, _JOIN_KEY_COL, inside=False).drop(
        _JOIN_KEY_COL
    )
