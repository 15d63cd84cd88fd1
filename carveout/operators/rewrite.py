"""Update values in retained rows. Column names, order and types are always preserved."""

from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carveout.functions.columns import (
    Predicate,
    as_condition,
    column,
    cast_to_column_type,
)
from carveout.operators.joins import Sample
from carveout.operators.ownership import (
    CONTESTED,
    OWNER,
    Ownership,
    is_owned_by_other_tenant,
)
from carveout.plans.model import Path

_FOREIGN_COL = "__foreign"


def set_constant(
    df: DataFrame, values: Mapping[str, Any], when: Predicate | None = None
) -> DataFrame:
    """Overwrite columns with literals or expressions, in all rows or where ``when`` is true."""
    updates = {
        name: cast_to_column_type(df, name, value) for name, value in values.items()
    }
    if when is not None:
        updates = {
            name: F.when(as_condition(when), value).otherwise(column(name))
            for name, value in updates.items()
        }
    return df.withColumns(updates)


def nullify_column(df: DataFrame, col_name: str) -> DataFrame:
    """Set a column to null, keeping its type because Parquet cannot store untyped nulls."""
    return set_constant(df, {col_name: None})


def override_settings(
    settings_df: DataFrame,
    names: Iterable[str],
    value: Any,
    key_col: str = "name",
    value_col: str = "value",
) -> DataFrame:
    """Set the named entries of a key-value table to ``value``. Missing names are not inserted."""
    return set_constant(
        settings_df, {value_col: value}, when=column(key_col).isin(*names)
    )


def reassign_foreign_refs(
    df: DataFrame,
    resolver: Ownership,
    path: Path,
    tenant: Column | str,
    replacement: Any,
    when: Predicate | None = None,
    sample: Sample = True,
) -> DataFrame:
    """Set the path's first column to ``replacement`` where it references another tenant's row.

    No rows are dropped. ``tenant`` is a name, or a column if the target tenant varies by row.
    ``when`` is evaluated as a single predicate, so an OR inside it can't extend the update beyond
    foreign rows.
    """
    join_key = path[0].column
    if isinstance(tenant, str):
        flagged_df = resolver.foreign_key_set(path, tenant).mark(
            df, join_key, _FOREIGN_COL, sample
        )
    else:
        with_owner_df = resolver.claims(df, path, sample)
        flagged_df = with_owner_df.withColumn(
            _FOREIGN_COL, is_owned_by_other_tenant(tenant)
        ).drop(OWNER, CONTESTED)
    should_update = (
        F.col(_FOREIGN_COL)
        if when is None
        else F.col(_FOREIGN_COL) & as_condition(when)
    )
    return set_constant(flagged_df, {join_key: replacement}, should_update).drop(
        _FOREIGN_COL
    )
