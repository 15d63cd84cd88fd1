"""Filter and fan out rows that have no owner but are granted to tenant types, such as price rules.

A row with no grants is available to all tenants. A grant with a null type marks the row as
restricted without giving any tenant access.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carveout.functions.columns import column, holds
from carveout.operators.fanout import fan_out
from carveout.operators.joins import lookup_join
from carveout.operators.tenants import Tenant
from carveout.plans.model import Entitlement

_GRANTED = "__granted"


def find_ungranted_keys(
    grants_df: DataFrame, entitlement: Entitlement, tenant_types: Iterable[str | None]
) -> DataFrame:
    """Return the distinct keys that have grants, but none for any of ``tenant_types``.

    Requires one scan and one shuffle.
    """
    key_cols = list(entitlement.keys.values())
    return (
        grants_df.dropna(subset=key_cols)
        .groupBy(*map(column, key_cols))
        .agg(F.bool_or(_is_granted_to(entitlement, tenant_types)).alias(_GRANTED))
        .filter(~F.col(_GRANTED))
        .drop(_GRANTED)
    )


def count_grants(
    df: DataFrame, grants_df: DataFrame, entitlement: Entitlement
) -> DataFrame:
    """Add ``grant_rows``, the number of grants of any type that reference each row."""
    counts_df = grants_df.groupBy(*map(column, entitlement.keys.values())).agg(
        F.count("*").alias("grant_rows")
    )
    return lookup_join(df, counts_df, entitlement.keys, sample=False).fillna(
        0, "grant_rows"
    )


def prune_by_type(
    df: DataFrame,
    grants_df: DataFrame,
    entitlement: Entitlement,
    tenant_type: str | None,
) -> DataFrame:
    """Remove the rows that are restricted to other tenant types."""
    ungranted_keys_df = find_ungranted_keys(grants_df, entitlement, [tenant_type])
    return lookup_join(df, ungranted_keys_df, entitlement.keys, "anti", sample=False)


def fan_out_by_type(
    df: DataFrame,
    grants_df: DataFrame,
    entitlement: Entitlement,
    tenants: Sequence[Tenant],
) -> DataFrame:
    """Replicate each row to the tenants that are entitled to it.

    Only the given tenants' types are collected, so a row with millions of grants stays small.
    """
    is_target_type = _is_granted_to(entitlement, (tenant.type for tenant in tenants))
    granted_types_df = grants_df.groupBy(*map(column, entitlement.keys.values())).agg(
        F.collect_set(F.when(is_target_type, _grant_type_column(entitlement))).alias(
            _GRANTED
        )
    )
    wildcard_audience = F.array(F.lit(None).cast("string"))
    exploded_df = lookup_join(
        df, granted_types_df, entitlement.keys, sample=False
    ).withColumn(_GRANTED, F.explode(F.coalesce(_GRANTED, wildcard_audience)))
    return fan_out(exploded_df, F.col(_GRANTED), tenants, by="type").drop(_GRANTED)


def _grant_type_column(entitlement: Entitlement) -> Column:
    return column(entitlement.type_column).cast("string")


def _is_granted_to(
    entitlement: Entitlement, tenant_types: Iterable[str | None]
) -> Column:
    return holds(
        _grant_type_column(entitlement).isin(*sorted(set(tenant_types) - {None}))
    )
