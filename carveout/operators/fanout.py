"""Fan rows out to multiple tenants in a single pass."""

import json
from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carveout.functions.columns import Predicate, is_false
from carveout.functions.frames import create_local_df
from carveout.operators.ownership import CONTESTED, OWNER
from carveout.operators.tenants import TENANT_SCHEMA, Tenant, check_tenant_count

TENANT = "__tenant"

_AUDIENCE = "__audience"


def fan_out(
    df: DataFrame, audience: Column, tenants: Sequence[Tenant], by: str
) -> DataFrame:
    """Replicate each row to its target tenants and add the tenant as the ``TENANT`` struct.

    A row goes to the tenants whose attribute ``by`` equals ``audience``, or to all tenants if
    ``audience`` is null. This is a broadcast hash join against two rows per tenant, so it needs no
    shuffle and only produces rows that are delivered.
    """
    check_tenant_count(tenants)
    audience_records = [
        {_AUDIENCE: audience_key, TENANT: asdict(tenant)}
        for tenant in tenants
        for audience_key in {getattr(tenant, by), None}
    ]
    schema = f"{_AUDIENCE} string, {TENANT} {TENANT_SCHEMA}"
    audiences_df = F.broadcast(
        create_local_df(df.sparkSession, audience_records, schema)
    )
    return df.join(audiences_df, audience.eqNullSafe(F.col(_AUDIENCE))).drop(_AUDIENCE)


def fan_out_to_all(df: DataFrame, tenants: Sequence[Tenant]) -> DataFrame:
    """Replicate every row of an unowned table to every tenant, without a join."""
    check_tenant_count(tenants)
    tenants_json = F.lit(json.dumps([asdict(tenant) for tenant in tenants]))
    return df.withColumn(
        TENANT, F.explode(F.from_json(tenants_json, f"array<{TENANT_SCHEMA}>"))
    )


def filter_deliverable_rows(
    claims_df: DataFrame, exempt: Predicate | None = None
) -> DataFrame:
    """Return the deliverable rows, with ``OWNER`` as the target tenant (null means all tenants).

    Shared rows and rows matching ``exempt`` go to all tenants, and owned rows go to their owner.
    Non-exempt rows with multiple owners are dropped, as each owner would get another tenant's data.
    """
    is_not_exempt = F.lit(True) if exempt is None else is_false(exempt)
    deliverable_df = claims_df.filter(~(is_not_exempt & F.col(CONTESTED)))
    return deliverable_df.withColumn(OWNER, F.when(is_not_exempt, F.col(OWNER))).drop(
        CONTESTED
    )


def fan_out_by_owner(
    claims_df: DataFrame, tenants: Sequence[Tenant], exempt: Predicate | None = None
) -> DataFrame:
    """Fan out the deliverable rows of a DataFrame with ``OWNER`` and ``CONTESTED`` columns."""
    return fan_out(
        filter_deliverable_rows(claims_df, exempt), F.col(OWNER), tenants, by="name"
    ).drop(OWNER)
