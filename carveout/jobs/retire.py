"""Remove migrated tenants from the shared database and archive undelivered rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from carveout.functions.columns import is_false, count_for_table
from carveout.jobs.extract import ROW_COUNTS
from carveout.operators.audit import row_counts
from carveout.operators.carver import Carver
from carveout.operators.entitlements import find_ungranted_keys
from carveout.operators.joins import lookup_join
from carveout.operators.ownership import CONTESTED, OWNER
from carveout.operators.prune import delete_where
from carveout.operators.tenants import Tenant, require_known_tenant
from carveout.plans.model import TableRule
from carveout.session import run_concurrently
from carveout.sources.database import Database, Version

LOSS_REASON = "loss_reason"


def retire_tenant(carver: Carver, tenant: str, target: str) -> Version:
    """Write a copy of the shared database that excludes a migrated tenant's rows.

    Shared rows, exempt rows and rows co-owned by another tenant are retained. No values are
    modified. The ``row_counts`` report also includes ``rows_shared``, the number of retained rows
    with no owner.
    """
    require_known_tenant(carver.tables, carver.plan.directory, Tenant(tenant))
    with Database(carver.spark, target).create() as draft:

        def write_retained_rows(table: str) -> int:
            is_sole_owner = (F.col(OWNER) == tenant) & ~F.col(CONTESTED)
            should_delete = is_sole_owner & _is_not_exempt(carver.plan.rule(table))
            observation = Observation()
            retained_df = delete_where(carver.claims(table), should_delete).observe(
                observation, F.count_if(F.col(OWNER).isNull()).alias("rows")
            )
            draft.write(table, retained_df.drop(OWNER, CONTESTED))
            return observation.get["rows"]

        shared_counts = run_concurrently(
            carver.spark, write_retained_rows, carver.outputs
        )
        counts_df = row_counts(carver.tables, draft.tables())
        rows_shared = count_for_table(dict(zip(carver.outputs, shared_counts)))
        draft.write_report(ROW_COUNTS, counts_df.withColumn("rows_shared", rows_shared))
        return draft.publish(retired=tenant)


def archive_undelivered(
    carver: Carver, tenants: Sequence[Tenant], target: str
) -> Version:
    """Archive the owned or entitlement-controlled rows that none of ``tenants`` receives.

    These rows would otherwise be lost when the source is decommissioned. All columns are
    preserved, and a ``loss_reason`` column is added.
    """
    with Database(carver.spark, target).create() as draft:
        draft.write_all(
            {
                table: find_undelivered_rows(carver, table, tenants)
                for table in carver.outputs
            }
        )
        return draft.publish(served=[tenant.name for tenant in tenants])


def find_undelivered_rows(
    carver: Carver, table: str, tenants: Sequence[Tenant]
) -> DataFrame:
    """Return undelivered rows, labeled ``mixed_owners``, ``unserved_owner`` or ``ungranted``."""
    rule = carver.plan.rule(table)
    if entitlement := rule.entitlement:
        tenant_types = (tenant.type for tenant in tenants)
        ungranted_keys_df = find_ungranted_keys(
            carver.tables[entitlement.grants], entitlement, tenant_types
        )
        ungranted_df = lookup_join(
            carver.tables[table],
            ungranted_keys_df,
            entitlement.keys,
            "semi",
            sample=False,
        )
        return ungranted_df.withColumn(LOSS_REASON, F.lit("ungranted"))
    is_unserved = F.col(OWNER).isNotNull() & ~F.col(OWNER).isin(
        [tenant.name for tenant in tenants]
    )
    reason = F.when(F.col(CONTESTED), "mixed_owners").when(
        is_unserved, "unserved_owner"
    )
    return (
        carver.claims(table)
        .withColumn(LOSS_REASON, reason)
        .filter(F.col(LOSS_REASON).isNotNull() & _is_not_exempt(rule))
        .drop(OWNER, CONTESTED)
    )


def _is_not_exempt(rule: TableRule) -> Column:
    return is_false(rule.spare) if rule.spare else F.lit(True)
