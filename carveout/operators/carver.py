"""Apply a split plan to a snapshot.

Every output table depends only on the unmodified input. Tables can therefore be processed in any
order with no intermediate state, and circular references need no special handling.
"""

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carveout.functions.columns import is_false
from carveout.functions.frames import Tables, union_all
from carveout.operators.entitlements import fan_out_by_type, prune_by_type
from carveout.operators.fanout import (
    TENANT,
    fan_out_by_owner,
    fan_out_to_all,
    filter_deliverable_rows,
)
from carveout.operators.ownership import (
    Ownership,
    JoinSteps,
    split_by_route,
    split_by_scan,
)
from carveout.operators.prune import delete_where, empty_table, prune
from carveout.operators.rewrite import reassign_foreign_refs, set_constant
from carveout.operators.tenants import Tenant
from carveout.plans.model import Path, SplitPlan, TableRule, TenantValue
from carveout.plans.validation import validate


class Carver:
    """Splits a snapshot by tenant according to a plan, which is validated on construction.

    Methods that accept ``rows`` apply the table's rule to that DataFrame (e.g. a micro-batch, a
    change set or a stored copy) instead of the snapshot table. Owners are always looked up in the
    snapshot.
    """

    def __init__(self, tables: Tables, plan: SplitPlan):
        validate(plan, tables)
        self.tables = tables
        self.plan = plan
        self.outputs = plan.outputs(tables)
        self.ownership = Ownership(tables, plan.directory)
        self.spark = tables[plan.directory.table].sparkSession

    def surviving(
        self, table: str, tenant: Tenant, rows: DataFrame | None = None
    ) -> DataFrame:
        """Return the rows retained for the tenant, before any values are rewritten."""
        rule = self.plan.rule(table)
        rows = self._candidates(table, rows)
        if entitlement := rule.entitlement:
            return prune_by_type(
                rows, self.tables[entitlement.grants], entitlement, tenant.type
            )

        def is_small(path: Path) -> bool:
            return self.ownership.foreign_key_set(path, tenant.name).is_small

        def apply_prune_steps(df: DataFrame, steps: JoinSteps) -> DataFrame:
            for path, condition in steps:
                is_exempt = (
                    rule.spare
                    if condition is None
                    else ~(condition & is_false(rule.spare or "false"))
                )
                df = prune(df, self.ownership, path, tenant.name, is_exempt)
            return df

        return union_all(
            apply_prune_steps(*scan)
            for scan in split_by_scan(rows, rule.routes, is_small)
        )

    def extract(
        self, table: str, tenant: Tenant, rows: DataFrame | None = None
    ) -> DataFrame:
        """Return the table filtered and rewritten for the tenant's database."""
        retained_df = self.surviving(table, tenant, rows)
        source_df = self._candidates(table, rows)
        return self._rewritten(
            retained_df, self.plan.rule(table), asdict(tenant), source_df
        )

    def rewrite(self, table: str, tenant: Tenant, rows: DataFrame) -> DataFrame:
        """Apply the table's rewrites to rows that are already filtered for the tenant."""
        return self._rewritten(rows, self.plan.rule(table), asdict(tenant), rows)

    def extract_all(self, tenant: Tenant) -> dict[str, DataFrame]:
        """Extract every output table for the tenant, keyed by table name."""
        return {table: self.extract(table, tenant) for table in self.outputs}

    def deal(
        self, table: str, tenants: Sequence[Tenant], rows: DataFrame | None = None
    ) -> DataFrame:
        """Fan the table out to the tenants, tagging each row with the ``TENANT`` struct.

        Each tenant's rows match ``extract``, but the source is joined only once for all tenants.
        """
        rule = self.plan.rule(table)
        rows = self._candidates(table, rows)
        if entitlement := rule.entitlement:
            fanned_out_df = fan_out_by_type(
                rows, self.tables[entitlement.grants], entitlement, tenants
            )
        elif rule.routes:
            fanned_out_df = fan_out_by_owner(
                self.claims(table, rows), tenants, rule.spare
            )
        else:
            fanned_out_df = fan_out_to_all(rows, tenants)
        return self._rewritten(fanned_out_df, rule, F.col(TENANT), rows)

    def claims(self, table: str, rows: DataFrame | None = None) -> DataFrame:
        """Add ``OWNER`` and ``CONTESTED`` to every row, without applying exemptions or filters."""
        rows = self.tables[table] if rows is None else rows
        return self.ownership.claims_by_route(rows, self.plan.rule(table).routes)

    def receivers(self, table: str) -> DataFrame:
        """Return the fan-out input for a table without grants. See ``filter_deliverable_rows``."""
        claims_df = self.claims(table, self._candidates(table, None))
        return filter_deliverable_rows(claims_df, self.plan.rule(table).spare)

    def with_owner(
        self, table: str, owner_col: str = "owner", rows: DataFrame | None = None
    ) -> DataFrame:
        """Add each row's owner as ``owner_col``. Rows must have at most one owner."""
        rows = self.tables[table] if rows is None else rows
        route_splits = split_by_route(rows, self.plan.rule(table).routes)
        return union_all(
            self.ownership.tag(df, path, owner_col) for path, df in route_splits
        )

    def tally(
        self, table: str, by: Sequence[str] = (), rows: DataFrame | None = None
    ) -> DataFrame:
        """Return partial ``ROWS`` counts per ``by``, ``OWNER`` and ``CONTESTED``, to be summed."""
        rows = self.tables[table] if rows is None else rows
        return self.ownership.tally_by_route(rows, self.plan.rule(table).routes, by)

    def _candidates(self, table: str, rows: DataFrame | None) -> DataFrame:
        rule = self.plan.rule(table)
        rows = self.tables[table] if rows is None else rows
        if rule.emptied:
            return empty_table(rows)
        return delete_where(rows, rule.junk) if rule.junk else rows

    def _rewritten(
        self,
        rows: DataFrame,
        rule: TableRule,
        tenant: dict | Column,
        source_df: DataFrame,
    ) -> DataFrame:
        """Apply the rule's rewrites. ``tenant`` is a dict of constants or a per-row struct."""
        for step in rule.reassign:
            rows = reassign_foreign_refs(
                rows,
                self.ownership,
                step.path,
                tenant["name"],
                step.replacement,
                step.when,
                source_df,
            )
        for step in rule.assign:
            value = (
                tenant[step.value.value]
                if isinstance(step.value, TenantValue)
                else step.value
            )
            rows = set_constant(rows, {step.column: value}, step.when)
        return rows
