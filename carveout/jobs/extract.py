"""Extract one tenant's stand-alone database from the shared database."""

import logging
from typing import Any

from pyspark.sql import SparkSession

from carveout.errors import BrokenReferenceError, TenantError
from carveout.operators.audit import row_counts
from carveout.operators.carver import Carver
from carveout.operators.references import ReferenceCheck, repair_references
from carveout.operators.tenants import Tenant, require_known_tenant, require_tenants
from carveout.plans import WAREHOUSE_PLAN, SplitPlan
from carveout.session import run_concurrently
from carveout.sources.database import Database, Draft, Version
from carveout.sources.snapshot import Source, load_tables

ROW_COUNTS = "row_counts"
BROKEN_REFERENCES = "broken_references"
REPAIRED_REFERENCES = "repaired_references"

log = logging.getLogger(__name__)


def open_source(spark: SparkSession, source: Source, plan: SplitPlan) -> Carver:
    """Load the plan's input tables and validate the plan against them."""
    carver = Carver(
        load_tables(spark, source, None if plan.pass_through else plan.inputs), plan
    )
    if pass_through := [table for table in carver.outputs if table not in plan.rules]:
        log.warning(
            "every tenant gets all of %s, for which there is no rule",
            ", ".join(pass_through),
        )
    return carver


def extract_tenant(
    spark: SparkSession,
    source: Source,
    target: str,
    tenant: str,
    app_name: str,
    plan: SplitPlan = WAREHOUSE_PLAN,
    *,
    repair: bool = False,
    strict: bool = False,
) -> Version:
    """Write one tenant's database to the empty directory ``target`` without modifying the source.

    Missing tables or columns, or an unknown or untyped tenant, raise an error before anything is
    written. The database is published atomically with the ``row_counts`` and
    ``broken_references`` reports.

    Args:
        app_name: The name of the installation that will run on the new database.
        repair: Replace broken references with their fallback values and record per-reference
            counts in the ``repaired_references`` report.
        strict: Fail without publishing if a reference is broken, instead of only reporting it.
    """
    carver = open_source(spark, source, plan)
    (resolved_tenant,) = require_tenants(carver.tables, plan, {tenant: app_name})
    return write_tenant_database(
        carver, resolved_tenant, target, repair=repair, strict=strict
    )


def write_tenant_database(
    carver: Carver,
    tenant: Tenant,
    target: str,
    *,
    repair: bool = False,
    strict: bool = False,
) -> Version:
    """Write one tenant's database from an already loaded source. See ``extract_tenant``."""
    require_known_tenant(carver.tables, carver.plan.directory, tenant)
    references = carver.plan.references
    with Database(carver.spark, target).create() as draft:
        tables = carver.extract_all(tenant)
        draft.write_all(
            repair_references(tables, references, carver.tables) if repair else tables
        )

        written_tables = draft.tables()
        reports = {ROW_COUNTS: row_counts(carver.tables, written_tables)}
        if references:
            reports[BROKEN_REFERENCES] = ReferenceCheck(
                written_tables, references
            ).broken()
        if references and repair:
            reports[REPAIRED_REFERENCES] = ReferenceCheck(tables, references).broken()
        run_concurrently(
            carver.spark, lambda name: draft.write_report(name, reports[name]), reports
        )

        if strict and (broken_counts := broken_rows(draft)):
            raise BrokenReferenceError(broken_counts)
        version = draft.publish(**get_tenant_metadata(tenant))
    _log_outcome(version)
    return version


def get_tenant_metadata(tenant: Tenant) -> dict[str, Any]:
    """Return the metadata that identifies the tenant owning a database."""
    return {"tenant": tenant.name, "app_name": tenant.app_name}


def begin_tenant_transaction(database: Database, tenant: Tenant) -> Draft:
    """Begin a transaction on the database, raising an error if another tenant owns it."""
    version = database.latest()
    if version and version.facts.get("tenant", tenant.name) != tenant.name:
        raise TenantError(f"{database.path} belongs to {version.facts['tenant']!r}")
    draft = version.revise() if version else database.create()
    draft.manifest.facts = {**get_tenant_metadata(tenant), **draft.facts}
    return draft


def broken_rows(version: Version) -> dict[str, int]:
    """Return the number of rows violating each foreign key, read from the stored report."""
    if BROKEN_REFERENCES not in version.manifest.reports:
        return {}
    return {
        row.ref_column: row.broken_rows
        for row in version.report(BROKEN_REFERENCES).collect()
    }


def _log_outcome(version: Version) -> None:
    if not log.isEnabledFor(logging.INFO):
        return
    for table, rows_deleted, rows_left in sorted(version.report(ROW_COUNTS).collect()):
        log.info("%s: removed %d rows, kept %d", table, rows_deleted, rows_left)
    for reference, row_count in sorted(broken_rows(version).items()):
        log.info("%s is broken in %d rows", reference, row_count)
    if REPAIRED_REFERENCES in version.manifest.reports:
        for reference, row_count, _ in sorted(
            version.report(REPAIRED_REFERENCES).collect()
        ):
            log.info("%s was repaired in %d rows", reference, row_count)
    log.info("published %s at %s", version.facts["tenant"], version.database.path)
