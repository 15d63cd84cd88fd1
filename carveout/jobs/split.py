"""Split the shared database into per-tenant databases in one pass, with support for resuming."""

import hashlib
import logging
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from carveout.errors import PlanError, StorageError
from carveout.functions.frames import create_local_df
from carveout.jobs.extract import (
    BROKEN_REFERENCES,
    ROW_COUNTS,
    open_source,
    begin_tenant_transaction,
    get_tenant_metadata,
)
from carveout.operators.audit import row_counts_by
from carveout.operators.breakage import count_broken_references_by_tenant
from carveout.operators.carver import Carver
from carveout.operators.fanout import TENANT
from carveout.operators.tenants import (
    Targets,
    Tenant,
    list_tenants,
    require_known_tenant,
    require_tenants,
)
from carveout.plans import WAREHOUSE_PLAN, SplitPlan
from carveout.plans.serialization import plan_to_json
from carveout.session import run_concurrently
from carveout.sources.database import MANIFEST_FILE
from carveout.sources.snapshot import Source, snapshot_fingerprint
from carveout.sources.tenant_databases import TENANT_ID, JointDraft, TenantDatabases

RUNS_FOLDER = "_runs"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SplitResult:
    """The tenants that a run wrote, found already complete, or skipped for having no type."""

    databases: TenantDatabases
    written: tuple[Tenant, ...]
    already_finished: tuple[Tenant, ...]
    skipped: tuple[Tenant, ...]


def split_all_tenants(
    spark: SparkSession,
    source: Source,
    target: str,
    targets: Targets | None = None,
    plan: SplitPlan = WAREHOUSE_PLAN,
    snapshot_id: str | None = None,
) -> SplitResult:
    """Write one database per tenant under ``target``, each matching ``extract_tenant`` output.

    Every source table is joined and written once, regardless of the number of tenants. To resume an
    interrupted run, repeat the call: completed databases are left untouched, and the drafts of the
    others are reused and completed. If all are complete, nothing is written. A source or plan that
    differs from the one used for the completed databases is rejected.

    Args:
        targets: (tenant, app name) pairs. Each tenant must exist and have a type. By default, all
            tenants are included with the app name ``app_<id>``, and those without a type are
            skipped.
        snapshot_id: An identifier for the source's contents, for when the source may move between
            runs. Defaults to a fingerprint of the source files.
    """
    carver = open_source(spark, source, plan)
    tenants, skipped = select_tenants(carver, targets)
    databases = TenantDatabases(spark, target)
    origin = compute_split_fingerprint(carver, snapshot_id)
    completed = _find_completed_tenants(databases, tenants, origin)
    pending = [tenant for tenant in tenants if tenant.id not in completed]
    if pending:
        with SplitRun(carver, databases, pending, skipped, origin) as run:
            run.finish(pending)
    if abandoned := databases.abandoned_drafts():
        log.warning(
            "%d half-written folders can be deleted, e.g. %s",
            len(abandoned),
            abandoned[0],
        )
    log.info(
        "wrote %d databases; %d were finished before", len(pending), len(completed)
    )
    return SplitResult(
        databases, tuple(pending), tuple(completed.values()), tuple(skipped)
    )


def get_split_row_counts(databases: TenantDatabases) -> DataFrame:
    """Return ``rows_deleted`` and ``rows_left`` per completed ``tenant`` and ``table_name``."""
    schema = StructType.fromDDL(
        "table_name string, rows_deleted bigint, rows_left bigint"
    )
    return databases.report(ROW_COUNTS, schema)


def get_split_progress(databases: TenantDatabases) -> DataFrame:
    """Return ``finished_in_run`` and the total ``rows_left`` for each completed ``tenant``."""
    runs = (
        {"tenant": version.facts["tenant"], "finished_in_run": version.facts.get("run")}
        for version in databases.published().values()
    )
    completed_df = create_local_df(
        databases.spark, runs, "tenant string, finished_in_run int"
    )
    by_tenant = get_split_row_counts(databases).groupBy("tenant")
    return completed_df.join(
        by_tenant.agg(F.sum("rows_left").alias("rows_left")), "tenant"
    )


def split_tables(
    carver: Carver, tenants: Sequence[Tenant], target: str
) -> dict[str, DataFrame]:
    """Write the plan's tables into a new database per tenant, without reports.

    Returns:
        Each written table, combined across all tenants, with ``tenant`` as its first column.
    """
    for tenant in tenants:
        require_known_tenant(carver.tables, carver.plan.directory, tenant)
    routed_dfs = {
        table: with_tenant_id(carver.deal(table, tenants)) for table in carver.outputs
    }
    databases = TenantDatabases(carver.spark, target)
    if databases.published():
        raise StorageError(f"{databases.path} already holds data")
    with begin_multi_tenant_transaction(databases, tenants) as txn:
        run_concurrently(
            carver.spark, lambda table: txn.write(table, routed_dfs[table]), routed_dfs
        )
        txn.publish()
    return {
        table: databases.table(table, carver.tables[table].schema)
        for table in routed_dfs
    }


def select_tenants(
    carver: Carver, targets: Targets | None = None
) -> tuple[list[Tenant], list[Tenant]]:
    """Return the tenants to process, and those skipped for lacking a type the plan requires."""
    if targets is not None:
        return require_tenants(carver.tables, carver.plan, targets), []
    selected, skipped = [], []
    for tenant in list_tenants(carver.tables, carver.plan.directory):
        if tenant.type is None and carver.plan.needs_type:
            log.warning("skipping tenant %r, which has no type", tenant.name)
            skipped.append(tenant)
        else:
            selected.append(tenant)
    return selected, skipped


def begin_multi_tenant_transaction(
    databases: TenantDatabases, tenants: Sequence[Tenant]
) -> JointDraft:
    """Open a draft of the next (or first) version of each tenant's database."""
    drafts = run_concurrently(
        databases.spark,
        lambda tenant: begin_tenant_transaction(databases.database(tenant.id), tenant),
        tenants,
    )
    return JointDraft(
        databases, {tenant.id: draft for tenant, draft in zip(tenants, drafts)}
    )


def with_tenant_id(routed_df: DataFrame) -> DataFrame:
    """Replace the tenant struct column with the tenant id, which selects the target database."""
    if TENANT_ID in routed_df.columns:
        raise PlanError(f"a table that is split can't have a column named {TENANT_ID}")
    return routed_df.withColumn(TENANT_ID, F.col(TENANT)["id"]).drop(TENANT)


def compute_split_fingerprint(
    carver: Carver, snapshot_id: str | None = None
) -> dict[str, str]:
    """Return the ``plan`` and ``source`` fingerprints, which must match across a split."""
    serialized_plan = "\n".join([plan_to_json(carver.plan), *sorted(carver.outputs)])
    return {
        "plan": hashlib.sha256(serialized_plan.encode()).hexdigest(),
        "source": snapshot_id or snapshot_fingerprint(carver.tables),
    }


def read_run_history(databases: TenantDatabases) -> list[dict[str, Any]]:
    """Return the metadata recorded at the start of each split run, oldest first."""
    folder = f"{databases.path}/{RUNS_FOLDER}"
    fs = databases.files
    return [fs.read_json(f"{folder}/{name}") for name in fs.visible_names(folder)]


class SplitRun:
    """A numbered, resumable attempt to write the databases of a set of tenants.

    A run records its drafts before writing, and each table is added to a draft atomically by a
    rename. The next run can therefore reuse the drafts of an interrupted run and write only the
    missing tables.
    """

    def __init__(
        self,
        carver: Carver,
        databases: TenantDatabases,
        tenants: Sequence[Tenant],
        skipped: Sequence[Tenant] = (),
        origin: dict[str, str] | None = None,
    ):
        self._carver = carver
        self._origin = origin or compute_split_fingerprint(carver)
        self._joint = begin_multi_tenant_transaction(databases, tenants)
        previous_runs = read_run_history(databases)
        matching_runs = [
            run for run in previous_runs if run.get("origin") == self._origin
        ]
        for tenant in tenants:
            self._take_over_draft(tenant, matching_runs)
        self.number = len(previous_runs) + 1
        record = {
            "origin": self._origin,
            "tenants": {tenant.id: get_tenant_metadata(tenant) for tenant in tenants},
            "drafts": {
                id_: d.folder.rpartition("/")[2]
                for id_, d in self._joint.drafts.items()
            },
            "skipped_for_lack_of_type": [tenant.name for tenant in skipped],
        }
        databases.files.write_json(
            f"{databases.path}/{RUNS_FOLDER}/{self.number:06d}.json", record
        )

    def __enter__(self) -> "SplitRun":
        return self

    def __exit__(self, *_) -> None:
        self._joint.discard()

    def write(self, tenants: Sequence[Tenant], tables: Sequence[str]) -> None:
        """Write each table for the tenants whose draft doesn't contain it yet."""

        def write_table(table: str) -> None:
            pending = [
                t
                for t in tenants
                if table not in self._joint.drafts[t.id].manifest.tables
            ]
            if pending:
                routed_df = with_tenant_id(self._carver.deal(table, pending))
                self._joint.only(tenant.id for tenant in pending).write(
                    table, routed_df
                )

        run_concurrently(self._carver.spark, write_table, tables)

    def finish(self, tenants: Sequence[Tenant]) -> None:
        """Write the remaining tables and the reports for these tenants, then publish the drafts."""
        if not tenants:
            return
        carver = self._carver
        txn = self._joint.only(tenant.id for tenant in tenants)
        self.write(tenants, carver.outputs)
        written_dfs = dict(
            zip(
                carver.outputs,
                run_concurrently(carver.spark, txn.table, carver.outputs),
            )
        )

        def write_report(name: str) -> None:
            if name == ROW_COUNTS:
                report_df = row_counts_by(
                    carver.tables, written_dfs, TENANT_ID, list(txn.drafts)
                )
            else:
                report_df = count_broken_references_by_tenant(
                    carver, tenants, written_dfs, TENANT_ID
                )
            txn.write_report(name, report_df)

        report_names = (
            [ROW_COUNTS, BROKEN_REFERENCES] if carver.plan.references else [ROW_COUNTS]
        )
        run_concurrently(carver.spark, write_report, report_names)
        txn.publish(run=self.number, **self._origin)

    def _take_over_draft(self, tenant: Tenant, runs: Sequence[dict[str, Any]]) -> None:
        """Reuse the tenant's latest draft. Drafts interrupted mid-publish can't be reopened."""
        draft = self._joint.drafts[tenant.id]
        tenant_key = str(tenant.id)
        fs = draft.database.files
        db_path = draft.database.path
        for run in reversed(runs):
            if run["tenants"].get(tenant_key) == get_tenant_metadata(tenant):
                draft_name = run["drafts"][tenant_key]
                folder = f"{db_path}/{draft_name}"
                if draft_name in fs.names(db_path) and not fs.exists(
                    f"{folder}/{MANIFEST_FILE}"
                ):
                    tables = self._carver.tables
                    draft.take_over(
                        folder, {t: tables[t].schema for t in self._carver.outputs}
                    )
                    return


def _find_completed_tenants(
    databases: TenantDatabases, tenants: Sequence[Tenant], origin: dict[str, str]
) -> dict[int, Tenant]:
    """Return the tenants with a published database. Raise if a different job wrote any database."""
    published = databases.published()
    completed = {tenant.id: tenant for tenant in tenants if tenant.id in published}
    for id_, version in published.items():
        path, metadata, tenant = (
            version.database.path,
            version.facts,
            completed.get(id_),
        )
        if tenant and not get_tenant_metadata(tenant).items() <= metadata.items():
            raise StorageError(
                f"{path} was not written for {tenant.name!r} as {tenant.app_name!r}"
            )
        if metadata.get("plan") != origin["plan"]:
            raise StorageError(
                f"{path} was not written by a split of these tables under this plan"
            )
        if metadata.get("source") != origin["source"]:
            raise StorageError(f"{path} was split from another snapshot than this one")
    return completed
