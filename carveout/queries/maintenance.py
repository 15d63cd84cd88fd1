"""Queries for migrating a database copy in place and cleaning up after tenants are extracted."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carveout.errors import UnknownTenantError, UntypedTenantError
from carveout.functions.frames import union_all
from carveout.jobs import retire
from carveout.jobs.copies import restore_copy
from carveout.jobs.extract import ROW_COUNTS
from carveout.jobs.migrate import migrate_in_place
from carveout.jobs.split import select_tenants
from carveout.operators.audit import row_counts
from carveout.operators.carver import Carver
from carveout.operators.tenants import Tenant, require_known_tenant
from carveout.plans import warehouse
from carveout.queries.common import (
    TENANT,
    build_extraction_carver,
    named,
    resolve_output_folder,
    build_selection_carver,
)
from carveout.queries.sql import TENANT_LITERAL, WITH_OWNERS, reassign_user_sql, kept
from carveout.sources.database import Database
from carveout.sources.snapshot import Source

MIGRATED_TABLES = ("shop_clients", "shop_orders", "order_records")

log = logging.getLogger(__name__)


def migrate_copy_in_place(
    spark: SparkSession,
    source: Source,
    tenant: str | None = None,
    target: str | None = None,
) -> DataFrame:
    """Restore a copy of clients, orders and records, and migrate it twice to check idempotency."""
    tenant = named(tenant, target)
    carver = build_extraction_carver(spark, source, *MIGRATED_TABLES)
    require_known_tenant(
        carver.tables, carver.plan.directory, Tenant(tenant), typed=True
    )
    copy_path = _create_full_copy(carver, target)
    return union_all(
        migrate_in_place(carver, Tenant(tenant), copy_path).select(
            F.lit(run_number).alias("run_number"), "*"
        )
        for run_number in (1, 2)
    )


MIGRATE_COPY_IN_PLACE_SQL = f"""{WITH_OWNERS},
fates AS (
    SELECT 'shop_clients' AS table_name, {kept()} OR id = 1000000002 AS stays,
           franchise IS NOT NULL AS changes
    FROM owned_clients
    UNION ALL SELECT 'shop_orders', {kept()}, false FROM owned_orders
    UNION ALL SELECT 'order_records', {kept("r.owner")},
                     user_id <> {reassign_user_sql("r.user_id")} OR employee <> {reassign_user_sql("r.employee")}
              FROM owned_records r)
SELECT run_number, table_name, count(*) FILTER (run_number = 1 AND NOT stays) AS rows_deleted,
       count(*) FILTER (run_number = 1 AND stays AND changes) AS rows_updated,
       count(*) FILTER (stays) AS rows_left
FROM (VALUES ('shop_clients'), ('shop_orders'), ('order_records')) listed(table_name)
     LEFT JOIN fates USING (table_name),
     (VALUES (1), (2)) runs(run_number)
GROUP BY ALL
"""


def refuse_unknown_tenant(
    spark: SparkSession,
    source: Source,
    tenants: Sequence[str] = ("VELMORA", "Quillabe", TENANT),
) -> DataFrame:
    """Attempt to migrate a single scratch copy for each of the given tenant names, in order.

    Each attempt ends with status ``unknown``, ``no_type`` or ``ok``, and only ``ok`` modifies the
    copy. Returns one row per attempt and table with the ``status`` and the remaining row count.
    """
    carver = build_extraction_carver(spark, source, *MIGRATED_TABLES)
    copy_path = _create_full_copy(carver)
    attempts = []
    for run_number, tenant in enumerate(tenants, start=1):
        try:
            migrate_in_place(carver, Tenant(tenant), copy_path)
            status = "ok"
        except (UnknownTenantError, UntypedTenantError) as error:
            log.warning("nothing was migrated: %s", error)
            status = "unknown" if isinstance(error, UnknownTenantError) else "no_type"
        current_tables = Database(spark, copy_path).open().tables()
        run_columns = {
            "run_number": F.lit(run_number),
            "tenant": F.lit(tenant),
            "status": F.lit(status),
        }
        attempts.append(
            row_counts(current_tables, current_tables).withColumns(run_columns)
        )
    return union_all(attempts).select(
        "run_number", "table_name", "tenant", "status", "rows_left"
    )


REFUSE_UNKNOWN_TENANT_SQL = f"""{WITH_OWNERS},
attempts AS (
    SELECT run_number, tenant,
           CASE WHEN tenant_id IS NULL THEN 'unknown' WHEN tenant_type IS NULL THEN 'no_type'
                ELSE 'ok' END AS status
    FROM (VALUES (1, 'VELMORA'), (2, 'Quillabe'), (3, {TENANT_LITERAL})) asked(run_number, tenant)
    LEFT JOIN tenants USING (tenant)),
copied AS (
    SELECT 'shop_clients' AS table_name, if(id = 1000000002, NULL, owner) AS owner
    FROM owned_clients
    UNION ALL SELECT 'shop_orders', owner FROM owned_orders
    UNION ALL SELECT 'order_records', owner FROM owned_records),
migrated AS (SELECT run_number, tenant FROM attempts WHERE status = 'ok')
SELECT a.run_number, t.table_name, a.tenant, a.status,
       (SELECT count(*) FROM copied c
        WHERE c.table_name = t.table_name AND NOT EXISTS (
            FROM migrated m WHERE m.run_number <= a.run_number AND m.tenant <> c.owner)
       ) AS rows_left
FROM attempts a, (SELECT unnest({list(MIGRATED_TABLES)}) AS table_name) t
"""


def retire_tenant(
    spark: SparkSession,
    source: Source,
    tenant: str | None = None,
    target: str | None = None,
) -> DataFrame:
    """Write the franchise network's client and order data, excluding a retired tenant's rows."""
    tables = ("shop_clients", "shop_orders", "prescriptions", "order_records")
    carver = build_selection_carver(spark, source, *tables)
    published = retire.retire_tenant(
        carver, named(tenant, target), resolve_output_folder(spark, target)
    )
    return published.report(ROW_COUNTS).withColumnRenamed(
        "rows_deleted", "rows_removed"
    )


RETIRE_TENANT_SQL = WITH_OWNERS + " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, count(*) FILTER ({removal_filter}) AS rows_removed,
           count(*) - rows_removed AS rows_left, count(*) - count(owner) AS rows_shared
    FROM {cte_name}"""
    for table, cte_name, removal_filter in (
        (
            "shop_clients",
            "owned_clients",
            f"owner = {TENANT_LITERAL} AND id <> 1000000002",
        ),
        ("shop_orders", "owned_orders", f"owner = {TENANT_LITERAL}"),
        ("prescriptions", "owned_prescriptions", f"owner = {TENANT_LITERAL}"),
        ("order_records", "owned_records", f"owner = {TENANT_LITERAL}"),
    )
)


def rows_lost_by_all(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Archive the rows no tenant receives and list the affected orders, repricings and price rules.

    Every tenant with a type gets a database, so ``unserved_owner`` is reported as ``untyped_owner``.
    """
    carver = build_selection_carver(
        spark, source, "shop_orders", "stock_docs", "price_rules"
    )
    selected_tenants, _ = select_tenants(carver)
    archive = retire.archive_undelivered(
        carver, selected_tenants, resolve_output_folder(spark, target)
    )
    undelivered = [
        (archive.table("shop_orders"), F.lit("orders")),
        (archive.table("stock_docs").filter(warehouse.IS_REPRICING), F.col("kind")),
        (archive.table("price_rules"), F.concat("category", F.lit("prices"))),
    ]
    return union_all(
        df.select(
            source_table.alias("source_table"),
            "id",
            F.col(retire.LOSS_REASON).alias("reason"),
        )
        for df, source_table in undelivered
    ).replace("unserved_owner", "untyped_owner", subset="reason")


ROWS_LOST_BY_ALL_SQL = f"""{WITH_OWNERS},
untyped AS (SELECT tenant FROM tenants WHERE tenant_type IS NULL)
SELECT 'orders' AS source_table, id, 'untyped_owner' AS reason
FROM owned_orders WHERE owner IN (FROM untyped)
UNION ALL
SELECT 'reevaluation', id, if(count(DISTINCT owner) > 1, 'mixed_owners', 'untyped_owner')
FROM document_owners JOIN stock_docs USING (id) WHERE kind = 'reevaluation'
GROUP BY id HAVING count(DISTINCT owner) > 1 OR min(owner) IN (FROM untyped)
UNION ALL
SELECT r.category || 'prices', r.id, 'ungranted'
FROM price_rules r
JOIN price_grants g ON g.category = r.category AND g.rule_id = r.id
LEFT JOIN tenants t ON t.tenant_type = g.franchise_type
GROUP BY r.category, r.id HAVING count(t.tenant) = 0
"""


def _create_full_copy(carver: Carver, target: str | None = None) -> str:
    """Write a full copy of the carver's output tables and return its path."""
    copy_path = resolve_output_folder(carver.spark, target)
    restore_copy(
        carver.spark,
        {table: carver.tables[table] for table in carver.outputs},
        copy_path,
    )
    return copy_path
