"""Queries that extract a single tenant's database, in full or by subject area."""

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carveout.errors import BrokenReferenceError
from carveout.functions.frames import union_all
from carveout.jobs import extract
from carveout.operators.ownership import Ownership
from carveout.operators.prune import prune
from carveout.operators.references import flag_broken_references
from carveout.operators.rewrite import reassign_foreign_refs
from carveout.operators.tenants import Tenant, find_tenant, require_known_tenant
from carveout.plans import WAREHOUSE_PLAN, warehouse
from carveout.plans.optics import SYSTEM_USER, via_department
from carveout.queries.common import (
    APP_NAME,
    TENANT,
    build_extraction_carver,
    named,
    resolve_output_folder,
    load_ownership,
    load_tables_and_plan,
)
from carveout.queries.sql import (
    PROTECTED_USERS,
    TENANT_LITERAL,
    WITH_DATABASE_SIZES,
    WITH_OWNERS,
    reassign_user_sql,
    document_kept_sql,
    kept,
)
from carveout.session import run_concurrently
from carveout.sources.database import Database
from carveout.sources.snapshot import Source

IS_STOCK_COUNT = "kind IN ('revisions', 'cancellations')"
IS_STOCK_COUNT_LINE = (
    "startswith(kind, 'revisions') OR startswith(kind, 'cancellations')"
)

log = logging.getLogger(__name__)


def extract_tenant(
    spark: SparkSession,
    source: Source,
    tenant: str | None = None,
    target: str | None = None,
    app_name: str | None = None,
) -> DataFrame:
    """Write the tenant's database and return the deleted and retained row counts per table."""
    tables, plan = load_tables_and_plan(spark, source, target)
    names = named(tenant, target), named(app_name, target, APP_NAME)
    published = extract.extract_tenant(
        spark, tables, resolve_output_folder(spark, target), *names, plan
    )
    return published.report(extract.ROW_COUNTS)


EXTRACT_TENANT_SQL = f"""{WITH_DATABASE_SIZES}
SELECT table_name, rows_read - rows_left AS rows_deleted, rows_left
FROM database_sizes WHERE tenant = {TENANT_LITERAL}
"""


def extract_tenant_strict(
    spark: SparkSession,
    source: Source,
    tenant: str | None = None,
    target: str | None = None,
) -> DataFrame:
    """Try to publish orders and prescriptions twice: as is, and with broken references cleared.

    Each attempt is atomic: if an order references a missing prescription, neither table is
    published. Returns one row per attempt with its outcome and the row counts visible to readers.
    """
    reference = WAREHOUSE_PLAN.reference("shop_orders.prescription_id")
    plan = replace(
        WAREHOUSE_PLAN.only("shop_orders", "prescriptions"), references=(reference,)
    )
    carver = extract.open_source(spark, source, plan)
    tenant, root = named(tenant, target), resolve_output_folder(spark, target)
    repair_by_run = {"as_is": False, "links_cleared": True}

    def try_publish(name: str) -> DataFrame:
        folder, broken_count = f"{root}/{name}", 0
        try:
            extract.write_tenant_database(
                carver, Tenant(tenant), folder, repair=repair_by_run[name], strict=True
            )
        except BrokenReferenceError as error:
            log.warning("%s was not published: %s", name, error)
            broken_count = error.broken_rows[reference.name]
        published = Database(spark, folder).latest()
        order_count, prescription_count = (
            (
                published.table(table).groupBy().count().scalar()
                if published
                else F.lit(0).cast("bigint")
            )
            for table in carver.outputs
        )
        return spark.range(0, 1, numPartitions=1).select(
            F.lit(name).alias("run_name"),
            F.lit(broken_count).cast("bigint").alias("broken_links"),
            F.lit(published is not None).alias("published"),
            order_count.alias("orders_visible"),
            prescription_count.alias("prescriptions_visible"),
        )

    return union_all(run_concurrently(spark, try_publish, repair_by_run))


EXTRACT_TENANT_STRICT_SQL = f"""{WITH_OWNERS},
left_orders AS (SELECT * FROM owned_orders WHERE {kept()}),
left_prescriptions AS (SELECT * FROM owned_prescriptions WHERE {kept()}),
attempts AS (
    SELECT 'as_is' AS run_name, count(o.prescription_id) AS broken_links
    FROM left_orders o ANTI JOIN left_prescriptions p ON p.id = o.prescription_id
    UNION ALL SELECT 'links_cleared', 0)
SELECT run_name, broken_links, broken_links = 0 AS published,
       if(published, (SELECT count(*) FROM left_orders), 0) AS orders_visible,
       if(published, (SELECT count(*) FROM left_prescriptions), 0) AS prescriptions_visible
FROM attempts
"""


def write_tenant(
    spark: SparkSession,
    source: Source,
    tenant: str | None = None,
    target: str | None = None,
) -> DataFrame:
    """Write a nested, a partly nulled and an emptied table, then read the prescriptions back."""
    carver = build_extraction_carver(
        spark, source, "prescriptions", "departments", "franchise"
    )
    tenant = named(tenant, target)
    require_known_tenant(carver.tables, carver.plan.directory, Tenant(tenant))
    with Database(spark, resolve_output_folder(spark, target)).create() as draft:
        draft.write_all(carver.extract_all(Tenant(tenant)))
        published = draft.publish(tenant=tenant)
    return published.table("prescriptions").select(
        "id",
        "order_id",
        "client_id",
        F.col("right_eye").isNotNull().alias("has_right_eye"),
        F.col("right_eye.sph").alias("right_sph"),
        F.col("right_eye.cyl").alias("right_cyl"),
        F.col("right_eye.axis").alias("right_axis"),
        F.col("left_eye.sph").alias("left_sph"),
        "note",
        "issued_at",
    )


WRITE_TENANT_SQL = f"""{WITH_OWNERS}
SELECT id, order_id, client_id, right_eye IS NOT NULL AS has_right_eye,
       right_eye.sph AS right_sph, right_eye.cyl AS right_cyl, right_eye.axis AS right_axis,
       left_eye.sph AS left_sph, note, issued_at
FROM owned_prescriptions WHERE {kept()}
"""


def extract_departments(
    spark: SparkSession, source: Source, tenant: str = TENANT
) -> DataFrame:
    """Return the tenant's departments and all workshops, with ``franchise`` set to null."""
    return build_extraction_carver(spark, source, "departments").extract(
        "departments", Tenant(tenant)
    )


EXTRACT_DEPARTMENTS_SQL = f"""{WITH_OWNERS}
SELECT id, NULL::BIGINT AS franchise, department_type, name, city FROM owned_departments
WHERE {kept()} OR department_type = 'Цех' OR department_type IS NULL
"""


def extract_users(
    spark: SparkSession, source: Source, tenant: str = TENANT, app_name: str = APP_NAME
) -> DataFrame:
    """Return the tenant's users, configured for the new application.

    Built-in users are reassigned to the tenant's home department.
    """
    carver = build_extraction_carver(spark, source, "app_users")
    target_tenant = replace(
        find_tenant(carver.tables, carver.plan.directory, tenant), app_name=app_name
    )
    return carver.extract("app_users", target_tenant).select(
        "id",
        "department_id",
        "datasource",
        "can_login_without_certificate",
        "full_name",
    )


EXTRACT_USERS_SQL = f"""{WITH_OWNERS}
SELECT id,
       CASE WHEN id IN {PROTECTED_USERS} THEN (SELECT home FROM tenants WHERE tenant = {TENANT_LITERAL})
            ELSE department_id END AS department_id,
       '{APP_NAME}' AS datasource, true AS can_login_without_certificate, full_name
FROM owned_users WHERE {kept()} OR id IN {PROTECTED_USERS}
"""


def extract_clients(
    spark: SparkSession, source: Source, tenant: str = TENANT
) -> DataFrame:
    """Return the tenant's, shared and anonymous clients, with ``franchise`` set to null."""
    clients = build_extraction_carver(spark, source, "shop_clients").extract(
        "shop_clients", Tenant(tenant)
    )
    return clients.drop("tag_list")


EXTRACT_CLIENTS_SQL = f"""{WITH_OWNERS}
SELECT id, NULL::BIGINT AS franchise, full_name, phone, city, birth_date, bonus_balance
FROM owned_clients WHERE {kept()} OR id = 1000000002
"""


def extract_order_history(
    spark: SparkSession, source: Source, tenant: str = TENANT
) -> DataFrame:
    """Return the tenant's order records, with removed users replaced by the system user."""
    return build_extraction_carver(spark, source, "order_records").extract(
        "order_records", Tenant(tenant)
    )


EXTRACT_ORDER_HISTORY_SQL = f"""{WITH_OWNERS}
SELECT order_id, kind, {reassign_user_sql("r.user_id")} AS user_id, {reassign_user_sql("r.employee")} AS employee,
       amount, note, created_at, synced_at
FROM owned_records r WHERE {kept("r.owner")}
"""


def extract_returns(
    spark: SparkSession, source: Source, tenant: str = TENANT
) -> DataFrame:
    """Return the tenant's return documents and their lines.

    A return's owner is resolved through its order, but its lines belong to the department that
    accepted the goods, so a line can be ``orphaned``.
    """
    ownership = load_ownership(
        spark, source, "shop_orders", "stock_docs", "stock_lines"
    )
    returns = ownership.tables["stock_docs"].filter(warehouse.IS_RETURN)
    lines = ownership.tables["stock_lines"].filter(warehouse.IS_RETURN_LINE)
    return _union_with_orphan_flag(
        prune(returns, ownership, warehouse.VIA_ORDER, tenant),
        prune(lines, ownership, warehouse.VIA_DOCUMENT, tenant),
        all_lines=lines,
    ).select("kind", "doc_id", "goods_id", "quantity", "created_at", "orphaned")


EXTRACT_RETURNS_SQL = f"""{WITH_OWNERS},
headers AS (SELECT * FROM stock_docs s WHERE kind = 'returns' AND {document_kept_sql("s")})
SELECT kind, id AS doc_id, NULL::BIGINT AS goods_id, NULL::INTEGER AS quantity, created_at,
       false AS orphaned
FROM headers
UNION ALL
SELECT l.kind, l.doc_id, l.goods_id, l.quantity, l.created_at, l.doc_id IS NOT NULL AND h.id IS NULL
FROM owned_lines l LEFT JOIN headers h ON h.id = l.doc_id
WHERE l.kind IN ('returnedgoods', 'servicesreturns') AND {kept("l.owner")}
"""


def extract_repricings(
    spark: SparkSession, source: Source, tenant: str = TENANT
) -> DataFrame:
    """Return the tenant's repricing documents and their lines.

    A header is dropped if any of its lines belongs to another tenant, which leaves its remaining
    lines ``orphaned``.
    """
    ownership = load_ownership(spark, source, "stock_docs", "stock_lines")
    headers = ownership.tables["stock_docs"].filter(warehouse.IS_REPRICING)
    lines = ownership.tables["stock_lines"].filter(warehouse.IS_REPRICING_LINE)
    return _union_with_orphan_flag(
        prune(headers, ownership, warehouse.VIA_REPRICING_LINES, tenant),
        prune(lines, ownership, via_department("dept_id"), tenant),
        all_lines=lines,
    ).select("kind", "doc_id", "dept_id", "goods_id", "price", "orphaned")


EXTRACT_REPRICINGS_SQL = f"""{WITH_OWNERS},
headers AS (SELECT * FROM stock_docs s WHERE kind = 'reevaluation' AND {document_kept_sql("s")})
SELECT kind, id AS doc_id, NULL::BIGINT AS dept_id, NULL::BIGINT AS goods_id,
       NULL::DECIMAL(12, 2) AS price, false AS orphaned
FROM headers
UNION ALL
SELECT l.kind, l.doc_id, l.dept_id, l.goods_id, l.price, l.doc_id IS NOT NULL AND h.id IS NULL
FROM owned_lines l LEFT JOIN headers h ON h.id = l.doc_id
WHERE l.kind = 'reevaluationgoods' AND {kept("l.owner")}
"""


def extract_stock_counts(
    spark: SparkSession, source: Source, tenant: str = TENANT
) -> DataFrame:
    """Return the tenant's stock counts and write-offs, including all of their line kinds."""
    ownership = load_ownership(spark, source, "stock_docs", "stock_lines")
    return _prune_documents_by_department(
        ownership, tenant, IS_STOCK_COUNT, IS_STOCK_COUNT_LINE
    ).select("kind", "doc_id", "goods_id", "quantity", "price", "note", "created_at")


EXTRACT_STOCK_COUNTS_SQL = f"""{WITH_OWNERS}
SELECT kind, id AS doc_id, NULL::BIGINT AS goods_id, NULL::INTEGER AS quantity,
       NULL::DECIMAL(12, 2) AS price, note, created_at
FROM stock_docs s WHERE kind IN ('revisions', 'cancellations') AND {document_kept_sql("s")}
UNION ALL
SELECT kind, doc_id, goods_id, quantity, price, note, created_at
FROM owned_lines WHERE (kind LIKE 'revisions%' OR kind LIKE 'cancellations%') AND {kept()}
"""


def extract_purchasing(
    spark: SparkSession, source: Source, tenant: str = TENANT
) -> DataFrame:
    """Return the tenant's purchase requests and supplies.

    References to other tenants' users, such as the distributor's, are replaced by the system user.
    """
    ownership = load_ownership(spark, source, "app_users", "stock_docs", "stock_lines")
    purchases = _prune_documents_by_department(
        ownership, tenant, warehouse.IS_PURCHASE, warehouse.IS_PURCHASE_LINE
    )
    user_path = warehouse.via_user("user_id")
    lines = ownership.tables["stock_lines"]
    return reassign_foreign_refs(
        purchases, ownership, user_path, tenant, SYSTEM_USER, sample=lines
    ).select("kind", "doc_id", "user_id", "goods_id", "note", "created_at")


EXTRACT_PURCHASING_SQL = f"""{WITH_OWNERS}
SELECT kind, id AS doc_id, {reassign_user_sql("s.user_id")} AS user_id, NULL::BIGINT AS goods_id, note,
       created_at
FROM stock_docs s WHERE kind IN ('orderstosuppliers', 'supplies') AND {document_kept_sql("s")}
UNION ALL
SELECT kind, doc_id, {reassign_user_sql("l.user_id")}, goods_id, note, created_at
FROM owned_lines l
WHERE kind IN ('orderstosuppliersgoods', 'orderstosupplierscomments') AND {kept("l.owner")}
"""


def _prune_documents_by_department(
    ownership: Ownership, tenant: str, header_filter: str, line_filter: str
) -> DataFrame:
    """Return the matching headers and lines, pruned by the owner of the document's department."""
    headers = ownership.tables["stock_docs"].filter(header_filter)
    lines = ownership.tables["stock_lines"].filter(line_filter)
    return _union_headers_and_lines(
        prune(headers, ownership, via_department("department"), tenant),
        prune(lines, ownership, warehouse.VIA_DOCUMENT, tenant),
    )


def _union_with_orphan_flag(
    headers: DataFrame, lines: DataFrame, all_lines: DataFrame
) -> DataFrame:
    reference = WAREHOUSE_PLAN.reference("stock_lines.doc_id")
    return _union_headers_and_lines(
        headers.withColumn("orphaned", F.lit(False)),
        flag_broken_references(lines, reference, headers, "orphaned", sample=all_lines),
    )


def _union_headers_and_lines(headers: DataFrame, lines: DataFrame) -> DataFrame:
    return union_all([headers.withColumnRenamed("id", "doc_id"), lines], fill=True)
