"""Queries for profiling and auditing a snapshot before splitting it."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carveout.functions.columns import truncate_to_month
from carveout.functions.frames import union_all
from carveout.operators import audit, tenants
from carveout.operators.joins import lookup_join
from carveout.operators.ownership import OWNER, ROWS
from carveout.plans import WAREHOUSE_PLAN
from carveout.plans.optics import via_department
from carveout.plans.validation import validate
from carveout.queries.common import TENANT, load_ownership, build_selection_carver
from carveout.queries.sql import WITH_OWNERS, document_kept_sql, kept
from carveout.sources import snapshot
from carveout.sources.snapshot import Source

# Entity name used in reports for each table on an ownership path.
ENTITY_NAMES = {
    "shop_orders": "order",
    "departments": "department",
    "franchise": "franchise",
}


def load_tables(
    spark: SparkSession, source: Source, names: Iterable[str] = WAREHOUSE_PLAN.inputs
) -> DataFrame:
    """Profile a snapshot, returning the type, row count and null count of every column.

    Raises an error naming any missing table, or any missing column that the plan requires.
    """
    names = list(names)
    tables = snapshot.load_tables(spark, source, (*names, *WAREHOUSE_PLAN.inputs))
    validate(WAREHOUSE_PLAN, tables)
    return audit.profile_tables({name: tables[name] for name in names})


def resolve_targets(
    spark: SparkSession, source: Source, extra_names: Iterable[str] = ("Nowhere",)
) -> DataFrame:
    """Return the tenant metadata and status for every franchise name and for ``extra_names``."""
    tables = snapshot.load_tables(spark, source, ("franchise", "departments"))
    return tenants.resolve_targets(
        tables, WAREHOUSE_PLAN.directory, extra_names
    ).withColumnsRenamed(
        {"home": "home_department", "foreign_rows": "foreign_franchises"}
    )


RESOLVE_TARGETS_SQL = f"""{WITH_OWNERS}
SELECT asked.tenant, t.tenant_id, t.tenant_type, t.home AS home_department,
       (SELECT count(*) FROM franchise f WHERE f.name <> asked.tenant) AS foreign_franchises,
       CASE WHEN t.tenant_id IS NULL THEN 'unknown'
            WHEN t.tenant_type IS NULL THEN 'no_type' ELSE 'ok' END AS status
FROM (SELECT tenant FROM tenants UNION SELECT 'Nowhere') asked
LEFT JOIN tenants t ON t.tenant = asked.tenant
"""


def prune_audit(spark: SparkSession, source: Source, tenant: str = TENANT) -> DataFrame:
    """Count, by kind, the order and stock rows that pruning would delete and retain (dry run)."""
    carver = build_selection_carver(
        spark, source, "order_records", "stock_docs", "stock_lines"
    )
    return audit.preview(carver, tenant, carver.outputs, by=["kind"])


PRUNE_AUDIT_SQL = f"""{WITH_OWNERS}
SELECT table_name, kind, count(*) FILTER (NOT stays) AS rows_deleted,
       count(*) FILTER (stays) AS rows_left
FROM (SELECT 'order_records' AS table_name, kind, {kept()} AS stays FROM owned_records
      UNION ALL SELECT 'stock_lines', kind, {kept()} FROM owned_lines
      UNION ALL SELECT 'stock_docs', kind, {document_kept_sql("s")} FROM stock_docs s)
GROUP BY ALL
"""


def ownership_census(spark: SparkSession, source: Source) -> DataFrame:
    """Return each owner's row count and share of every large table; a null owner means shared."""
    large_tables = (
        "shop_clients",
        "shop_orders",
        "prescriptions",
        "order_records",
        "stock_lines",
    )
    carver = build_selection_carver(spark, source, *large_tables)
    table_row_count = F.sum("row_count").over(Window.partitionBy("table_name"))
    return (
        union_all(
            carver.tally(table).withColumn("table_name", F.lit(table))
            for table in large_tables
        )
        .groupBy("table_name", F.col(OWNER).alias("owner_name"))
        .agg(F.sum(ROWS).alias("row_count"))
        .withColumn("table_share", F.col("row_count") / table_row_count)
    )


OWNERSHIP_CENSUS_SQL = f"""{WITH_OWNERS}
SELECT table_name, owner AS owner_name, count(*) AS row_count,
       count(*) / sum(count(*)) OVER (PARTITION BY table_name) AS table_share
FROM (SELECT 'shop_clients' AS table_name, owner FROM owned_clients
      UNION ALL SELECT 'shop_orders', owner FROM owned_orders
      UNION ALL SELECT 'prescriptions', owner FROM owned_prescriptions
      UNION ALL SELECT 'order_records', owner FROM owned_records
      UNION ALL SELECT 'stock_lines', owner FROM owned_lines)
GROUP BY table_name, owner
"""


def unowned_rows_report(spark: SparkSession, source: Source) -> DataFrame:
    """Count the rows that would be copied to every tenant, by why their owner is unresolved."""
    tables = (
        "app_users",
        "shop_clients",
        "shop_orders",
        "prescriptions",
        "order_records",
    )
    return audit.count_unowned_rows(
        build_selection_carver(spark, source, *tables), ENTITY_NAMES
    )


UNOWNED_ROWS_REPORT_SQL = """
WITH
by_franchise AS (
    SELECT x.table_name, x.id,
           CASE WHEN x.franchise IS NULL THEN 'null_franchise'
                WHEN f.id IS NULL THEN 'dangling_franchise'
                WHEN f.name IS NULL THEN 'unnamed_franchise' END AS reason
    FROM (SELECT 'departments' AS table_name, id, franchise FROM departments
          UNION ALL SELECT 'shop_clients', id, franchise FROM shop_clients) x
    LEFT JOIN franchise f ON f.id = x.franchise),
by_department AS (
    SELECT x.table_name, x.id,
           CASE WHEN x.department IS NULL THEN 'null_department'
                WHEN d.id IS NULL THEN 'dangling_department' ELSE d.reason END AS reason
    FROM (SELECT 'shop_orders' AS table_name, id, department FROM shop_orders
          UNION ALL SELECT 'app_users', id, department_id FROM app_users) x
    LEFT JOIN by_franchise d ON d.table_name = 'departments' AND d.id = x.department),
by_order AS (
    SELECT x.table_name,
           CASE WHEN x.order_id IS NULL THEN 'null_order'
                WHEN o.id IS NULL THEN 'dangling_order' ELSE o.reason END AS reason
    FROM (SELECT 'prescriptions' AS table_name, order_id FROM prescriptions
          UNION ALL SELECT 'order_records', order_id FROM order_records) x
    LEFT JOIN by_department o ON o.table_name = 'shop_orders' AND o.id = x.order_id)
SELECT table_name, reason, count(*) AS row_count
FROM (SELECT table_name, reason FROM by_franchise WHERE table_name = 'shop_clients'
      UNION ALL SELECT table_name, reason FROM by_department
      UNION ALL SELECT table_name, reason FROM by_order)
WHERE reason IS NOT NULL GROUP BY ALL
"""


def control_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate orders, payments and returns by owner and month to reconcile tenant databases."""
    ownership = load_ownership(
        spark, source, "shop_orders", "order_records", "stock_docs"
    )
    tables = ownership.tables
    payments = tables["order_records"].filter("kind = 'orderspayments'")
    returns = tables["stock_docs"].filter("kind = 'returns'")
    events = [
        payments.select("order_id", "kind", "amount"),
        returns.select("order_id", "kind"),
    ]
    totals_per_order = (
        union_all(events, fill=True)
        .groupBy("order_id")
        .agg(
            F.count_if(F.col("kind") == "orderspayments").alias("payments"),
            F.sum("amount").alias("paid"),
            F.count_if(F.col("kind") == "returns").alias("returns"),
        )
    )
    orders = ownership.tag(
        tables["shop_orders"], via_department("department"), "owner_name"
    )
    return (
        lookup_join(orders, totals_per_order, {"id": "order_id"}, sample=False)
        .groupBy("owner_name", truncate_to_month("created_at").alias("order_month"))
        .agg(
            F.count("*").alias("order_count"),
            F.zeroifnull(F.sum("total")).cast("decimal(22,2)").alias("order_total"),
            F.zeroifnull(F.sum("payments")).alias("payment_count"),
            F.zeroifnull(F.sum("paid")).cast("decimal(22,2)").alias("paid"),
            F.zeroifnull(F.sum("returns")).alias("return_count"),
        )
    )


CONTROL_TOTALS_SQL = f"""{WITH_OWNERS},
payments AS (
    SELECT order_id, count(*) AS n, sum(amount) AS amount FROM order_records
    WHERE kind = 'orderspayments' GROUP BY order_id),
taken_back AS (SELECT order_id, count(*) AS n FROM stock_docs WHERE kind = 'returns' GROUP BY ALL)
SELECT o.owner AS owner_name, date_trunc('month', o.created_at)::DATE AS order_month,
       count(*) AS order_count, coalesce(sum(o.total), 0)::DECIMAL(22, 2) AS order_total,
       coalesce(sum(p.n), 0)::BIGINT AS payment_count,
       coalesce(sum(p.amount), 0)::DECIMAL(22, 2) AS paid,
       coalesce(sum(r.n), 0)::BIGINT AS return_count
FROM owned_orders o
LEFT JOIN payments p ON p.order_id = o.id
LEFT JOIN taken_back r ON r.order_id = o.id
GROUP BY ALL
"""
