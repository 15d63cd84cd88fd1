"""Pre-split risk reports showing where the rules would leak, drop or separate related data."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carveout.functions.columns import is_false
from carveout.functions.frames import union_all
from carveout.operators.joins import lookup_join
from carveout.operators.ownership import Ownership
from carveout.operators.prune import prune
from carveout.plans import Path, warehouse
from carveout.plans.optics import (
    ANONYMOUS_CLIENT,
    DEPARTMENTS_RULE,
    PROTECTED_USERS,
    SYSTEM_USER,
    via_department,
    via_franchise,
)
from carveout.queries import sql
from carveout.queries.common import TENANT, load_ownership, build_selection_carver
from carveout.queries.sql import TENANT_LITERAL, WITH_OWNERS, document_kept_sql, kept
from carveout.sources.snapshot import Source


def exposed_prescriptions(spark: SparkSession, source: Source) -> DataFrame:
    """Find prescriptions that would be copied to all tenants although the client belongs to one.

    ``other_tenant_orders`` counts the other tenants' orders that would lose the prescription if it
    were assigned only to the client's tenant.
    """
    carver = build_selection_carver(
        spark, source, "shop_clients", "shop_orders", "prescriptions"
    )
    unowned = (
        carver.with_owner("prescriptions")
        .filter(F.col("owner").isNull() & (F.col("client_id") != ANONYMOUS_CLIENT))
        .select("id", "client_id")
    )
    exposed = carver.ownership.tag(
        unowned,
        warehouse.VIA_CLIENT,
        "client_tenant",
        sample=carver.tables["prescriptions"],
    ).dropna()
    order_counts = (
        carver.with_owner("shop_orders")
        .select(F.col("prescription_id").alias("id"), "owner")
        .dropna()
        .groupBy("id", "owner")
        .count()
    )
    other_tenant_orders = F.when(
        F.col("owner") != F.col("client_tenant"), F.col("count")
    )
    return (
        exposed.join(order_counts, "id", "left")
        .groupBy("id", "client_id", "client_tenant")
        .agg(F.zeroifnull(F.sum(other_tenant_orders)).alias("other_tenant_orders"))
    )


EXPOSED_PRESCRIPTIONS_SQL = f"""{WITH_OWNERS}
SELECT p.id, p.client_id, c.owner AS client_tenant,
       (SELECT count(*) FROM owned_orders o WHERE o.prescription_id = p.id AND o.owner <> c.owner)
           AS other_tenant_orders
FROM owned_prescriptions p JOIN owned_clients c ON c.id = p.client_id
WHERE p.owner IS NULL AND c.owner IS NOT NULL AND c.id <> 1000000002
"""


def mixed_repricings(spark: SparkSession, source: Source) -> DataFrame:
    """Count lines per tenant for multi-tenant repricings, whose header no tenant would retain."""
    ownership = load_ownership(spark, source, "stock_docs", "stock_lines")
    lines = ownership.tables["stock_lines"].filter(warehouse.IS_REPRICING_LINE)
    headers = ownership.tables["stock_docs"].filter(warehouse.IS_REPRICING).select("id")
    multi_tenant_counts = (
        ownership.tag(
            lines.select("doc_id", "dept_id"), via_department("dept_id"), "tenant"
        )
        .dropna()
        .groupBy("doc_id", "tenant")
        .agg(F.count("*").alias("line_count"))
        .withColumn("tenant_count", F.count("*").over(Window.partitionBy("doc_id")))
        .filter(F.col("tenant_count") > 1)
    )
    return lookup_join(
        multi_tenant_counts, headers, {"doc_id": "id"}, "semi", sample=False
    )


MIXED_REPRICINGS_SQL = f"""{WITH_OWNERS}
SELECT l.doc_id, l.owner AS tenant, count(*) AS line_count,
       count(*) OVER (PARTITION BY l.doc_id) AS tenant_count
FROM owned_lines l JOIN stock_docs s ON s.id = l.doc_id
WHERE l.kind = 'reevaluationgoods' AND s.kind = 'reevaluation' AND l.owner IS NOT NULL
GROUP BY l.doc_id, l.owner QUALIFY tenant_count > 1
"""


def return_owner_conflicts(spark: SparkSession, source: Source) -> DataFrame:
    """Find return documents whose header and lines have different owners, with line totals."""
    ownership = load_ownership(
        spark, source, "shop_orders", "stock_docs", "stock_lines"
    )
    returns = ownership.tables["stock_docs"].filter(warehouse.IS_RETURN)
    tagged_returns = ownership.tag(
        returns, via_department("department"), "lines_tenant"
    )
    conflicts = (
        ownership.tag(
            tagged_returns, warehouse.VIA_ORDER, "header_tenant", sample=returns
        )
        .filter(~F.col("header_tenant").eqNullSafe(F.col("lines_tenant")))
        .select(F.col("id").alias("doc_id"), "header_tenant", "lines_tenant")
    )
    line_totals = (
        ownership.tables["stock_lines"]
        .groupBy("doc_id")
        .agg(
            F.count("*").alias("lines"),
            F.sum(F.col("quantity") * F.col("price")).alias("value"),
        )
    )
    return lookup_join(conflicts, line_totals, ["doc_id"], sample=False).select(
        *conflicts.columns,
        F.zeroifnull("lines").alias("line_count"),
        F.zeroifnull("value").cast("decimal(33,2)").alias("line_value"),
    )


RETURN_OWNER_CONFLICTS_SQL = f"""{WITH_OWNERS}
SELECT s.id AS doc_id, o.owner AS header_tenant, d.owner AS lines_tenant,
       count(l.doc_id) AS line_count,
       coalesce(sum(l.quantity * l.price::DECIMAL(23, 2)), 0)::DECIMAL(33, 2) AS line_value
FROM stock_docs s
LEFT JOIN owned_orders o ON o.id = s.order_id
LEFT JOIN owned_departments d ON d.id = s.department
LEFT JOIN stock_lines l ON l.doc_id = s.id
WHERE s.kind = 'returns' AND o.owner IS DISTINCT FROM d.owner
GROUP BY ALL
"""


def stranded_clients(spark: SparkSession, source: Source) -> DataFrame:
    """Find clients owned by one tenant who order most from another, which would lose their record.

    Ties in order count are broken in favor of the tenant with the client's highest order id.
    """
    carver = build_selection_carver(spark, source, "shop_clients", "shop_orders")
    order_counts = (
        carver.with_owner("shop_orders")
        .filter(F.col("owner").isNotNull() & (F.col("client_id") != ANONYMOUS_CLIENT))
        .groupBy("client_id", "owner")
        .agg(F.count("*").alias("orders"), F.max("id").alias("last_order"))
    )
    same_tenant_orders = F.when(
        F.col("owner") == F.col("filed_tenant"), F.col("orders")
    )
    return (
        carver.ownership.tag(
            order_counts, warehouse.VIA_CLIENT, "filed_tenant", sample=False
        )
        .dropna()
        .groupBy("client_id", "filed_tenant")
        .agg(
            F.max(F.struct("orders", "last_order", "owner")).alias("usual"),
            F.zeroifnull(F.sum(same_tenant_orders)).alias("filed_orders"),
        )
        .filter(F.col("usual.owner") != F.col("filed_tenant"))
        .select(
            "client_id",
            "filed_tenant",
            F.col("usual.owner").alias("usual_tenant"),
            F.col("usual.orders").alias("usual_orders"),
            "filed_orders",
        )
    )


STRANDED_CLIENTS_SQL = f"""{WITH_OWNERS},
visits AS (
    SELECT client_id, owner, count(*) AS n,
           row_number() OVER (PARTITION BY client_id ORDER BY count(*) DESC, max(id) DESC) AS place
    FROM owned_orders WHERE owner IS NOT NULL GROUP BY client_id, owner)
SELECT c.id AS client_id, c.owner AS filed_tenant, usual.owner AS usual_tenant,
       usual.n AS usual_orders, coalesce(filed.n, 0) AS filed_orders
FROM owned_clients c
JOIN visits usual ON usual.client_id = c.id AND usual.place = 1
LEFT JOIN visits filed ON filed.client_id = c.id AND filed.owner = c.owner
WHERE c.owner <> usual.owner AND c.id <> 1000000002
"""


def reassignment_audit(
    spark: SparkSession, source: Source, tenant: str = TENANT
) -> DataFrame:
    """Report the count and time range of actions reassigned to the system user, by original user.

    The split overwrites the original user ids, so the audit must read from the source.
    """
    stock_tables = ("stock_docs", "stock_lines")
    ownership = load_ownership(
        spark, source, "app_users", "shop_orders", "order_records", *stock_tables
    )
    audit_specs = [
        ("order_records", "true", warehouse.VIA_ORDER, ("user_id", "employee")),
        ("stock_docs", "kind = 'supplies'", via_department("department"), ("user_id",)),
        (
            "stock_lines",
            "kind = 'orderstosupplierscomments'",
            warehouse.VIA_DOCUMENT,
            ("user_id",),
        ),
    ]
    return (
        union_all(
            _get_foreign_user_actions(ownership, tenant, *spec) for spec in audit_specs
        )
        .groupBy("ref_column", "original_user", "user_tenant")
        .agg(
            F.count("*").alias("row_count"),
            F.min("created_at").alias("first_at"),
            F.max("created_at").alias("last_at"),
        )
    )


def _get_foreign_user_actions(
    ownership: Ownership,
    tenant: str,
    table: str,
    row_filter: str,
    path: Path,
    user_cols: tuple[str, ...],
) -> DataFrame:
    """Return the actions of other tenants' users in the rows that the tenant retains.

    The small user lookup is joined first to reduce the input to the larger ownership join.
    """
    user_structs = (
        F.struct(
            F.lit(f"{table}.{name}").alias("ref_column"),
            F.col(name).alias("original_user"),
        )
        for name in user_cols
    )
    actions = (
        ownership.tables[table]
        .filter(row_filter)
        .select(path[0].column, "created_at", F.inline(F.array(*user_structs)))
        .filter(F.col("original_user") != SYSTEM_USER)
    )
    tagged_actions = ownership.tag(
        actions, warehouse.via_user("original_user"), "user_tenant"
    )
    other_tenant_actions = tagged_actions.filter(F.col("user_tenant") != tenant)
    return prune(other_tenant_actions, ownership, path, tenant).drop(path[0].column)


REASSIGNMENT_AUDIT_SQL = f"""{WITH_OWNERS},
actions AS (
    SELECT 'order_records.user_id' AS ref_column, user_id, created_at
    FROM owned_records WHERE {kept()}
    UNION ALL SELECT 'order_records.employee', employee, created_at
              FROM owned_records WHERE {kept()}
    UNION ALL SELECT 'stock_docs.user_id', user_id, created_at
              FROM stock_docs s WHERE kind = 'supplies' AND {document_kept_sql("s")}
    UNION ALL SELECT 'stock_lines.user_id', user_id, created_at
              FROM owned_lines WHERE kind = 'orderstosupplierscomments' AND {kept()})
SELECT a.ref_column, u.id AS original_user, u.owner AS user_tenant, count(*) AS row_count,
       min(a.created_at) AS first_at, max(a.created_at) AS last_at
FROM actions a JOIN owned_users u ON u.id = a.user_id
WHERE u.owner <> {TENANT_LITERAL} AND u.id <> 1000000000 GROUP BY ALL
"""


def workshop_losses(
    spark: SparkSession, source: Source, tenant: str = TENANT
) -> DataFrame:
    """Count child rows removed from other tenants' exempt departments; exemptions do not cascade."""
    child_tables = ("app_users", "shop_orders", "order_records", "stock_docs")
    ownership = load_ownership(spark, source, *child_tables)
    users, orders, records, documents = (
        ownership.tables[table] for table in child_tables
    )
    exempt_departments = (
        ownership.tag(ownership.tables["departments"], via_franchise(), "former_tenant")
        .filter((F.col("former_tenant") != tenant) & ~is_false(DEPARTMENTS_RULE.spare))
        .select(F.col("id").alias("department_id"), "former_tenant")
    )
    removed_orders = lookup_join(
        orders, exempt_departments, {"department": "department_id"}, "semi"
    )
    record_counts = records.groupBy("order_id").agg(F.count("*").alias("records_lost"))
    department_id = F.col("department").alias("department_id")
    one = F.lit(1)
    loss_dfs = [
        users.filter(~F.col("id").isin(*PROTECTED_USERS)).select(
            "department_id", one.alias("users_lost")
        ),
        lookup_join(
            removed_orders, record_counts, {"id": "order_id"}, sample=False
        ).select(department_id, one.alias("orders_lost"), "records_lost"),
        documents.filter(
            f"NOT ({warehouse.IS_RETURN} OR {warehouse.IS_REPRICING})"
        ).select(department_id, one.alias("docs_lost")),
    ]
    count_cols = ("users_lost", "orders_lost", "records_lost", "docs_lost")
    totals = (
        union_all(loss_dfs, fill=True)
        .groupBy("department_id")
        .agg(*(F.sum(name).alias(name) for name in count_cols))
    )
    return exempt_departments.join(totals, "department_id", "left").fillna(
        0, count_cols
    )


WORKSHOP_LOSSES_SQL = f"""{WITH_OWNERS}
SELECT d.id AS department_id, d.owner AS former_tenant,
       (SELECT count(*) FROM app_users u
        WHERE u.department_id = d.id AND u.id NOT IN {sql.PROTECTED_USERS}) AS users_lost,
       (SELECT count(*) FROM shop_orders o WHERE o.department = d.id) AS orders_lost,
       (SELECT count(*) FROM order_records r JOIN shop_orders o ON o.id = r.order_id
        WHERE o.department = d.id) AS records_lost,
       (SELECT count(*) FROM stock_docs s
        WHERE s.department = d.id AND s.kind NOT IN ('returns', 'reevaluation')) AS docs_lost
FROM owned_departments d
WHERE d.owner <> {TENANT_LITERAL} AND coalesce(d.department_type = 'Цех', true)
"""
