"""Queries that remove other tenants' rows from a table, covering each ownership pattern."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carveout.functions.columns import Predicate
from carveout.functions.frames import union_all
from carveout.jobs.extract import write_tenant_database, extract_tenant, open_source
from carveout.operators import prune
from carveout.operators.entitlements import find_ungranted_keys
from carveout.operators.ownership import KEY, Ownership
from carveout.operators.references import flag_broken_references
from carveout.operators.tenants import Tenant, find_tenant
from carveout.plans import WAREHOUSE_PLAN, Hop, Path, owned_by, warehouse
from carveout.plans.optics import JUNK_CITY, via_department, via_franchise
from carveout.queries.common import (
    APP_NAME,
    SELECTION_PLAN,
    TENANT,
    named,
    resolve_output_folder,
    load_ownership,
    build_selection_carver,
)
from carveout.queries.sql import (
    RECORD_COLUMNS,
    TENANT_LITERAL,
    TENANT_TYPE_SUBQUERY,
    WITH_OWNERS,
    document_kept_sql,
    kept,
    rule_kept_sql,
)
from carveout.sources.snapshot import Source, load_tables

# Join path: record -> order -> prescription -> order on which the prescription was issued.
VIA_PRESCRIBING_ORDER: Path = (
    Hop("order_id", "shop_orders"),
    *warehouse.VIA_PRESCRIPTION,
)


def prune_by_chain(
    spark: SparkSession,
    source: Source,
    tenant: str | None = None,
    target: str | None = None,
    table: str = "order_records",
    path: Path = VIA_PRESCRIBING_ORDER,
) -> DataFrame:
    """Return the rows of a table whose ownership path does not resolve to another tenant.

    The path may have any length. Unknown tables and columns are rejected. The rows are written
    along with the ``row_counts`` report, which lists the deleted and remaining row counts.
    """
    plan = SELECTION_PLAN.with_rule(table, owned_by(tuple(path))).only(table)
    carver = open_source(spark, source, plan)
    target_tenant = Tenant(named(tenant, target))
    return write_tenant_database(
        carver, target_tenant, resolve_output_folder(spark, target)
    ).table(table)


PRUNE_BY_CHAIN_SQL = f"""{WITH_OWNERS}
SELECT r.* FROM order_records r
WHERE NOT EXISTS (
    SELECT 1 FROM shop_orders o JOIN owned_prescriptions p ON p.id = o.prescription_id
    WHERE o.id = r.order_id AND p.owner <> {TENANT_LITERAL})
"""


def prune_by_order(
    spark: SparkSession, source: Source, tenant: str = TENANT, target: str | None = None
) -> DataFrame:
    """Remove order records (comments, services, payments, etc.) on other tenants' orders."""
    return prune_by_chain(
        spark, source, tenant, target, "order_records", warehouse.VIA_ORDER
    )


PRUNE_BY_ORDER_SQL = (
    f"{WITH_OWNERS} SELECT {RECORD_COLUMNS} FROM owned_records WHERE {kept()}"
)


def prune_by_department(
    spark: SparkSession, source: Source, tenant: str = TENANT, target: str | None = None
) -> DataFrame:
    """Remove orders that belong to other tenants' departments."""
    path = via_department("department")
    return prune_by_chain(spark, source, tenant, target, "shop_orders", path)


PRUNE_BY_DEPARTMENT_SQL = f"""{WITH_OWNERS}
SELECT * EXCLUDE (owner) FROM owned_orders WHERE {kept()}
"""


def prune_by_parent(
    spark: SparkSession, source: Source, tenant: str = TENANT
) -> DataFrame:
    """Remove stock lines whose parent document belongs to another tenant's department."""
    ownership = load_ownership(spark, source, "stock_docs", "stock_lines")
    return prune.prune(
        ownership.tables["stock_lines"], ownership, warehouse.VIA_DOCUMENT, tenant
    )


PRUNE_BY_PARENT_SQL = f"""{WITH_OWNERS}
SELECT l.* FROM stock_lines l
LEFT JOIN stock_docs s ON s.id = l.doc_id
LEFT JOIN owned_departments d ON d.id = s.department
WHERE {kept("d.owner")}
"""


def prune_by_owner(
    spark: SparkSession, source: Source, tenant: str = TENANT
) -> DataFrame:
    """Remove clients that reference another tenant's franchise, with no exemptions."""
    tables = load_tables(spark, source, ("franchise", "shop_clients"))
    clients = tables["shop_clients"].select("id", "franchise", "full_name", "city")
    ownership = Ownership(tables, WAREHOUSE_PLAN.directory)
    return prune.prune(clients, ownership, via_franchise(), tenant)


PRUNE_BY_OWNER_SQL = f"""{WITH_OWNERS}
SELECT id, franchise, full_name, city FROM owned_clients WHERE {kept()}
"""


def prune_except_ids(
    spark: SparkSession, source: Source, tenant: str = TENANT
) -> DataFrame:
    """Prune like ``prune_by_owner``, but retain the anonymous client regardless of its owner."""
    clients = build_selection_carver(spark, source, "shop_clients").surviving(
        "shop_clients", Tenant(tenant)
    )
    return clients.select("id", "franchise", "full_name", "city")


PRUNE_EXCEPT_IDS_SQL = f"""{WITH_OWNERS}
SELECT id, franchise, full_name, city FROM owned_clients WHERE {kept()} OR id = 1000000002
"""


def prune_except_kind(
    spark: SparkSession,
    source: Source,
    tenant: str = TENANT,
    kind: str = "orderstosuppliers",
) -> DataFrame:
    """Remove stock documents in other tenants' departments, except those of the given kind.

    This supports a tenant that continues to approve other tenants' purchase requests.
    """
    ownership = load_ownership(spark, source, "stock_docs")
    documents = ownership.tables["stock_docs"]
    path = via_department("department")
    return prune.prune(documents, ownership, path, tenant, spare=F.col("kind") == kind)


PRUNE_EXCEPT_KIND_SQL = f"""{WITH_OWNERS}
SELECT s.* FROM stock_docs s LEFT JOIN owned_departments d ON d.id = s.department
WHERE {kept("d.owner")} OR s.kind = 'orderstosuppliers'
"""


def prune_by_owner_parent(
    spark: SparkSession, source: Source, tenant: str = TENANT
) -> DataFrame:
    """Remove prescriptions of other tenants' clients. Client exemptions do not cascade."""
    tables = load_tables(spark, source, ("franchise", "shop_clients", "prescriptions"))
    prescriptions = tables["prescriptions"].select(
        "id", "order_id", "client_id", "note", "issued_at"
    )
    ownership = Ownership(tables, WAREHOUSE_PLAN.directory)
    return prune.prune(prescriptions, ownership, warehouse.VIA_CLIENT, tenant)


PRUNE_BY_OWNER_PARENT_SQL = f"""{WITH_OWNERS}
SELECT p.id, p.order_id, p.client_id, p.note, p.issued_at
FROM prescriptions p LEFT JOIN owned_clients c ON c.id = p.client_id
WHERE {kept("c.owner")}
"""


def distinct_foreign_parents(
    spark: SparkSession, source: Source, tenant: str = TENANT
) -> DataFrame:
    """Return the distinct ids of documents with a repricing line in another tenant's department."""
    ownership = load_ownership(spark, source, "stock_lines")
    return ownership.foreign_keys(warehouse.VIA_REPRICING_LINES, tenant).toDF("doc_id")


DISTINCT_FOREIGN_PARENTS_SQL = f"""{WITH_OWNERS}
SELECT DISTINCT doc_id FROM owned_lines
WHERE kind = 'reevaluationgoods' AND doc_id IS NOT NULL AND owner <> {TENANT_LITERAL}
"""


def prune_header_by_lines(
    spark: SparkSession, source: Source, tenant: str = TENANT
) -> DataFrame:
    """Return repricing headers with no line in another tenant's department, or no lines at all."""
    ownership = load_ownership(spark, source, "stock_docs", "stock_lines")
    headers = ownership.tables["stock_docs"].filter(warehouse.IS_REPRICING)
    return prune.prune(headers, ownership, warehouse.VIA_REPRICING_LINES, tenant)


PRUNE_HEADER_BY_LINES_SQL = f"""{WITH_OWNERS}
SELECT s.* FROM stock_docs s WHERE s.kind = 'reevaluation' AND {document_kept_sql("s")}
"""


def delete_by_keys(
    spark: SparkSession, source: Source, tenant: str = TENANT
) -> DataFrame:
    """Remove all lines of any repricing that has at least one line owned by another tenant.

    Unlike row-level pruning, this does not orphan the tenant's own lines when a header is removed.
    """
    ownership = load_ownership(spark, source, "stock_lines")
    lines = ownership.tables["stock_lines"].filter(warehouse.IS_REPRICING_LINE)
    keys_to_delete = ownership.foreign_keys(warehouse.VIA_REPRICING_LINES, tenant)
    return prune.delete_by_keys(lines, keys_to_delete, {"doc_id": KEY})


DELETE_BY_KEYS_SQL = f"""{WITH_OWNERS}
SELECT l.* FROM stock_lines l
WHERE l.kind = 'reevaluationgoods' AND NOT EXISTS (
    SELECT 1 FROM owned_lines other
    WHERE other.doc_id = l.doc_id AND other.kind = l.kind AND other.owner <> {TENANT_LITERAL})
"""


def prune_cyclic_pair(
    spark: SparkSession, source: Source, tenant: str = TENANT
) -> DataFrame:
    """Return the retained orders and prescriptions, flagging broken references between them."""
    carver = build_selection_carver(spark, source, "shop_orders", "prescriptions")
    retained_tables = carver.extract_all(Tenant(tenant))
    return union_all(
        flag_broken_references(
            retained_tables[ref.table],
            ref,
            retained_tables[ref.parent],
            "link_broken",
            sample=carver.tables[ref.table],
        ).select(
            F.lit(ref.table).alias("table_name"),
            "id",
            F.col(ref.column).alias("linked_id"),
            "link_broken",
        )
        for ref in carver.plan.references
    )


PRUNE_CYCLIC_PAIR_SQL = f"""{WITH_OWNERS},
left_orders AS (SELECT * FROM owned_orders WHERE {kept()}),
left_prescriptions AS (SELECT * FROM owned_prescriptions WHERE {kept()})
SELECT 'shop_orders' AS table_name, o.id, o.prescription_id AS linked_id,
       o.prescription_id IS NOT NULL AND p.id IS NULL AS link_broken
FROM left_orders o LEFT JOIN left_prescriptions p ON p.id = o.prescription_id
UNION ALL
SELECT 'prescriptions', p.id, p.order_id, p.order_id IS NOT NULL AND o.id IS NULL
FROM left_prescriptions p LEFT JOIN left_orders o ON o.id = p.order_id
"""


def foreign_key_sets(
    spark: SparkSession, source: Source, tenant: str = TENANT
) -> DataFrame:
    """Return named sets of ids known to belong to other tenants, for pruning any other table."""
    paths = {
        "franchise": via_franchise(),
        "departments": via_department("department"),
        "shop_clients": warehouse.VIA_CLIENT,
        "app_users": warehouse.via_user("user_id"),
        "shop_orders": warehouse.VIA_ORDER,
        "repricings": warehouse.VIA_REPRICING_LINES,
    }
    ownership = load_ownership(
        spark, source, *(path[0].table for path in paths.values())
    )
    return union_all(
        ownership.foreign_keys(path, tenant).select(
            F.lit(name).alias("set_name"), F.col(KEY).alias("id")
        )
        for name, path in paths.items()
    )


FOREIGN_KEY_SETS_SQL = f"""{WITH_OWNERS}
SELECT DISTINCT set_name, id
FROM (SELECT 'franchise' AS set_name, id, name AS owner FROM franchise
      UNION ALL SELECT 'departments', id, owner FROM owned_departments
      UNION ALL SELECT 'shop_clients', id, owner FROM owned_clients
      UNION ALL SELECT 'app_users', id, owner FROM owned_users
      UNION ALL SELECT 'shop_orders', id, owner FROM owned_orders
      UNION ALL SELECT 'repricings', doc_id, owner FROM owned_lines
                WHERE kind = 'reevaluationgoods' AND doc_id IS NOT NULL)
WHERE owner <> {TENANT_LITERAL}
"""


def delete_where(
    spark: SparkSession, source: Source, condition: Predicate = f"city = '{JUNK_CITY}'"
) -> DataFrame:
    """Remove clients that match the condition. Rows where it evaluates to null are retained."""
    clients = load_tables(spark, source, ["shop_clients"])["shop_clients"]
    return prune.delete_where(clients, condition).select(
        "id", "franchise", "full_name", "city"
    )


DELETE_WHERE_SQL = """
SELECT id, franchise, full_name, city FROM shop_clients WHERE city IS DISTINCT FROM 'Москва'
"""


def ungranted_rules(
    spark: SparkSession, source: Source, tenant: str = TENANT
) -> DataFrame:
    """Return the price rules granted to some franchise type but not to the tenant's type."""
    tables = load_tables(spark, source, ("franchise", "price_grants"))
    tenant_type = find_tenant(tables, SELECTION_PLAN.directory, tenant).type
    ungranted_keys = find_ungranted_keys(
        tables["price_grants"], warehouse.PRICE_GRANTS, [tenant_type]
    )
    return ungranted_keys.select("category", "rule_id")


UNGRANTED_RULES_SQL = f"""{WITH_OWNERS}
SELECT category, rule_id FROM price_grants WHERE rule_id IS NOT NULL
EXCEPT
SELECT category, rule_id FROM price_grants WHERE franchise_type = {TENANT_TYPE_SUBQUERY}
"""


def prune_rules_by_type(
    spark: SparkSession, source: Source, tenant: str = TENANT, target: str | None = None
) -> DataFrame:
    """Write the tenant's four price lists and an empty grants table, and return the price lists."""
    plan = WAREHOUSE_PLAN.only("price_rules", "price_grants")
    tenant_db = extract_tenant(
        spark, source, resolve_output_folder(spark, target), tenant, APP_NAME, plan
    )
    return tenant_db.table("price_rules").select(
        "category", "id", "brand", "price", "valid_from"
    )


PRUNE_RULES_BY_TYPE_SQL = f"""{WITH_OWNERS}
SELECT category, id, brand, price, valid_from FROM price_rules r WHERE {rule_kept_sql("r")}
"""
