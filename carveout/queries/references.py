"""Referential integrity checks and repairs before a split, after it and across tenants."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carveout.functions.columns import is_false, holds, sum_where
from carveout.functions.frames import create_local_df, union_all
from carveout.operators import fanout, references
from carveout.operators.carver import Carver
from carveout.operators.joins import lookup_join
from carveout.operators.ownership import is_owned_by_other_tenant
from carveout.operators.references import ReferenceCheck
from carveout.operators.tenants import Tenant, list_tenants
from carveout.plans import WAREHOUSE_PLAN, Reference, warehouse
from carveout.queries.common import TENANT, build_selection_carver
from carveout.queries.sql import PROTECTED_USERS, WITH_OWNERS, kept
from carveout.sources.snapshot import Source, load_tables

ORDER_AND_PARENT_TABLES = (
    "shop_orders",
    "prescriptions",
    "shop_clients",
    "app_users",
    "departments",
)

# Foreign keys from an order to parent rows that may belong to a different tenant.
ORDER_REFERENCES = {
    "prescriptions": WAREHOUSE_PLAN.reference("shop_orders.prescription_id"),
    "clients": WAREHOUSE_PLAN.reference("shop_orders.client_id"),
    "sellers": WAREHOUSE_PLAN.reference("shop_orders.seller_id"),
}

# Maps each parent row to the only tenant that retains it, or to null if all tenants do.
_WITH_HOLDERS = f"""{WITH_OWNERS},
holders AS (
    SELECT 'departments' AS parent, id,
           CASE WHEN department_type <> 'Цех' THEN owner END AS holder FROM owned_departments
    UNION ALL SELECT 'app_users', id, if(id IN {PROTECTED_USERS}, NULL, owner) FROM owned_users
    UNION ALL SELECT 'shop_clients', id, if(id = 1000000002, NULL, owner) FROM owned_clients
    UNION ALL SELECT 'shop_orders', id, owner FROM owned_orders
    UNION ALL SELECT 'prescriptions', id, owner FROM owned_prescriptions)
"""


def source_reference_check(spark: SparkSession, source: Source) -> DataFrame:
    """Count null and dangling values for each foreign key in the snapshot, before any split."""
    refs = WAREHOUSE_PLAN.references
    tables = load_tables(
        spark, source, (t for ref in refs for t in (ref.table, ref.parent))
    )
    return ReferenceCheck(tables, refs).profile()


SOURCE_REFERENCE_CHECK_SQL = " UNION ALL ".join(
    f"""
    SELECT '{ref.name}' AS ref_column, count(*) AS row_count,
           count(*) - count(c.{ref.column}) AS null_rows,
           count(c.{ref.column}) FILTER (p.id IS NULL) AS dangling_rows,
           count(DISTINCT c.{ref.column}) FILTER (p.id IS NULL) AS dangling_ids
    FROM {ref.table} c LEFT JOIN {ref.parent} p ON p.id = c.{ref.column}
         {f"AND p.{ref.scope} = c.{ref.scope}" if ref.scope else ""}"""
    for ref in WAREHOUSE_PLAN.references
)


def discover_references(spark: SparkSession, source: Source) -> DataFrame:
    """Infer candidate foreign keys from column values and flag those declared in the plan."""
    tables = load_tables(spark, source, WAREHOUSE_PLAN.inputs)
    return references.discover_references(tables, WAREHOUSE_PLAN.references)


_INTEGRAL_COLUMNS = (
    *((ref.table, ref.column) for ref in WAREHOUSE_PLAN.references),
    ("stock_lines", "goods_id"),
    ("stock_lines", "quantity"),
)
_DISTINCT_VALUES_SQL = " UNION ALL ".join(
    f"SELECT DISTINCT '{table}.{name}' AS ref_column, {name} AS id FROM {table}"
    for table, name in _INTEGRAL_COLUMNS
)
_PARENT_KEYS_SQL = " UNION ALL ".join(
    f"SELECT DISTINCT '{table}' AS parent, id FROM {table}"
    for table in dict.fromkeys(ref.parent for ref in WAREHOUSE_PLAN.references)
)

DISCOVER_REFERENCES_SQL = f"""
WITH used AS (
    SELECT *, count(id) OVER (PARTITION BY ref_column) AS distinct_values FROM ({_DISTINCT_VALUES_SQL}))
SELECT ref_column, parent, distinct_values, count(*) AS matched_values,
       (ref_column, parent) IN {tuple((r.name, r.parent) for r in WAREHOUSE_PLAN.references)}
           AS declared
FROM used JOIN ({_PARENT_KEYS_SQL}) USING (id)
GROUP BY ref_column, parent, distinct_values HAVING 2 * matched_values >= distinct_values
"""


def check_references(
    spark: SparkSession, source: Source, tenant: str = TENANT
) -> DataFrame:
    """Return the missing parent ids referenced by a tenant's orders, prescriptions and records."""
    carver = build_selection_carver(
        spark, source, *ORDER_AND_PARENT_TABLES, "order_records"
    )
    refs = [
        *_get_references_from(carver, "shop_orders", "prescriptions"),
        carver.plan.reference("order_records.order_id"),
    ]
    retained_tables = {
        table: carver.surviving(table, Tenant(tenant))
        for table in ORDER_AND_PARENT_TABLES
    }
    record_counts = carver.tally("order_records", by=["order_id"])
    retained_tables["order_records"] = record_counts.filter(
        ~is_owned_by_other_tenant(tenant)
    )
    return ReferenceCheck(retained_tables, refs).missing_keys(carver.tables)


CHECK_REFERENCES_SQL = f"""{_WITH_HOLDERS},
used AS (
    SELECT 'shop_orders.department' AS ref_column, 'departments' AS parent, department AS id, owner
    FROM owned_orders
    UNION ALL SELECT 'shop_orders.prescription_id', 'prescriptions', prescription_id, owner
              FROM owned_orders
    UNION ALL SELECT 'shop_orders.client_id', 'shop_clients', client_id, owner FROM owned_orders
    UNION ALL SELECT 'shop_orders.seller_id', 'app_users', seller_id, owner FROM owned_orders
    UNION ALL SELECT 'prescriptions.order_id', 'shop_orders', order_id, owner
              FROM owned_prescriptions
    UNION ALL SELECT 'prescriptions.client_id', 'shop_clients', client_id, owner
              FROM owned_prescriptions
    UNION ALL SELECT 'order_records.order_id', 'shop_orders', order_id, owner FROM owned_records)
SELECT u.ref_column, u.id AS missing_id, count(*) AS row_count,
       if(h.id IS NULL, 'dangling', 'removed') AS cause
FROM used u LEFT JOIN holders h ON h.parent = u.parent AND h.id = u.id
WHERE u.id IS NOT NULL AND {kept("u.owner")} AND (h.id IS NULL OR NOT {kept("h.holder")})
GROUP BY ALL
"""


def repair_references(
    spark: SparkSession, source: Source, tenant: str = TENANT
) -> DataFrame:
    """Return the tenant's orders with valid foreign keys and a per-row ``repairs`` count.

    A missing client is replaced with the anonymous client and a missing seller with the system
    user. Other broken references are set to null.
    """
    carver = build_selection_carver(spark, source, *ORDER_AND_PARENT_TABLES)
    refs = _get_references_from(carver, "shop_orders")
    repaired_tables = references.repair_references(
        carver.extract_all(Tenant(tenant)), refs, carver.tables, count_as="repairs"
    )
    return repaired_tables["shop_orders"].select(
        "id", *(ref.column for ref in refs), "repairs"
    )


def _repair_reference_sql(column: str, parent: str, fallback: str) -> str:
    retained_ids_sql = (
        f"SELECT id FROM holders WHERE parent = '{parent}' AND {kept('holder')}"
    )
    return f"if(o.{column} IS NULL OR o.{column} IN ({retained_ids_sql}), o.{column}, {fallback}) AS {column}"


REPAIR_REFERENCES_SQL = f"""{_WITH_HOLDERS},
repaired AS (
    SELECT o.id, {_repair_reference_sql("department", "departments", "NULL")},
           {_repair_reference_sql("prescription_id", "prescriptions", "NULL")},
           {_repair_reference_sql("client_id", "shop_clients", "1000000002")},
           {_repair_reference_sql("seller_id", "app_users", "1000000000")}
    FROM owned_orders o WHERE {kept("o.owner")})
SELECT r.*, (r.department IS DISTINCT FROM o.department)::INTEGER
          + (r.prescription_id IS DISTINCT FROM o.prescription_id)::INTEGER
          + (r.client_id IS DISTINCT FROM o.client_id)::INTEGER
          + (r.seller_id IS DISTINCT FROM o.seller_id)::INTEGER AS repairs
FROM repaired r JOIN shop_orders o ON o.id = r.id
"""


def orphans_by_tenant(spark: SparkSession, source: Source) -> DataFrame:
    """Count, per tenant, the retained orders that would have a broken reference after a split.

    Orders are pre-aggregated by their owner and by the tenants that retain their three parent
    rows, so only the counts are fanned out to the tenants.
    """
    carver = build_selection_carver(spark, source, *ORDER_AND_PARENT_TABLES)
    tenants = list_tenants(carver.tables, carver.plan.directory)
    orders = carver.with_owner("shop_orders")
    for name, ref in ORDER_REFERENCES.items():
        parents = _get_row_holders(carver, ref.parent).withColumn("found", F.lit(True))
        orders = lookup_join(
            orders, parents, {ref.column: "id"}, sample=carver.tables["shop_orders"]
        )
        is_dangling = F.col(ref.column).isNotNull() & F.col("found").isNull()
        orders = orders.withColumns(
            {f"{name}_dangles": is_dangling, f"{name}_holder": F.col("holder")}
        )
        orders = orders.drop("holder", "found")

    status_cols = [
        f"{name}_{suffix}"
        for name in ORDER_REFERENCES
        for suffix in ("dangles", "holder")
    ]
    zero_count_df = create_local_df(spark, [{"count": 0}], "count bigint")
    order_counts = union_all(
        [orders.groupBy("owner", *status_cols).count(), zero_count_df], fill=True
    )
    target_tenant = F.col(fanout.TENANT)["name"]
    is_broken = {
        name: F.col(f"{name}_dangles") | holds(F.col(f"{name}_holder") != target_tenant)
        for name in ORDER_REFERENCES
    }
    return (
        fanout.fan_out(order_counts, F.col("owner"), tenants, by="name")
        .groupBy(target_tenant.alias("tenant"))
        .agg(
            F.sum("count").alias("order_count"),
            *(
                sum_where(condition, "count").alias(f"broken_{name}")
                for name, condition in is_broken.items()
            ),
            sum_where(reduce(or_, is_broken.values()), "count").alias("broken_orders"),
        )
    )


def _is_broken_sql(column: str, parent: str) -> str:
    return f"""o.{column} IS NOT NULL AND NOT EXISTS (
        SELECT 1 FROM holders h
        WHERE h.parent = '{parent}' AND h.id = o.{column} AND {kept("h.holder", "t.tenant")})"""


ORPHANS_BY_TENANT_SQL = f"""{_WITH_HOLDERS},
held AS (
    SELECT t.tenant, o.id, {_is_broken_sql("prescription_id", "prescriptions")} AS prescription,
           {_is_broken_sql("client_id", "shop_clients")} AS client,
           {_is_broken_sql("seller_id", "app_users")} AS seller
    FROM tenants t LEFT JOIN owned_orders o ON {kept("o.owner", "t.tenant")})
SELECT tenant, count(id) AS order_count, count(*) FILTER (prescription) AS broken_prescriptions,
       count(*) FILTER (client) AS broken_clients, count(*) FILTER (seller) AS broken_sellers,
       count(*) FILTER (prescription OR client OR seller) AS broken_orders
FROM held GROUP BY tenant
"""


def cross_tenant_references(spark: SparkSession, source: Source) -> DataFrame:
    """Count cross-tenant references to clients, staff and prescriptions, and distinct targets."""
    carver = build_selection_carver(
        spark, source, *ORDER_AND_PARENT_TABLES, "order_records"
    )
    records = carver.tables["order_records"].dropna(
        how="all", subset=["user_id", "employee"]
    )
    action_counts = records.groupBy("order_id", "user_id", "employee").count()
    child_tables = {
        "shop_orders": carver.with_owner("shop_orders").withColumn("count", F.lit(1)),
        "order_records": carver.ownership.tag(
            action_counts, warehouse.VIA_ORDER, sample=False
        ),
    }

    def count_cross_tenant_refs(refs: Sequence[Reference]) -> DataFrame:
        ref_structs = (
            F.struct(F.lit(ref.name).alias("ref_column"), F.col(ref.column).alias("id"))
            for ref in refs
        )
        target_counts = (
            child_tables[refs[0].table]
            .select("owner", "count", F.inline(F.array(*ref_structs)))
            .dropna()
            .groupBy("ref_column", "owner", "id")
            .agg(F.sum("count").alias("count"))
        )
        joined = lookup_join(
            target_counts,
            _get_row_holders(carver, refs[0].parent),
            ["id"],
            "inner",
            sample=False,
        )
        return joined.filter(F.col("owner") != F.col("holder"))

    staff_refs = [
        r
        for r in _get_references_from(carver, "order_records")
        if r.parent == "app_users"
    ]
    return (
        union_all(
            [
                count_cross_tenant_refs(staff_refs),
                *(count_cross_tenant_refs([ref]) for ref in ORDER_REFERENCES.values()),
            ]
        )
        .withColumnsRenamed({"owner": "from_tenant", "holder": "to_tenant"})
        .groupBy("ref_column", "from_tenant", "to_tenant")
        .agg(F.sum("count").alias("row_count"), F.count("*").alias("target_count"))
    )


CROSS_TENANT_REFERENCES_SQL = f"""{_WITH_HOLDERS},
used AS (
    SELECT 'shop_orders.client_id' AS ref_column, 'shop_clients' AS parent, client_id AS id, owner
    FROM owned_orders
    UNION ALL SELECT 'shop_orders.seller_id', 'app_users', seller_id, owner FROM owned_orders
    UNION ALL SELECT 'shop_orders.prescription_id', 'prescriptions', prescription_id, owner
              FROM owned_orders
    UNION ALL SELECT 'order_records.user_id', 'app_users', user_id, owner FROM owned_records
    UNION ALL SELECT 'order_records.employee', 'app_users', employee, owner FROM owned_records)
SELECT u.ref_column, u.owner AS from_tenant, h.holder AS to_tenant, count(*) AS row_count,
       count(DISTINCT u.id) AS target_count
FROM used u JOIN holders h ON h.parent = u.parent AND h.id = u.id
WHERE u.owner <> h.holder GROUP BY ALL
"""


def _get_references_from(carver: Carver, *tables: str) -> list[Reference]:
    return [ref for ref in carver.plan.references if ref.table in tables]


def _get_row_holders(carver: Carver, table: str) -> DataFrame:
    """Map each ``id`` to ``holder``: the only tenant retaining it after a split, or null if all do."""
    is_not_exempt = is_false(carver.plan.rule(table).spare or "false")
    return carver.with_owner(table).select(
        "id", F.when(is_not_exempt, F.col("owner")).alias("holder")
    )
