"""Queries that split the source into all tenant databases at once, in full or per table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carveout.jobs import split, verify
from carveout.operators.carver import Carver
from carveout.operators.joins import lookup_join
from carveout.queries.common import (
    build_extraction_carver,
    resolve_output_folder,
    build_selection_carver,
    load_tables_and_plan,
)
from carveout.queries.sql import (
    PROTECTED_USERS,
    WITH_DATABASE_SIZES,
    WITH_OWNERS,
    reassign_user_sql,
    document_kept_sql,
    kept,
    rule_kept_sql,
)
from carveout.sources.snapshot import Source
from carveout.sources.tenant_databases import TenantDatabases


def split_all_tenants(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Write a database per tenant with a type; return deleted and retained row counts per table."""
    tables, plan = load_tables_and_plan(spark, source, target)
    result = split.split_all_tenants(
        spark, tables, resolve_output_folder(spark, target), plan=plan
    )
    return split.get_split_row_counts(result.databases)


SPLIT_ALL_TENANTS_SQL = f"""{WITH_DATABASE_SIZES}
SELECT tenant, table_name, rows_read - rows_left AS rows_deleted, rows_left FROM database_sizes
"""


def verify_split(spark: SparkSession, source: Source, target: str) -> DataFrame:
    """Validate each table of the split at ``target`` against the source, without modifying it."""
    carver = Carver(*load_tables_and_plan(spark, source, target))
    return verify.verify_split(carver, TenantDatabases(spark, target))


def split_orders(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Split orders by tenant, copying unowned orders to every tenant."""
    return _run_split(build_extraction_carver(spark, source, "shop_orders"), target)[
        "shop_orders"
    ]


SPLIT_ORDERS_SQL = f"""{WITH_OWNERS}
SELECT t.tenant, o.* EXCLUDE (owner)
FROM tenants t JOIN owned_orders o ON {kept("o.owner", "t.tenant")}
"""


def split_order_history(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Split order records by tenant, masking references to other tenants' users in each copy."""
    return _run_split(build_extraction_carver(spark, source, "order_records"), target)[
        "order_records"
    ]


SPLIT_ORDER_HISTORY_SQL = f"""{WITH_OWNERS}
SELECT t.tenant, order_id, kind, {reassign_user_sql("r.user_id", "t.tenant")} AS user_id,
       {reassign_user_sql("r.employee", "t.tenant")} AS employee, amount, note, created_at, synced_at
FROM tenants t JOIN owned_records r ON {kept("r.owner", "t.tenant")}
"""


def split_users(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Split users by tenant, setting its app name and assigning built-in users to its office."""
    return _run_split(build_extraction_carver(spark, source, "app_users"), target)[
        "app_users"
    ].select(
        "tenant", "id", "department_id", "datasource", "can_login_without_certificate"
    )


SPLIT_USERS_SQL = f"""{WITH_OWNERS}
SELECT t.tenant, u.id, if(u.id IN {PROTECTED_USERS}, t.home, u.department_id) AS department_id,
       'app_' || t.tenant_id AS datasource, true AS can_login_without_certificate
FROM tenants t JOIN owned_users u ON {kept("u.owner", "t.tenant")} OR u.id IN {PROTECTED_USERS}
"""


def split_clients(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Split clients by tenant, copying unowned clients and the anonymous client to every tenant."""
    return _run_split(build_extraction_carver(spark, source, "shop_clients"), target)[
        "shop_clients"
    ].select("tenant", "id", "franchise", "full_name", "bonus_balance")


SPLIT_CLIENTS_SQL = f"""{WITH_OWNERS}
SELECT t.tenant, c.id, NULL::BIGINT AS franchise, c.full_name, c.bonus_balance
FROM tenants t JOIN owned_clients c ON {kept("c.owner", "t.tenant")} OR c.id = 1000000002
"""


def split_price_rules(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Return the unrestricted and granted price rules for each tenant that has a type."""
    rules_df = _run_split(
        build_extraction_carver(spark, source, "price_rules"), target
    )["price_rules"]
    return rules_df.select("tenant", "category", "id", "price")


SPLIT_PRICE_RULES_SQL = f"""{WITH_OWNERS}
SELECT t.tenant, r.category, r.id, r.price FROM tenants t, price_rules r
WHERE t.tenant_type IS NOT NULL AND {rule_kept_sql("r", "t.tenant_type")}
"""


def split_stock_docs(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Split stock documents by tenant and count the lines each tenant retains per document."""
    tables = _run_split(
        build_selection_carver(spark, source, "stock_docs", "stock_lines"), target
    )
    documents_df = tables["stock_docs"].select("tenant", "id", "kind")
    line_counts_df = (
        tables["stock_lines"].groupBy("tenant", F.col("doc_id").alias("id")).count()
    )
    return lookup_join(
        documents_df, line_counts_df, ["id", "tenant"], sample=False
    ).select("tenant", "id", "kind", F.zeroifnull("count").alias("line_count"))


SPLIT_STOCK_DOCS_SQL = f"""{WITH_OWNERS}
SELECT t.tenant, s.id, s.kind,
       (SELECT count(*) FROM owned_lines l
        WHERE l.doc_id = s.id AND {kept("l.owner", "t.tenant")}) AS line_count
FROM tenants t, stock_docs s WHERE {document_kept_sql("s", "t.tenant")}
"""


def _run_split(carver: Carver, target: str | None) -> dict[str, DataFrame]:
    tenants, _ = split.select_tenants(carver)
    return split.split_tables(
        carver, tenants, resolve_output_folder(carver.spark, target)
    )
