"""Queries that update column values without removing rows."""

from pyspark.sql import DataFrame, SparkSession

from carveout.functions.columns import Predicate
from carveout.operators import rewrite
from carveout.plans.optics import NETWORK_SETTINGS, SYSTEM_USER
from carveout.plans.warehouse import via_user
from carveout.queries.common import TENANT, load_ownership
from carveout.queries.sql import WITH_OWNERS, reassign_user_sql
from carveout.sources.snapshot import Source, load_tables

IS_LARGE_OR_OLD = "amount >= 20.00 OR created_at < TIMESTAMP_NTZ '2023-01-01 00:00:00'"


def reassign_foreign_refs(
    spark: SparkSession, source: Source, tenant: str = TENANT, column: str = "user_id"
) -> DataFrame:
    """Return all order records, replacing other tenants' users with the system user."""
    ownership = load_ownership(spark, source, "app_users", "order_records")
    records = ownership.tables["order_records"]
    return rewrite.reassign_foreign_refs(
        records, ownership, via_user(column), tenant, SYSTEM_USER
    )


REASSIGN_FOREIGN_REFS_SQL = f"""{WITH_OWNERS}
SELECT r.* REPLACE ({reassign_user_sql("r.user_id")} AS user_id) FROM order_records r
"""


def reassign_foreign_refs_where(
    spark: SparkSession,
    source: Source,
    tenant: str = TENANT,
    column: str = "employee",
    condition: Predicate = IS_LARGE_OR_OLD,
) -> DataFrame:
    """Return all services, replacing other tenants' staff only in rows matching the condition."""
    ownership = load_ownership(spark, source, "app_users", "order_records")
    services = ownership.tables["order_records"].filter("kind = 'services'")
    return rewrite.reassign_foreign_refs(
        services, ownership, via_user(column), tenant, SYSTEM_USER, when=condition
    ).select("order_id", column, "amount", "created_at")


REASSIGN_FOREIGN_REFS_WHERE_SQL = f"""{WITH_OWNERS}
SELECT order_id,
       CASE WHEN amount >= 20.00 OR created_at < TIMESTAMP '2023-01-01'
            THEN {reassign_user_sql("r.employee")} ELSE employee END AS employee,
       amount, created_at
FROM order_records r WHERE kind = 'services'
"""


def nullify_column(
    spark: SparkSession, source: Source, column: str = "franchise"
) -> DataFrame:
    """Return all clients with the given column set to null, preserving its data type."""
    clients = load_tables(spark, source, ["shop_clients"])["shop_clients"]
    return rewrite.nullify_column(clients, column).drop("tag_list")


NULLIFY_COLUMN_SQL = """
SELECT * EXCLUDE (tag_list) REPLACE (NULL::BIGINT AS franchise) FROM shop_clients
"""


def override_settings(spark: SparkSession, source: Source) -> DataFrame:
    """Return the application settings with the network features disabled."""
    settings = load_tables(spark, source, ["innersettings"])["innersettings"]
    return rewrite.override_settings(settings, NETWORK_SETTINGS, "false")


OVERRIDE_SETTINGS_SQL = f"""
SELECT name, CASE WHEN name IN {NETWORK_SETTINGS} THEN 'false' ELSE value END AS value
FROM innersettings
"""
