"""Streaming queries that process all currently available input files and then stop.

Rerunning a query with the same ``target`` processes only the files added since the last run.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carveout.functions.columns import sum_where
from carveout.functions.frames import Tables
from carveout.operators.ownership import OWNER, ROWS
from carveout.operators.tenants import Tenant, list_tenants
from carveout.plans import warehouse
from carveout.queries.common import (
    build_extraction_carver,
    named,
    resolve_output_folder,
    load_ownership,
    build_selection_carver,
)
from carveout.queries.extraction import EXTRACT_ORDER_HISTORY_SQL
from carveout.queries.sql import TENANT_LITERAL, WITH_OWNERS, kept
from carveout.sources.database import Database
from carveout.sources.files import FileSystem
from carveout.sources.snapshot import list_table_paths
from carveout.sources.tenant_databases import TenantDatabases
from carveout.streaming import deliveries, verdicts
from carveout.streaming.batches import read_parquet_stream

RECORDS = "order_records"
LATE = "synced_at > created_at + INTERVAL 24 HOURS"


def stream_extract_order_history(
    spark: SparkSession,
    source: str,
    tenant: str | None = None,
    target: str | None = None,
) -> DataFrame:
    """Stream the tenant's order records into its database and return the resulting table."""
    tenant = named(tenant, target)
    carver = build_extraction_carver(spark, source, RECORDS)
    target = resolve_output_folder(spark, target)
    records = _read_table_stream(source, carver.tables, RECORDS)
    deliveries.stream_to_tenant(
        carver, Tenant(tenant), target, RECORDS, records
    ).awaitTermination()
    return Database(spark, target).open().table(RECORDS)


STREAM_EXTRACT_ORDER_HISTORY_SQL = EXTRACT_ORDER_HISTORY_SQL


def stream_route_records(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Stream order records to all tenants and return row counts and totals per tenant and kind."""
    carver = build_selection_carver(spark, source, RECORDS)
    target = resolve_output_folder(spark, target)
    tenants = list_tenants(carver.tables, carver.plan.directory)
    records = _read_table_stream(source, carver.tables, RECORDS)
    deliveries.stream_to_all_tenants(
        carver, tenants, target, RECORDS, records
    ).awaitTermination()

    delivered = TenantDatabases(spark, target).table(RECORDS, records.schema)
    return (
        carver.ownership.tally(
            delivered, warehouse.VIA_ORDER, ["tenant", "kind"], sums=["amount"]
        )
        .groupBy("tenant", "kind")
        .agg(
            sum_where(F.col(OWNER).isNotNull(), ROWS).alias("own_rows"),
            sum_where(F.col(OWNER).isNull(), ROWS).alias("shared_rows"),
            F.zeroifnull(F.sum("amount")).cast("decimal(22,2)").alias("amount_total"),
        )
    )


STREAM_ROUTE_RECORDS_SQL = f"""{WITH_OWNERS}
SELECT t.tenant, r.kind, count(r.owner) AS own_rows, count(*) - count(r.owner) AS shared_rows,
       coalesce(sum(r.amount), 0)::DECIMAL(22, 2) AS amount_total
FROM tenants t JOIN owned_records r ON {kept("r.owner", "t.tenant")}
GROUP BY ALL
"""


def stream_prune_audit(
    spark: SparkSession,
    source: str,
    tenant: str | None = None,
    target: str | None = None,
) -> DataFrame:
    """Return daily counts of the order records deleted, retained, and retained but over 24h late."""
    tenant = named(tenant, target)
    carver = build_selection_carver(spark, source, RECORDS)
    target = resolve_output_folder(spark, target)
    required_columns = ("order_id", "created_at", "synced_at")
    records = _read_table_stream(source, carver.tables, RECORDS).select(
        *required_columns
    )
    verdicts.stream_daily_counts(
        carver, Tenant(tenant), target, RECORDS, records, time="created_at", late=LATE
    ).awaitTermination()
    counts = Database(spark, target).open().table(verdicts.DAILY_COUNTS_TABLE)
    return counts.withColumnRenamed("day", "created_day")


STREAM_PRUNE_AUDIT_SQL = f"""{WITH_OWNERS}
SELECT created_at::DATE AS created_day, count(*) FILTER (owner <> {TENANT_LITERAL}) AS rows_deleted,
       count(*) FILTER ({kept()}) AS rows_left,
       count(*) FILTER ({kept()} AND synced_at > created_at + INTERVAL 24 HOUR) AS late_rows_left
FROM owned_records GROUP BY ALL
"""


def stream_repricing_verdicts(
    spark: SparkSession,
    source: str,
    tenant: str | None = None,
    target: str | None = None,
) -> DataFrame:
    """Return a keep or drop verdict for each repricing, based on the lines received so far."""
    tenant = named(tenant, target)
    ownership = load_ownership(spark, source, "stock_lines")
    target = resolve_output_folder(spark, target)
    lines = _read_table_stream(source, ownership.tables, "stock_lines")
    verdicts.stream_header_verdicts(
        ownership, Tenant(tenant), target, warehouse.VIA_REPRICING_LINES, lines
    ).awaitTermination()
    return Database(spark, target).open().table(verdicts.VERDICTS_TABLE)


STREAM_REPRICING_VERDICTS_SQL = f"""{WITH_OWNERS}
SELECT doc_id, count(*) AS line_count, count(*) FILTER (owner <> {TENANT_LITERAL}) AS foreign_lines,
       if(foreign_lines > 0, 'drop', 'keep') AS verdict
FROM owned_lines WHERE kind = 'reevaluationgoods' AND doc_id IS NOT NULL GROUP BY doc_id
"""


def stream_late_parents(
    spark: SparkSession,
    source: str,
    tenant: str | None = None,
    target: str | None = None,
) -> DataFrame:
    """Buffer records until their order arrives; return the record count and verdict per order."""
    tenant = named(tenant, target)
    carver = build_selection_carver(spark, source, RECORDS)
    target = resolve_output_folder(spark, target)
    records = _read_table_stream(source, carver.tables, RECORDS)
    orders = _read_table_stream(source, carver.tables, "shop_orders")
    verdicts.buffer_until_parents_arrive(
        carver, Tenant(tenant), target, RECORDS, records, orders
    ).awaitTermination()
    order_verdicts = (
        Database(spark, target)
        .open()
        .table(verdicts.VERDICTS_TABLE)
        .filter("row_count > 0")
    )
    return order_verdicts.withColumnRenamed("row_count", "record_count")


STREAM_LATE_PARENTS_SQL = f"""{WITH_OWNERS}
SELECT r.order_id, count(*) AS record_count,
       CASE WHEN o.id IS NULL THEN 'waiting' WHEN o.owner <> {TENANT_LITERAL} THEN 'drop'
            ELSE 'keep' END AS verdict
FROM order_records r LEFT JOIN owned_orders o ON o.id = r.order_id
WHERE r.order_id IS NOT NULL GROUP BY ALL
"""


def _read_table_stream(source: str, tables: Tables, table: str) -> DataFrame:
    spark = tables[table].sparkSession
    path = list_table_paths(FileSystem(spark, source), source)[table]
    return read_parquet_stream(spark, path, tables[table].schema)
