"""Low-cost approximate queries for sizing a split and testing it on sample data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carveout.functions.frames import create_local_df, union_all
from carveout.jobs.rehearsal import create_sample_database
from carveout.operators import fanout
from carveout.operators.joins import lookup_join
from carveout.operators.ownership import KEY, OWNER, ROWS
from carveout.operators.sketches import (
    KeySummary,
    approx_overlaps,
    build_hll_sketches,
    find_frequent_keys,
)
from carveout.operators.tenants import list_tenants
from carveout.plans.optics import ANONYMOUS_CLIENT
from carveout.plans.warehouse import VIA_ORDER
from carveout.queries.common import (
    TENANT,
    resolve_output_folder,
    load_ownership,
    build_selection_carver,
)
from carveout.sources.snapshot import Source, load_tables

# Foreign key columns that a split uses to join or partition the large tables.
JOIN_COLUMNS = {
    "order_records": ("order_id", "user_id"),
    "shop_orders": ("client_id", "department"),
    "stock_lines": ("doc_id",),
}


def estimate_split_sizes(
    spark: SparkSession, source: Source, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """Estimate the number of order records per tenant from a random sample.

    Sampling is per record rather than per order, so a very large order can't skew the estimate.
    """
    carver = build_selection_carver(spark, source, "order_records")
    tenants = list_tenants(carver.tables, carver.plan.directory)
    records_df = carver.tables["order_records"]
    sample_counts_df = carver.tally(
        "order_records", rows=records_df.sample(fraction, seed)
    )
    owner_counts_df = sample_counts_df.groupBy(OWNER).agg(F.sum(ROWS).alias("drawn"))
    zero_count_df = create_local_df(spark, [{"drawn": 0}], "drawn bigint")
    return (
        fanout.fan_out(
            union_all([owner_counts_df, zero_count_df], True),
            F.col(OWNER),
            tenants,
            by="name",
        )
        .groupBy(F.col(fanout.TENANT)["name"].alias("tenant"))
        .agg(F.rint(F.sum("drawn") / fraction).cast("bigint").alias("estimated_rows"))
    )


def approx_clients_per_tenant(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate each tenant's distinct client count, per year and overall (labeled ``all``)."""
    orders_df = (
        _get_identified_client_orders(spark, source)
        .withColumn("year", F.year("created_at"))
        .dropna()
    )
    period_labels = F.array(F.format_string("%04d", "year"), F.lit("all"))
    return (
        build_hll_sketches(orders_df, ["tenant", "year"], "client_id")
        .withColumn("period_label", F.explode(period_labels))
        .groupBy("tenant", "period_label")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_clients"))
    )


def approx_client_overlap(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate shared clients per tenant pair, to identify tenants that should migrate together."""
    overlaps_df = approx_overlaps(
        _get_identified_client_orders(spark, source), "tenant", "client_id"
    )
    return overlaps_df.toDF("tenant_a", "tenant_b", "approx_shared")


def screen_foreign_records(
    spark: SparkSession, source: Source, tenant: str = TENANT, target: str | None = None
) -> DataFrame:
    """Check each order that has records against a compact summary of other tenants' order IDs.

    ``maybe_foreign`` has no false negatives and a false positive rate of about 0.1%. The summary
    is saved and can be reloaded with ``KeySummary.load`` to screen other tables.
    """
    resolver = load_ownership(spark, source, "shop_orders", "order_records")
    summary = KeySummary.of(resolver.foreign_keys(VIA_ORDER, tenant), KEY)
    record_counts_df = (
        resolver.tables["order_records"]
        .dropna(subset="order_id")
        .groupBy("order_id")
        .agg(F.count("*").alias("record_count"))
    )
    saved_summary = summary.save(resolve_output_folder(spark, target))
    return saved_summary.screen(
        record_counts_df, "order_id", "maybe_foreign", sample=False
    )


def hot_parent_keys(
    spark: SparkSession, source: Source, min_share: float = 0.01
) -> DataFrame:
    """Find the parent keys referenced by at least ``min_share`` of a large table's rows."""
    tables = load_tables(spark, source, JOIN_COLUMNS)
    return union_all(
        find_frequent_keys(tables[table], columns, min_share).select(
            F.concat_ws(".", F.lit(table), "column").alias("ref_column"),
            F.col("key").alias("parent_id"),
            "approx_rows",
        )
        for table, columns in JOIN_COLUMNS.items()
    )


def rehearsal_sample(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    fraction: float = 0.1,
) -> DataFrame:
    """Write ``fraction`` of each owner's orders with all child rows; return the sampled orders."""
    child_count_columns = {
        "order_records": "record_count",
        "prescriptions": "prescription_count",
    }
    carver = build_selection_carver(
        spark, source, "franchise", "departments", "shop_orders", *child_count_columns
    )
    sample_db = create_sample_database(
        carver, "shop_orders", resolve_output_folder(spark, target), fraction
    )

    orders_df = carver.with_owner(
        "shop_orders", "owner_name", rows=sample_db.table("shop_orders")
    )
    for table, count_column in child_count_columns.items():
        counts_df = (
            sample_db.table(table)
            .groupBy("order_id")
            .agg(F.count("*").alias(count_column))
        )
        orders_df = lookup_join(
            orders_df, counts_df, {"id": "order_id"}, sample=False
        ).fillna(0, count_column)
    return orders_df.select("id", "owner_name", *child_count_columns.values())


def _get_identified_client_orders(spark: SparkSession, source: Source) -> DataFrame:
    """Return the orders that have an owner and a non-anonymous client."""
    orders_df = build_selection_carver(spark, source, "shop_orders").with_owner(
        "shop_orders", "tenant"
    )
    has_owner_and_client = F.col("tenant").isNotNull() & (
        F.col("client_id") != ANONYMOUS_CLIENT
    )
    return orders_df.filter(has_owner_and_client).select(
        "tenant", "client_id", "created_at"
    )
