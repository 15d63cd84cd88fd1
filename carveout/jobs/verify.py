"""Reconcile a completed split against the source before the source is decommissioned."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carveout.functions.columns import sum_where
from carveout.functions.frames import create_local_df, union_all
from carveout.functions.hashing import row_hash
from carveout.jobs.split import with_tenant_id, select_tenants, read_run_history
from carveout.operators.carver import Carver
from carveout.operators.tenants import Tenant
from carveout.sources.database import Version
from carveout.sources.tenant_databases import (
    TENANT_ID,
    TenantDatabases,
    with_tenant_names,
)


def verify_split(carver: Carver, databases: TenantDatabases) -> DataFrame:
    """Check, without writing, that each tenant's database has exactly the expected source rows.

    Covers every tenant targeted by any run of the split or, if no run is recorded, every eligible
    tenant in the source. Tables are compared by row count and checksum (the sum of row hashes), so
    no stored rows are shuffled. On a mismatch, use ``compare_delivery`` to find the differing rows.

    Returns:
        Per ``tenant`` and ``table_name``: ``expected_rows``, ``stored_rows``, ``missing`` and
        ``intact``. A table is missing if its database or files don't exist, or its schema differs
        from the source.
    """
    tenants = _get_expected_tenants(carver, databases)
    versions = databases.published()
    records, dfs = [], []
    for table in carver.outputs:
        valid_ids = [
            t.id
            for t in tenants
            if _has_valid_table(versions.get(t.id), table, carver.tables[table])
        ]
        records += [
            {
                TENANT_ID: tenant.id,
                "table_name": table,
                "missing": tenant.id not in valid_ids,
            }
            for tenant in tenants
        ]
        dfs.append(
            _hash_rows(with_tenant_id(carver.deal(table, tenants)), table, stored=False)
        )
        if valid_ids:
            stored_df = databases.scan(
                (versions[id_], versions[id_].stored(table)) for id_ in valid_ids
            )
            dfs.append(_hash_rows(stored_df, table, stored=True))
    schema = f"{TENANT_ID} bigint, table_name string, missing boolean"
    dfs.append(create_local_df(carver.spark, records, schema))

    expected_rows = F.count_if(~F.col("stored"))
    stored_rows = F.count_if("stored")
    checksums_match = sum_where("stored", "hash") == sum_where("NOT stored", "hash")
    grouped = union_all(dfs, fill=True).groupBy(TENANT_ID, "table_name")
    result_df = grouped.agg(
        expected_rows.alias("expected_rows"),
        stored_rows.alias("stored_rows"),
        F.bool_or("missing").alias("missing"),
        (
            ~F.bool_or("missing") & (expected_rows == stored_rows) & checksums_match
        ).alias("intact"),
    )
    return with_tenant_names(result_df, {tenant.id: tenant.name for tenant in tenants})


def _get_expected_tenants(carver: Carver, databases: TenantDatabases) -> list[Tenant]:
    records = (
        record
        for run in read_run_history(databases)
        for record in run["tenants"].values()
    )
    targets = {record["tenant"]: record["app_name"] for record in records}
    return select_tenants(carver, targets or None)[0]


def _has_valid_table(version: Version | None, table: str, source_df: DataFrame) -> bool:
    stored = version and version.manifest.tables.get(table)
    if not stored or stored.schema.simpleString() != source_df.schema.simpleString():
        return False
    return all(
        version.database.files.exists(version.locate(path)) for path in stored.paths
    )


def _hash_rows(df: DataFrame, table: str, stored: bool) -> DataFrame:
    return df.select(
        TENANT_ID,
        F.lit(table).alias("table_name"),
        F.lit(stored).alias("stored"),
        row_hash(df.drop(TENANT_ID).schema).cast("decimal(28,0)").alias("hash"),
    )
