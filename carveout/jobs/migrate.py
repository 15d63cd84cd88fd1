"""Migrate a restored copy of the shared database to a single-tenant database in place."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carveout.functions.columns import column
from carveout.functions.frames import create_local_df, union_all
from carveout.jobs.copies import hand_over
from carveout.jobs.extract import (
    ROW_COUNTS,
    begin_tenant_transaction,
    get_tenant_metadata,
)
from carveout.operators.carver import Carver
from carveout.operators.tenants import Tenant, require_known_tenant
from carveout.sources.database import Database

_BEFORE = "__before"


def migrate_in_place(
    carver: Carver, tenant: Tenant, copy_path: str, deliver_to: str | None = None
) -> DataFrame:
    """Delete and update rows in the database at ``copy_path`` to leave only the tenant's data.

    An unknown tenant raises an error before any change is made, as does an untyped tenant if the
    plan uses tenant types. Ownership is resolved against the carver's unmodified snapshot. Changes
    are first counted on the key columns, and only the affected tables are rewritten, in one atomic
    commit. A rerun therefore rewrites nothing.

    The previous version remains in ``copy_path`` for existing readers and still contains all other
    tenants' rows. Only ``deliver_to``, which receives just the migrated tables, is safe to share
    with the tenant.

    Returns:
        One row per ``table_name`` with ``rows_deleted``, ``rows_updated`` and ``rows_left``.
    """
    directory = carver.plan.directory
    spark = carver.spark
    require_known_tenant(
        carver.tables, directory, tenant, typed=directory.type is not None
    )
    with begin_tenant_transaction(
        Database(spark, copy_path).open().database, tenant
    ) as draft:
        tables = draft.tables()
        stats_df = union_all(
            _count_changes(carver, tenant, *entry) for entry in tables.items()
        )
        stats = stats_df.collect()
        counts_df = create_local_df(
            spark, (row.asDict() for row in stats), stats_df.schema.toDDL()
        )
        if changed := [
            row.table_name for row in stats if row.rows_deleted or row.rows_updated
        ]:
            draft.write_all(
                {name: carver.extract(name, tenant, tables[name]) for name in changed}
            )
            draft.write_report(ROW_COUNTS, counts_df.coalesce(1))
            draft.publish(**get_tenant_metadata(tenant))
    if deliver_to:
        hand_over(spark, copy_path, deliver_to)
    return counts_df


def _count_changes(
    carver: Carver, tenant: Tenant, table: str, df: DataFrame
) -> DataFrame:
    """Return a single row counting the rows the migration would delete, update and retain."""
    values = F.struct(
        F.lit(0), *map(column, sorted(carver.plan.rule(table).rewritten_columns))
    )
    retained_df = carver.extract(table, tenant, df.withColumn(_BEFORE, values))
    update_flags_df = retained_df.select(
        (~values.eqNullSafe(F.col(_BEFORE))).alias("updated")
    )
    return union_all(
        [update_flags_df, df.select(F.lit(1).alias("stored"))], fill=True
    ).agg(
        F.lit(table).alias("table_name"),
        (F.count("stored") - F.count("updated")).alias("rows_deleted"),
        F.count_if("updated").alias("rows_updated"),
        F.count("updated").alias("rows_left"),
    )
