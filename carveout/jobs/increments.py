"""Apply incremental updates to a tenant database without a full re-extract."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carveout.errors import StorageError
from carveout.functions.columns import column
from carveout.functions.frames import union_all
from carveout.jobs.extract import begin_tenant_transaction
from carveout.operators.carver import Carver
from carveout.operators.joins import lookup_join
from carveout.operators.tenants import Tenant, require_known_tenant
from carveout.sources.database import Database, Version
from carveout.sources.merge import replace_by_key


def merge_changes(
    carver: Carver,
    tenant: Tenant,
    target: str,
    table: str,
    changes_df: DataFrame,
    key: str = "id",
) -> DataFrame:
    """Merge changed source rows, unique by ``key``, into the tenant's stored table.

    Changed rows visible to the tenant are upserted, and those no longer visible are deleted. The
    merge is idempotent: replaying the same changes publishes no new version.

    Returns:
        Every row present before or after the merge, with its ``merge_action``: ``kept``,
        ``updated``, ``inserted`` or ``deleted``. Deleted rows have only their key populated.
    """
    require_known_tenant(carver.tables, carver.plan.directory, tenant)
    database = Database(carver.spark, target)
    before_df = database.open().table(table)
    keys_df = changes_df.select(column(key))
    invalid_df = (
        keys_df.groupBy(column(key))
        .count()
        .filter((F.col("count") > 1) | column(key).isNull())
    )
    if not invalid_df.isEmpty():
        raise StorageError(
            f"the changes to {table} must have one row per non-null {key}"
        )

    with begin_tenant_transaction(database, tenant) as draft:
        if replace_by_key(
            draft, table, key, keys_df, carver.extract(table, tenant, changes_df)
        ):
            draft.publish()
    return _classify_merge_actions(
        before_df, keys_df, database.open().table(table), key
    )


def append_batch(
    carver: Carver,
    tenant: Tenant,
    target: str,
    table: str,
    batch_df: DataFrame,
    batch_id: str,
) -> Version:
    """Append the tenant's rows from a source batch to a stored table, once per ``batch_id``.

    Without a key, a retried batch is indistinguishable from legitimate duplicate rows. The batch
    ID is therefore committed together with the data, and already committed batches are skipped.
    """
    require_known_tenant(carver.tables, carver.plan.directory, tenant)
    database = Database(carver.spark, target)
    metadata_key = f"deliveries to {table}"
    with begin_tenant_transaction(database, tenant) as draft:
        committed_batch_ids = draft.facts.get(metadata_key, [])
        if batch_id in committed_batch_ids:
            return database.open()
        draft.append(table, carver.extract(table, tenant, batch_df))
        return draft.publish(**{metadata_key: [*committed_batch_ids, batch_id]})


def _classify_merge_actions(
    before_df: DataFrame, changed_df: DataFrame, after_df: DataFrame, key: str
) -> DataFrame:
    dfs_by_flag = {"__was": before_df, "__changed": changed_df, "__is": after_df}
    flagged_keys_df = union_all(
        df.select(
            column(key),
            *(F.lit(flag == source_flag).alias(flag) for flag in dfs_by_flag),
        )
        for source_flag, df in dfs_by_flag.items()
    )
    action = (
        F.when(~F.col("__is"), "deleted")
        .when(~F.col("__was"), "inserted")
        .when(F.col("__changed"), "updated")
        .otherwise("kept")
    )
    actions_df = (
        flagged_keys_df.groupBy(column(key))
        .agg(*(F.bool_or(flag).alias(flag) for flag in dfs_by_flag))
        .filter("__was OR __is")
        .select(column(key), action.alias("merge_action"))
    )
    return lookup_join(actions_df, after_df, [key], sample=False)
