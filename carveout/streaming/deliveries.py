"""Streaming jobs that route incoming rows to the tenants allowed to receive them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from carveout.jobs.split import with_tenant_id, begin_multi_tenant_transaction
from carveout.operators.carver import Carver
from carveout.operators.tenants import Tenant, require_known_tenant
from carveout.session import run_concurrently
from carveout.sources.compaction import compact_small_parts
from carveout.sources.database import Draft
from carveout.sources.tenant_databases import TenantDatabases
from carveout.streaming.batches import Batch, stream_to_database, start_stream


def stream_to_tenant(
    carver: Carver,
    tenant: Tenant,
    target: str,
    table: str,
    stream_df: DataFrame,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Extract the tenant's rows from a stream using the table's rule and append them to it."""

    def append_batch(draft: Draft, batch_df: DataFrame) -> None:
        draft.append(table, carver.extract(table, tenant, batch_df))

    compaction_spec = {table: None}
    return stream_to_database(
        stream_df,
        carver.ownership,
        tenant,
        target,
        table,
        append_batch,
        compaction_spec,
        trigger_interval,
    )


def stream_to_all_tenants(
    carver: Carver,
    tenants: Sequence[Tenant],
    target: str,
    table: str,
    stream_df: DataFrame,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Route incoming rows to the tenant databases under ``target``, with one write per batch.

    Each database tracks its own last committed batch. If publishing is interrupted, the batch is
    replayed only for the tenants that have not committed it.
    """
    for tenant in tenants:
        require_known_tenant(carver.tables, carver.plan.directory, tenant)
    databases = TenantDatabases(carver.spark, target)

    def route_batch(batch: Batch) -> None:
        committed_ids = {
            id_
            for id_, version in databases.published().items()
            if batch.is_in(version)
        }
        pending = [tenant for tenant in tenants if tenant.id not in committed_ids]
        if not pending:
            return
        with begin_multi_tenant_transaction(databases, pending) as joint_draft:
            joint_draft.write(
                table,
                with_tenant_id(carver.deal(table, pending, batch.rows)),
                append=True,
            )
            versions = joint_draft.publish(**batch.facts)
        run_concurrently(
            carver.spark,
            lambda version: compact_small_parts(version, {table: None}),
            versions,
        )

    return start_stream(stream_df, databases.path, table, route_batch, trigger_interval)
