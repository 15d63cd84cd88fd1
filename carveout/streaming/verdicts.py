"""Streaming jobs that incrementally track which rows are kept or dropped for a tenant.

Their output also describes other tenants' rows. It is intended for the migration operator and must
not be shared with the tenant.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from carveout.errors import PlanError
from carveout.functions.columns import Predicate, column, holds
from carveout.functions.frames import union_all
from carveout.operators.carver import Carver
from carveout.operators.joins import lookup_join
from carveout.operators.ownership import ROWS, Ownership, is_owned_by_other_tenant
from carveout.operators.prune import delete_where
from carveout.operators.tenants import Tenant
from carveout.plans.model import Path
from carveout.sources.database import Draft
from carveout.sources.merge import upsert_aggregates, find_files_with_keys
from carveout.sources.scratch import materialized
from carveout.streaming.batches import stream_to_database

DAILY_COUNTS_TABLE = "daily_counts"
VERDICTS_TABLE = "verdicts"
WAITING_TABLE = "waiting"

# Alphabetical order matches precedence, so ``min`` selects the highest-priority verdict.
DROP, KEEP, WAIT = "drop", "keep", "waiting"

_VERDICT_COL = "__verdict"


def stream_daily_counts(
    carver: Carver,
    tenant: Tenant,
    target: str,
    table: str,
    stream_df: DataFrame,
    time: str,
    late: Predicate,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain ``daily_counts`` of deleted and retained rows, grouped by the ``day`` of ``time``.

    ``late_rows_left`` counts the retained rows that match ``late``. Late rows still count toward
    their event date.
    """

    def upsert_counts(draft: Draft, batch_df: DataFrame) -> None:
        dated_df = batch_df.withColumns(
            {"__day": column(time).cast("date"), "__late": holds(late)}
        )
        is_other_tenant = is_owned_by_other_tenant(tenant.name)
        count_exprs = {
            "rows_deleted": _row_count_if(is_other_tenant),
            "rows_left": _row_count_if(~is_other_tenant),
            "late_rows_left": _row_count_if(~is_other_tenant & F.col("__late")),
        }
        counts_df = carver.tally(
            table, ["__day", "__late"], dated_df
        ).withColumnRenamed("__day", "day")
        upsert_aggregates(
            draft,
            DAILY_COUNTS_TABLE,
            "day",
            counts_df.withColumns(count_exprs),
            dict.fromkeys(count_exprs, F.sum),
        )

    compaction_spec = {DAILY_COUNTS_TABLE: "day"}
    return stream_to_database(
        stream_df,
        carver.ownership,
        tenant,
        target,
        DAILY_COUNTS_TABLE,
        upsert_counts,
        compaction_spec,
        trigger_interval,
    )


def stream_header_verdicts(
    ownership: Ownership,
    tenant: Tenant,
    target: str,
    path: Path,
    lines_df: DataFrame,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain ``verdicts`` for headers whose owner is derived from streamed line items.

    ``path`` is the headers' ownership path. A header is kept until a line owned by another tenant
    arrives, and is dropped from then on.
    """
    hop, line_path = path[0], path[1:]

    def upsert_header_verdicts(draft: Draft, batch_df: DataFrame) -> None:
        is_other_tenant = is_owned_by_other_tenant(tenant.name)
        line_verdicts_df = ownership.claims(batch_df, line_path).select(
            column(hop.key),
            F.lit(1).alias("line_count"),
            is_other_tenant.cast("int").alias("foreign_lines"),
            _verdict_expr(is_other_tenant).alias("verdict"),
        )
        aggregations = {"line_count": F.sum, "foreign_lines": F.sum, "verdict": F.min}
        upsert_aggregates(
            draft, VERDICTS_TABLE, hop.key, line_verdicts_df, aggregations
        )

    filtered_df = (
        lines_df.filter(hop.where or "true")
        .filter(column(hop.key).isNotNull())
        .select(column(hop.key), column(line_path[0].column))
    )
    compaction_spec = {VERDICTS_TABLE: hop.key}
    return stream_to_database(
        filtered_df,
        ownership,
        tenant,
        target,
        VERDICTS_TABLE,
        upsert_header_verdicts,
        compaction_spec,
        trigger_interval,
    )


def buffer_until_parents_arrive(
    carver: Carver,
    tenant: Tenant,
    target: str,
    table: str,
    children_df: DataFrame,
    parents_df: DataFrame,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Stream child rows that may arrive before their parent, without treating them as shared.

    A child row is buffered in ``waiting`` until its parent arrives, then either dropped or appended
    to ``table``. ``verdicts`` stores the ``verdict`` and ``row_count`` of every parent key seen in
    either stream. All three tables are updated atomically.
    """
    routes = carver.plan.rule(table).routes
    if (
        len(routes) != 1
        or routes[0].when
        or len(routes[0].path) < 2
        or routes[0].path[0].to_many
    ):
        raise PlanError(
            f"all rows of {table} must take their owner from one parent row"
        )
    hop = routes[0].path[0]
    parent_path = routes[0].path[1:]
    join_key = hop.column

    def resolve_children(draft: Draft, batch_df: DataFrame) -> None:
        candidates_df = batch_df.filter("child IS NOT NULL").select("child.*")
        new_parents_df = batch_df.filter("parent IS NOT NULL").select("parent.*")
        parent_verdicts_df = carver.ownership.claims(
            new_parents_df, parent_path
        ).select(
            column(hop.key).alias(join_key),
            _verdict_expr(is_owned_by_other_tenant(tenant.name)).alias("verdict"),
        )
        verdicts_df = _upsert_verdicts(
            draft, join_key, parent_verdicts_df, candidates_df
        )

        buffer_files = []
        if WAITING_TABLE in draft.manifest.tables:
            buffer_files = find_files_with_keys(
                draft, WAITING_TABLE, join_key, parent_verdicts_df
            )
            candidates_df = candidates_df.unionByName(
                draft.read_files(WAITING_TABLE, buffer_files)
            )
        remaining_df = delete_where(
            lookup_join(candidates_df, verdicts_df, [join_key]),
            F.col(_VERDICT_COL) == DROP,
        )
        with materialized(remaining_df, "remaining") as df:
            # Buffered rows whose key this batch didn't update have a null verdict and stay buffered.
            is_waiting = column(join_key).isNotNull() & ~holds(
                F.col(_VERDICT_COL) == KEEP
            )
            draft.append(
                table,
                carver.rewrite(
                    table, tenant, df.filter(~is_waiting).drop(_VERDICT_COL)
                ),
            )
            draft.replace_files(
                WAITING_TABLE, buffer_files, df.filter(is_waiting).drop(_VERDICT_COL)
            )

    parent_columns = map(column, dict.fromkeys([hop.key, parent_path[0].column]))
    streams = [
        children_df.select(F.struct("*").alias("child")),
        parents_df.filter(hop.where or "true").select(
            F.struct(*parent_columns).alias("parent")
        ),
    ]
    stream_df = union_all(streams, fill=True)
    compaction_spec = {table: None, VERDICTS_TABLE: join_key, WAITING_TABLE: join_key}
    return stream_to_database(
        stream_df,
        carver.ownership,
        tenant,
        target,
        WAITING_TABLE,
        resolve_children,
        compaction_spec,
        trigger_interval,
    )


def _upsert_verdicts(
    draft: Draft, join_key: str, parent_verdicts_df: DataFrame, children_df: DataFrame
) -> DataFrame:
    """Upsert new parent verdicts and child row counts, and return the rewritten verdicts."""
    child_keys_df = children_df.select(column(join_key)).dropna()
    updates = [
        parent_verdicts_df.withColumn("row_count", F.lit(0)),
        child_keys_df.withColumns({"row_count": F.lit(1), "verdict": F.lit(WAIT)}),
    ]
    upsert_aggregates(
        draft,
        VERDICTS_TABLE,
        join_key,
        union_all(updates),
        {"row_count": F.sum, "verdict": F.min},
    )
    return draft.added(VERDICTS_TABLE).select(
        column(join_key), F.col("verdict").alias(_VERDICT_COL)
    )


def _row_count_if(condition: Column) -> Column:
    return F.when(condition, F.col(ROWS)).otherwise(0)


def _verdict_expr(is_other_tenant: Column) -> Column:
    return F.when(is_other_tenant, DROP).otherwise(KEEP)
