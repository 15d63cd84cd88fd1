"""Count the foreign key references broken by a split, for all tenants at once."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carveout.functions.columns import column, is_integral
from carveout.functions.frames import Tables, union_all
from carveout.operators.carver import Carver
from carveout.operators.fanout import TENANT, fan_out
from carveout.operators.joins import fits_broadcast
from carveout.operators.ownership import EVERYONE, KEY, OWNER, SEVERAL, OwnerIndex
from carveout.operators.references import ReferenceCheck
from carveout.operators.tenants import Tenant
from carveout.plans.model import Reference
from carveout.session import run_concurrently
from carveout.sources.scratch import materialize_counting


def count_broken_references_by_tenant(
    carver: Carver, tenants: Sequence[Tenant], output_tables: Tables, tenant_col: str
) -> DataFrame:
    """Return ``broken_rows`` and ``broken_ids`` per tenant id (``tenant_col``) and ``ref_column``.

    ``output_tables`` holds all tenants' rows, identified by ``tenant_col``. References to small
    parent tables are checked there without a shuffle. References to large ones are checked in the
    source, before shared rows are replicated, and only the aggregated counts are fanned out.
    """
    references = carver.plan.references
    source_refs = [
        ref for ref in references if _can_check_in_source(carver, ref, output_tables)
    ]
    reports = []
    if source_refs:
        is_ambiguous = F.col("holder") == SEVERAL
        candidates_df, ambiguous_count = materialize_counting(
            _count_candidate_broken_references(carver, source_refs),
            "suspects",
            is_ambiguous,
        )
        # A key duplicated across owners has an ambiguous holder, so check the output instead.
        if ambiguous_count:
            source_refs = []
        else:
            reports.append(_fan_out_counts(candidates_df, tenants, tenant_col))
    if output_refs := [ref for ref in references if ref not in source_refs]:
        reports.append(
            ReferenceCheck(output_tables, output_refs, [tenant_col]).broken()
        )
    return union_all(reports)


def _can_check_in_source(carver: Carver, ref: Reference, output_tables: Tables) -> bool:
    """Return whether the parent is large and both keys are unmodified integers routed by owner."""

    def is_passthrough_id(table: str, col_name: str) -> bool:
        rule = carver.plan.rule(table)
        is_unchanged = not rule.entitlement and col_name not in rule.rewritten_columns
        return is_unchanged and is_integral(carver.tables[table], col_name)

    is_eligible = (
        not ref.scope
        and is_passthrough_id(ref.table, ref.column)
        and is_passthrough_id(ref.parent, ref.key)
    )
    return is_eligible and not fits_broadcast(
        output_tables[ref.parent].select(column(ref.key))
    )


def _count_candidate_broken_references(
    carver: Carver, references: Sequence[Reference]
) -> DataFrame:
    """Count the child rows whose ``receiver`` may differ from the parent row's ``holder``."""

    def build_holder_index(parent_key: tuple[str, str]) -> OwnerIndex:
        table, key = parent_key
        holder = F.coalesce(OWNER, F.lit(EVERYONE)).alias(OWNER)
        keys_df = carver.receivers(table).select(column(key).alias(KEY), holder)
        return carver.ownership.index(keys_df)

    parent_keys = list(dict.fromkeys((ref.parent, ref.key) for ref in references))
    indexes = dict(
        zip(
            parent_keys, run_concurrently(carver.spark, build_holder_index, parent_keys)
        )
    )
    ref_dfs = []
    for ref in references:
        index = indexes[ref.parent, ref.key]
        child_df = carver.receivers(ref.table).select(
            column(ref.column).cast("bigint").alias("key"),
            F.col(OWNER).alias("receiver"),
            F.lit(1).alias("row_count"),
        )
        child_df = child_df.dropna(subset="key")
        with_holder_df = index.attach(
            child_df if index.is_small else _sum_row_counts(child_df),
            "key",
            "holder",
            False,
        )
        ref_dfs.append(with_holder_df.withColumn("ref_column", F.lit(ref.name)))
    is_intact = (F.col("holder") == EVERYONE) | (F.col("holder") == F.col("receiver"))
    return _sum_row_counts(union_all(ref_dfs).filter(~is_intact.eqNullSafe(True)))


def _fan_out_counts(
    candidates_df: DataFrame, tenants: Sequence[Tenant], tenant_col: str
) -> DataFrame:
    """Aggregate by receiver and holder, then fan the small result out to the tenants.

    A key referenced by a shared row already counts for every tenant, so it is not counted again for
    the other rows that reference it.
    """
    is_shared = F.col("receiver").isNull()
    should_count_key = is_shared | ~F.bool_or(is_shared).over(
        Window.partitionBy("ref_column", "key")
    )
    totals_df = (
        candidates_df.withColumn("counts", should_count_key)
        .groupBy("ref_column", "receiver", "holder")
        .agg(F.sum("row_count").alias("rows"), F.count_if("counts").alias("ids"))
    )
    return (
        fan_out(totals_df, F.col("receiver"), tenants, by="name")
        .filter(~F.col("holder").eqNullSafe(F.col(TENANT)["name"]))
        .groupBy(F.col(TENANT)["id"].alias(tenant_col), "ref_column")
        .agg(F.sum("rows").alias("broken_rows"), F.sum("ids").alias("broken_ids"))
    )


def _sum_row_counts(df: DataFrame) -> DataFrame:
    return df.groupBy(df.drop("row_count").columns).agg(
        F.sum("row_count").alias("row_count")
    )
