"""Row counts and profiles for auditing a snapshot and the rows that a split deletes from it."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carveout.functions.columns import column, truncate_to_month, sum_where
from carveout.functions.frames import Tables, create_local_df, union_all
from carveout.operators.carver import Carver
from carveout.operators.joins import lookup_join
from carveout.operators.ownership import ROWS, split_by_route, is_owned_by_other_tenant
from carveout.plans.model import Path

_REASON = "__reason"
_FOUND = "__found"


def row_counts(before: Tables, after: Tables) -> DataFrame:
    """Return ``table_name``, ``rows_deleted`` and ``rows_left`` for each table in ``after``."""
    return _reconcile_row_counts(
        [_source_row_markers(before, after), _select_row_markers(after, "rows_left")]
    )


def row_counts_by(
    before: Tables, after: Tables, by: str, values: Sequence[int]
) -> DataFrame:
    """Return ``row_counts`` for each of ``values`` in column ``by`` of ``after``, including zeros."""
    totals = (
        _source_row_markers(before, after)
        .groupBy("table_name")
        .agg(F.sum("read").alias("read"))
    )
    totals_per_value = totals.withColumn(
        by, F.explode(F.lit(list(values)).cast("array<bigint>"))
    )
    return _reconcile_row_counts(
        [totals_per_value, _select_row_markers(after, "rows_left", by)], by
    )


def count_rows_per_month(
    tables: Tables, time_col: str, month_col: str = "month"
) -> DataFrame:
    """Count rows per calendar month of ``time_col``, with one count column named for each table."""
    months = union_all(
        df.select(
            truncate_to_month(column(time_col)).alias(month_col),
            F.lit(name).alias("frame"),
        )
        for name, df in tables.items()
    )
    return months.groupBy(month_col).agg(
        *(F.count_if(F.col("frame") == n).alias(n) for n in tables)
    )


def preview(
    carver: Carver, tenant: str, tables: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Count rows owned by other tenants, per table and group, without materializing the split."""
    is_other_tenant = is_owned_by_other_tenant(tenant)
    return (
        union_all(
            carver.tally(t, by).withColumn("table_name", F.lit(t)) for t in tables
        )
        .groupBy("table_name", *by)
        .agg(
            sum_where(is_other_tenant, ROWS).alias("rows_deleted"),
            sum_where(~is_other_tenant, ROWS).alias("rows_left"),
        )
    )


def count_unowned_rows(
    carver: Carver, table_aliases: Mapping[str, str] | None = None
) -> DataFrame:
    """Return the ``row_count`` with a broken ownership path, per ``table_name`` and ``reason``.

    The reason is the first failure on the path: ``null_<parent>``, ``dangling_<parent>`` or, at the
    tenant table, ``unnamed_<parent>``. ``table_aliases`` overrides the table names used in it. Rows
    that derive their owner from child rows have no single first failure and are excluded.
    """
    route_counts = []
    for table in carver.outputs:
        for path, df in split_by_route(
            carver.tables[table], carver.plan.rule(table).routes
        ):
            if path and not any(hop.to_many for hop in path):
                key_counts = df.groupBy(column(path[0].column)).agg(
                    F.count("*").alias(ROWS)
                )
                with_reason = _with_unowned_reason(
                    key_counts, carver, path, table_aliases or {}, sample=False
                )
                route_counts.append(
                    with_reason.select(F.lit(table).alias("table_name"), _REASON, ROWS)
                )
    return (
        union_all(route_counts)
        .dropna()
        .groupBy("table_name", F.col(_REASON).alias("reason"))
        .agg(F.sum(ROWS).alias("row_count"))
    )


def profile_tables(tables: Tables) -> DataFrame:
    """Return each column's position, type, row count and null count, scanning each table once."""
    return union_all(_profile_table(name, df) for name, df in tables.items())


def _with_unowned_reason(
    df: DataFrame,
    carver: Carver,
    path: Path,
    table_aliases: Mapping[str, str],
    sample: bool = True,
) -> DataFrame:
    hop, remaining_path = path[0], path[1:]
    parent_alias = table_aliases.get(hop.table, hop.table)
    parents = carver.tables[hop.table].filter(hop.where or "true")
    if remaining_path:
        parents = _with_unowned_reason(parents, carver, remaining_path, table_aliases)
    else:
        is_unnamed = column(carver.plan.directory.name).isNull()
        parents = parents.withColumn(
            _REASON, F.when(is_unnamed, f"unnamed_{parent_alias}")
        )
    parents = parents.select(column(hop.key), _REASON, F.lit(True).alias(_FOUND))
    reason = (
        F.when(column(hop.column).isNull(), f"null_{parent_alias}")
        .when(F.col(_FOUND).isNull(), f"dangling_{parent_alias}")
        .otherwise(F.col(_REASON))
    )
    joined = lookup_join(df, parents, {hop.column: hop.key}, sample=sample)
    return joined.withColumn(_REASON, reason).drop(_FOUND)


def _profile_table(table: str, df: DataFrame) -> DataFrame:
    column_stats = [
        F.struct(
            F.lit(table).alias("table_name"),
            F.lit(field.name).alias("column_name"),
            F.lit(position).alias("column_position"),
            F.lit(field.dataType.simpleString()).alias("data_type"),
            F.count("*").alias("row_count"),
            (F.count("*") - F.count(column(field.name))).alias("null_count"),
        )
        for position, field in enumerate(df.schema, start=1)
    ]
    return df.agg(F.array(column_stats).alias("entries")).select(F.inline("entries"))


def _select_row_markers(tables: Tables, marker_col: str, *by: str) -> DataFrame:
    """Select a literal 1 per row. No data columns are needed, so only Parquet footers are read."""
    return union_all(
        df.select(*by, F.lit(table).alias("table_name"), F.lit(1).alias(marker_col))
        for table, df in tables.items()
    )


def _source_row_markers(before: Tables, after: Tables) -> DataFrame:
    markers = _select_row_markers({table: before[table] for table in after}, "read")
    placeholder_rows = ({"table_name": table} for table in after)
    return union_all(
        [
            markers,
            create_local_df(
                markers.sparkSession, placeholder_rows, "table_name string"
            ),
        ],
        True,
    )


def _reconcile_row_counts(dfs: Sequence[DataFrame], *by: str) -> DataFrame:
    rows_read = F.zeroifnull(F.sum("read"))
    rows_left = F.zeroifnull(F.sum("rows_left"))
    return (
        union_all(dfs, fill=True)
        .groupBy(*by, "table_name")
        .agg(
            (rows_read - rows_left).alias("rows_deleted"), rows_left.alias("rows_left")
        )
    )
