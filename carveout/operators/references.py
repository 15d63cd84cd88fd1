"""Detect and repair broken foreign keys, since Spark does not enforce referential integrity."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carveout.functions.columns import column, is_integral, sum_where
from carveout.functions.frames import Tables, union_all
from carveout.operators.joins import Sample
from carveout.operators.ownership import ROWS
from carveout.operators.packing import KeySet
from carveout.operators.rewrite import set_constant
from carveout.plans.model import Reference

_FOUND_COL = "__found"
_BROKEN_COL = "__broken"


class _ParentKey(NamedTuple):
    """A parent key, which several references may share."""

    table: str
    key: str
    scope: str | None


class ReferenceCheck:
    """Checks the referential integrity of many foreign keys in one job.

    Each child table is scanned once, and all foreign key values are matched against all parent keys
    in a single join. If that join requires a shuffle, values are pre-aggregated to avoid skew from
    hot keys.

    Args:
        tables: Parent and child tables. A child may be pre-aggregated, with counts in ``ROWS``.
        by: Columns present in every table that must also match, such as the tenant.
    """

    def __init__(
        self, tables: Tables, references: Sequence[Reference], by: Sequence[str] = ()
    ):
        self._tables = tables
        self._references = list(references)
        self._by = list(by)
        self._targets = list(dict.fromkeys(map(_get_parent_key, references)))
        all_integral = all(
            is_integral(tables[r.table], r.column)
            and is_integral(tables[r.parent], r.key)
            for r in references
        )
        self._key_type = "bigint" if all_integral else "string"

    def missing_keys(self, source_tables: Tables | None = None) -> DataFrame:
        """Return one row per ``ref_column`` and ``missing_id``, with its ``row_count``.

        If the original ``source_tables`` are given, a ``cause`` column shows whether the parent was
        ``removed`` or the reference was already ``dangling`` in the source.
        """
        resolved_df = self._resolved(self._uses().dropna(subset="key"))
        missing_df = _sum_row_counts(
            resolved_df.filter(~F.col(_FOUND_COL)).drop(_FOUND_COL)
        )
        columns = [
            *self._by,
            self._name(),
            F.col("key").alias("missing_id"),
            "row_count",
        ]
        if source_tables is None:
            return missing_df.select(columns)
        cause = (
            F.when(F.col(_FOUND_COL), "removed").otherwise("dangling").alias("cause")
        )
        return (
            self._parents(source_tables)
            .mark(missing_df, "key", _FOUND_COL, False)
            .select(*columns, cause)
        )

    def broken(self) -> DataFrame:
        """Return ``broken_rows`` and ``broken_ids`` counts for each ``ref_column`` with violations."""
        return (
            self.missing_keys()
            .groupBy(*self._by, "ref_column")
            .agg(
                F.sum("row_count").alias("broken_rows"),
                F.count("*").alias("broken_ids"),
            )
        )

    def profile(self) -> DataFrame:
        """Count total, null and dangling rows and dangling IDs per reference, including zeros."""
        resolved_df = self._resolved(self._uses())
        reference_ids_df = resolved_df.sparkSession.range(
            0, len(self._references), numPartitions=1
        )
        is_dangling = F.col("key").isNotNull() & ~F.col(_FOUND_COL)
        return (
            union_all(
                [
                    resolved_df,
                    reference_ids_df.select(F.col("id").cast("int").alias("reference")),
                ],
                True,
            )
            .groupBy("reference")
            .agg(
                F.zeroifnull(F.sum("row_count")).alias("row_count"),
                sum_where(F.col("key").isNull(), "row_count").alias("null_rows"),
                sum_where(is_dangling, "row_count").alias("dangling_rows"),
                F.count_distinct(F.when(is_dangling, F.col("key"))).alias(
                    "dangling_ids"
                ),
            )
            .select(
                self._name(), "row_count", "null_rows", "dangling_rows", "dangling_ids"
            )
        )

    def _name(self) -> Column:
        names = F.lit([reference.name for reference in self._references])
        return names[F.col("reference")].alias("ref_column")

    def _key_fields(self, parent_key: _ParentKey, key_col: str) -> list[Column]:
        """Build the composite join key: the key value, the parent key's index and any scope."""
        fields = [
            column(key_col).cast(self._key_type).alias("key"),
            F.lit(self._targets.index(parent_key)).alias("target"),
        ]
        if any(reference.scope for reference in self._references):
            scope = (
                column(parent_key.scope).cast("string")
                if parent_key.scope
                else F.lit("")
            )
            fields.append(scope.alias("scope"))
        return fields

    def _uses(self) -> DataFrame:
        """Unpivot foreign keys to one row per child row and ``reference``, with its ``row_count``."""
        structs_by_table: dict[str, list[Column]] = {}
        for reference_id, reference in enumerate(self._references):
            fields = self._key_fields(_get_parent_key(reference), reference.column)
            key_struct = F.struct(*fields, F.lit(reference_id).alias("reference"))
            structs_by_table.setdefault(reference.table, []).append(key_struct)
        unpivoted_dfs = []
        for table, structs in structs_by_table.items():
            df = self._tables[table]
            row_count = (F.col(ROWS) if ROWS in df.columns else F.lit(1)).alias(
                "row_count"
            )
            unpivoted_dfs.append(
                df.select(F.inline(F.array(structs)), *self._by, row_count)
            )
        return union_all(unpivoted_dfs)

    def _parents(self, tables: Tables) -> KeySet:
        key_dfs = (
            tables[parent_key.table].select(
                *self._key_fields(parent_key, parent_key.key), *self._by
            )
            for parent_key in self._targets
        )
        return KeySet(union_all(key_dfs))

    def _resolved(self, child_keys_df: DataFrame) -> DataFrame:
        """Flag whether each child key has a parent. ``row_count`` is a partial aggregate."""
        parent_keys = self._parents(self._tables)
        counts_df = (
            child_keys_df if parent_keys.is_small else _sum_row_counts(child_keys_df)
        )
        return parent_keys.mark(counts_df, "key", _FOUND_COL, sample=False)


def discover_references(
    tables: Tables,
    declared: Sequence[Reference],
    key_col: str = "id",
    min_match_ratio: float = 0.5,
) -> DataFrame:
    """Infer candidate foreign keys: integer columns whose values mostly match some table's keys.

    A table without a rule is copied to every tenant, so any candidate that isn't ``declared``
    should be reviewed: it may be an ownership path missing from the plan. Returns one row per
    ``ref_column`` and ``parent`` where ``matched_values`` is at least ``min_match_ratio`` of
    ``distinct_values``.
    """

    def select_labeled_values(table: str, col_name: str) -> DataFrame:
        label_col, label = (
            ("parent", table)
            if col_name == key_col
            else ("ref_column", f"{table}.{col_name}")
        )
        value = column(col_name).cast("bigint").alias("value")
        return tables[table].select(value, F.lit(label).alias(label_col)).dropna()

    integer_cols = [
        (t, c) for t, df in tables.items() for c in df.columns if is_integral(df, c)
    ]
    # This stays small: each value occurs in few columns, and few column combinations are distinct.
    cooccurrence_df = (
        union_all(
            (select_labeled_values(table, name) for table, name in integer_cols),
            fill=True,
        )
        .distinct()
        .groupBy("value")
        .agg(
            *(
                F.sort_array(F.collect_set(name)).alias(name)
                for name in ("ref_column", "parent")
            )
        )
        .groupBy("ref_column", "parent")
        .count()
        .withColumn("ref_column", F.explode("ref_column"))
    )
    distinct_values = F.sum("count").over(Window.partitionBy("ref_column"))
    declared_pairs = [f"{reference.name} {reference.parent}" for reference in declared]
    return (
        cooccurrence_df.withColumn("distinct_values", distinct_values)
        .withColumn("parent", F.explode("parent"))
        .groupBy("ref_column", "parent", "distinct_values")
        .agg(F.sum("count").alias("matched_values"))
        .filter(F.col("matched_values") >= min_match_ratio * F.col("distinct_values"))
        .withColumn(
            "declared", F.concat_ws(" ", "ref_column", "parent").isin(declared_pairs)
        )
    )


def flag_broken_references(
    df: DataFrame,
    reference: Reference,
    parent_df: DataFrame,
    flag_col: str,
    sample: Sample = True,
) -> DataFrame:
    """Add ``flag_col``, true where the foreign key is non-null and has no match in ``parent_df``."""
    return _with_broken_flag(
        df,
        reference.column,
        _build_key_set(parent_df, _get_parent_key(reference)),
        flag_col,
        sample,
    )


def repair_references(
    tables: Tables,
    references: Sequence[Reference],
    source_tables: Tables | None = None,
    count_as: str | None = None,
) -> dict[str, DataFrame]:
    """Replace each broken foreign key with its reference's fallback value. No rows are dropped.

    Args:
        source_tables: The stored tables that ``tables`` derive from, which are cheaper to sample.
        count_as: Name of a column to add to each table, counting the values changed in each row.
    """
    source_tables = source_tables or tables
    repaired_tables = dict(tables)
    if count_as:
        repaired_tables = {
            table: df.withColumn(count_as, F.lit(0)) for table, df in tables.items()
        }
    key_sets = {
        k: _build_key_set(tables[k.table], k)
        for k in dict.fromkeys(map(_get_parent_key, references))
    }
    for reference in references:
        df, parent_keys = (
            repaired_tables[reference.table],
            key_sets[_get_parent_key(reference)],
        )
        df = _with_broken_flag(
            df,
            reference.column,
            parent_keys,
            _BROKEN_COL,
            source_tables[reference.table],
        )
        if count_as:
            is_changed = F.col(_BROKEN_COL) & ~column(reference.column).eqNullSafe(
                reference.fallback
            )
            df = df.withColumn(count_as, F.col(count_as) + is_changed.cast("int"))
        fallback = {reference.column: reference.fallback}
        repaired_tables[reference.table] = set_constant(
            df, fallback, F.col(_BROKEN_COL)
        ).drop(_BROKEN_COL)
    return repaired_tables


def _sum_row_counts(df: DataFrame) -> DataFrame:
    return df.groupBy(df.drop("row_count").columns).agg(
        F.sum("row_count").alias("row_count")
    )


def _with_broken_flag(
    df: DataFrame, join_key: str, parent_keys: KeySet, flag_col: str, sample: Sample
) -> DataFrame:
    is_broken = column(join_key).isNotNull() & ~F.col(flag_col)
    return parent_keys.mark(df, join_key, flag_col, sample).withColumn(
        flag_col, is_broken
    )


def _build_key_set(parent_df: DataFrame, parent_key: _ParentKey) -> KeySet:
    return KeySet(
        parent_df.select(*map(column, filter(None, [parent_key.key, parent_key.scope])))
    )


def _get_parent_key(reference: Reference) -> _ParentKey:
    return _ParentKey(reference.parent, reference.key, reference.scope)
