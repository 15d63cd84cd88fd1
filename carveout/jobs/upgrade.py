"""Migrate all tenant databases to the schema that the standalone application expects."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carveout.errors import PlanError
from carveout.functions.frames import create_local_df, union_all
from carveout.plans import SplitPlan
from carveout.session import run_concurrently
from carveout.sources.database import Version
from carveout.sources.tenant_databases import TENANT_ID, JointDraft, TenantDatabases

SCHEMA_VERSION = "schema_version"

_OVERVIEW_SCHEMA = (
    f"{TENANT_ID} bigint, tenant string, table_name string, {SCHEMA_VERSION} int, "
    "column_names string"
)


@dataclass(frozen=True)
class TableChange:
    """Column changes, applied in order: derive from Spark SQL expressions, drop, then rename."""

    derive: Mapping[str, str] = field(default_factory=dict)
    rename: Mapping[str, str] = field(default_factory=dict)
    drop: tuple[str, ...] = ()

    def apply(self, table: str, df: DataFrame) -> DataFrame:
        df = df.withColumns({name: F.expr(sql) for name, sql in self.derive.items()})
        if missing := [
            name for name in (*self.rename, *self.drop) if name not in df.columns
        ]:
            raise PlanError(f"table {table} has no column {', '.join(missing)}")
        return df.drop(*self.drop).withColumnsRenamed(dict(self.rename))


@dataclass(frozen=True)
class SchemaUpgrade:
    """A migration from one schema version to the next."""

    change_tables: Mapping[str, TableChange] = field(default_factory=dict)
    drop_tables: tuple[str, ...] = ()


def build_single_tenant_upgrade(plan: SplitPlan) -> SchemaUpgrade:
    """Build an upgrade that drops the tenant table, grant tables and tenant foreign keys."""
    tenant_table = plan.directory.table
    foreign_keys: dict[str, list[str]] = defaultdict(list)
    for reference in plan.references:
        if reference.parent == tenant_table:
            foreign_keys[reference.table].append(reference.column)
    grant_tables = (
        rule.entitlement.grants for rule in plan.rules.values() if rule.entitlement
    )
    changes = {
        table: TableChange(drop=tuple(columns))
        for table, columns in foreign_keys.items()
    }
    return SchemaUpgrade(changes, drop_tables=(tenant_table, *grant_tables))


def upgrade_databases(
    spark: SparkSession, root: str, upgrades: Sequence[SchemaUpgrade]
) -> TenantDatabases:
    """Apply pending upgrades to every database under ``root``.

    Each database records the number of upgrades applied, so ``upgrades`` must be append-only, and
    it is safe to interrupt or repeat a run. Databases at the same version are upgraded together,
    with one job per table. Dropping tables and columns only changes metadata, so other Parquet
    readers still see them; ``hand_over_all`` exports the databases without them.
    """
    databases = TenantDatabases(spark, root)
    outdated: dict[int, dict[int, Version]] = defaultdict(dict)
    for tenant_id, version in databases.published().items():
        if (schema_version := version.facts.get(SCHEMA_VERSION, 0)) < len(upgrades):
            outdated[schema_version][tenant_id] = version
    for schema_version, versions in outdated.items():
        with JointDraft(
            databases, {id_: v.revise() for id_, v in versions.items()}
        ) as txn:
            _apply_upgrades(
                databases, txn, list(versions.values()), upgrades[schema_version:]
            )
            txn.publish(**{SCHEMA_VERSION: len(upgrades)})
    return databases


def get_schema_overview(databases: TenantDatabases) -> DataFrame:
    """Return the schema and size of every table, per ``tenant`` and ``table_name``.

    The other columns are ``schema_version``, ``column_names`` and ``row_count``.
    """
    records, tables_by_schema = [], defaultdict(list)
    for tenant_id, version in databases.require_published().items():
        for table, stored in version.manifest.tables.items():
            tables_by_schema[table, stored.schema.simpleString()].append(
                (version, stored)
            )
            records.append(
                {
                    TENANT_ID: tenant_id,
                    "tenant": version.facts["tenant"],
                    "table_name": table,
                    SCHEMA_VERSION: version.facts.get(SCHEMA_VERSION, 0),
                    "column_names": ", ".join(stored.schema.names),
                }
            )
    tables_df = create_local_df(databases.spark, records, _OVERVIEW_SCHEMA)
    rows_df = union_all(
        databases.scan(stored_tables).select(
            TENANT_ID, F.lit(table).alias("table_name")
        )
        for (table, _), stored_tables in tables_by_schema.items()
    )
    return tables_df.join(
        rows_df.groupBy(rows_df.columns).count(), rows_df.columns, "left"
    ).select(
        *tables_df.drop(TENANT_ID).columns, F.zeroifnull("count").alias("row_count")
    )


def _apply_upgrades(
    databases: TenantDatabases,
    txn: JointDraft,
    versions: Sequence[Version],
    upgrades: Sequence[SchemaUpgrade],
) -> None:
    dropped_tables = {table for upgrade in upgrades for table in upgrade.drop_tables}
    changes: dict[str, list[TableChange]] = defaultdict(list)
    for upgrade in upgrades:
        for table, change in upgrade.change_tables.items():
            changes[table].append(change)

    def migrate_table(table: str) -> None:
        df = databases.scan((version, version.stored(table)) for version in versions)
        for change in changes[table]:
            df = change.apply(table, df)
        if any(change.derive or change.rename for change in changes[table]):
            txn.write(table, df)
        else:
            for draft in txn.drafts.values():
                draft.keep_columns(table, df.columns)

    run_concurrently(databases.spark, migrate_table, changes.keys() - dropped_tables)
    for draft in txn.drafts.values():
        for table in dropped_tables:
            draft.drop(table)
