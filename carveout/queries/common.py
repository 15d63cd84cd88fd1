"""Shared helpers for the predefined queries: the example tenant and source loaders.

By default a query is a trial run: it uses the example tenant and writes only to scratch storage.
Callers that pass a ``target`` must also specify the tenant.
"""

from pyspark.sql import SparkSession

from carveout.errors import TenantError
from carveout.functions.frames import Tables
from carveout.jobs.extract import open_source
from carveout.operators.carver import Carver
from carveout.operators.ownership import Ownership
from carveout.plans import WAREHOUSE_PLAN, SplitPlan, warehouse
from carveout.sources.scratch import create_scratch_folder
from carveout.sources.snapshot import Source, load_tables

TENANT = "Velmora"
APP_NAME = "velmora_app"

SELECTION_PLAN = WAREHOUSE_PLAN.without_rewrites()


def build_extraction_carver(
    spark: SparkSession, source: Source, *tables: str
) -> Carver:
    """Build a ``Carver`` that filters and transforms the given tables for a tenant."""
    return open_source(spark, source, WAREHOUSE_PLAN.only(*tables))


def build_selection_carver(spark: SparkSession, source: Source, *tables: str) -> Carver:
    """Build a ``Carver`` that assigns the given tables' rows to tenants without modifying them."""
    return open_source(spark, source, SELECTION_PLAN.only(*tables))


def load_ownership(spark: SparkSession, source: Source, *tables: str) -> Ownership:
    """Load franchises, departments and the given tables into a resolver for ad hoc join paths."""
    loaded_tables = load_tables(spark, source, ("franchise", "departments", *tables))
    return Ownership(loaded_tables, WAREHOUSE_PLAN.directory)


def load_tables_and_plan(
    spark: SparkSession, source: Source, target: str | None
) -> tuple[Tables, SplitPlan]:
    """Return all source tables and the matching plan. Trial runs load only the core tables."""
    tables = load_tables(spark, source, None if target else WAREHOUSE_PLAN.inputs)
    return tables, warehouse.select_plan(tables)


def named(value: str | None, target: str | None, default: str = TENANT) -> str:
    """Resolve the tenant or app name. The default applies only when there is no ``target``."""
    if value is None and target is not None:
        raise TenantError(
            f"say for whom {target} is to be written; {default!r} is only an example"
        )
    return default if value is None else value


def resolve_output_folder(spark: SparkSession, target: str | None) -> str:
    return target or create_scratch_folder(spark, "output")
