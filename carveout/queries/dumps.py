"""Plain-text dump of a tenant's database, for servers that the job can't connect to."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carveout.functions.frames import union_all
from carveout.jobs.copies import export_script
from carveout.queries.common import APP_NAME, named, load_tables_and_plan
from carveout.sources.scratch import create_scratch_folder
from carveout.sources.script import find_blocks
from carveout.sources.snapshot import Source


def export_tenant_dump(
    spark: SparkSession,
    source: Source,
    tenant: str | None = None,
    target: str | None = None,
    app_name: str | None = None,
) -> DataFrame:
    """Write the tenant's tables as a plain-text dump and read back each table's data lines."""
    tables, plan = load_tables_and_plan(spark, source, target)
    tenant_and_app_names = named(tenant, target), named(app_name, target, APP_NAME)
    dump_folder = target or f"{create_scratch_folder(spark, 'output')}/dump"
    export_script(spark, tables, dump_folder, *tenant_and_app_names, plan)
    return union_all(
        block.lines.select(F.lit(block.table).alias("table_name"), "line")
        for block in find_blocks(spark, dump_folder)
    )
