"""Split a multi-tenant database into one stand-alone database per tenant."""

import argparse
import logging
import sys
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from carveout.errors import CarveoutError, StorageError
from carveout.jobs import copies, retire, upgrade
from carveout.jobs.extract import ROW_COUNTS, extract_tenant, open_source
from carveout.jobs.migrate import migrate_in_place
from carveout.jobs.rehearsal import create_sample_database
from carveout.jobs.split import select_tenants, split_all_tenants, get_split_progress
from carveout.jobs.transfer import transfer_tenant
from carveout.jobs.verify import verify_split
from carveout.operators.audit import row_counts
from carveout.operators.carver import Carver
from carveout.operators.references import ReferenceCheck, discover_references
from carveout.operators.tenants import require_tenants, resolve_targets
from carveout.plans import (
    APPLICATION_PLAN,
    FULL_WAREHOUSE_PLAN,
    WAREHOUSE_PLAN,
    SplitPlan,
)
from carveout.plans.serialization import plan_from_json, plan_to_json
from carveout.session import build_session, tune_shuffle_partitions
from carveout.sources.database import Database
from carveout.sources.files import FileSystem
from carveout.sources.jdbc import SqlDatabase
from carveout.sources.snapshot import load_tables
from carveout.sources.tenant_databases import TenantDatabases

PLANS = {
    "warehouse": WAREHOUSE_PLAN,
    "full-warehouse": FULL_WAREHOUSE_PLAN,
    "application": APPLICATION_PLAN,
}

log = logging.getLogger(__name__)

ParsedArgs = argparse.Namespace
CommandHandler = Callable[[SparkSession, ParsedArgs], DataFrame | None]

OPTIONS = {
    "source": {"help": "the folder to read"},
    "target": {"help": "the folder to write"},
    "source_url": {"help": "the JDBC URL of the database to read"},
    "target_url": {"help": "the JDBC URL of the database to load"},
    "--schemas": {
        "help": "a JSON file of table schemas, if the source is one SQL text"
    },
    "--keep-at": {
        "help": "a folder in which to keep what was loaded, with its reports"
    },
    "--deliver-to": {
        "help": "the folder for the clean copy; by default TARGET-delivery"
    },
    "--tenant": {"required": True, "help": "the tenant's exact name"},
    "--app-name": {
        "required": True,
        "help": "the name of the tenant's new installation",
    },
    "--repair": {
        "action": "store_true",
        "help": "replace broken references by their fallbacks",
    },
    "--strict": {
        "action": "store_true",
        "help": "publish nothing if a reference is broken",
    },
    "--serve": {
        "nargs": 2,
        "action": "append",
        "metavar": ("TENANT", "APP_NAME"),
        "help": "a tenant to serve; may be repeated; by default all that have a type",
    },
    "--root": {
        "required": True,
        "help": "the table to sample, together with its children",
    },
    "--fraction": {
        "type": float,
        "default": 0.1,
        "help": "the share of rows to choose",
    },
}


def _restore(spark: SparkSession, given: ParsedArgs) -> None:
    """Restore a source database from a directory of text dumps or a plain SQL dump."""
    if given.schemas:
        schemas = FileSystem(spark, given.schemas).read_json(given.schemas)
        copies.restore_script(spark, given.source, schemas, given.target)
    else:
        copies.restore_dumps(spark, given.source, given.target)


def _targets(spark: SparkSession, given: ParsedArgs) -> DataFrame:
    """List each tenant with its type, home and eligibility for extraction."""
    return resolve_targets(_open(spark, given).tables, given.plan.directory)


def _references(spark: SparkSession, given: ParsedArgs) -> DataFrame | None:
    """Count null and dangling values in the source for each foreign key in the plan."""
    tables = _open(spark, given).tables
    references = given.plan.references
    return ReferenceCheck(tables, references).profile() if references else None


def _discover(spark: SparkSession, given: ParsedArgs) -> DataFrame:
    """Infer foreign keys from the data and flag those missing from the plan."""
    return discover_references(_open(spark, given).tables, given.plan.references)


def _preview(spark: SparkSession, given: ParsedArgs) -> DataFrame:
    """Count the rows that would be deleted and retained for a tenant (dry run)."""
    carver = _open(spark, given)
    (tenant,) = require_tenants(carver.tables, given.plan, {given.tenant: ""})
    return row_counts(
        carver.tables, {t: carver.surviving(t, tenant) for t in carver.outputs}
    )


def _create_sample(spark: SparkSession, given: ParsedArgs) -> DataFrame:
    """Write a stratified sample of the source that includes every tenant."""
    carver = _open(spark, given)
    sample = create_sample_database(carver, given.root, given.target, given.fraction)
    return row_counts(carver.tables, sample.tables())


def _extract(spark: SparkSession, given: ParsedArgs) -> None:
    """Write one tenant's database."""
    job_args = given.source, given.target, given.tenant, given.app_name
    extract_tenant(
        spark, *job_args, given.plan, repair=given.repair, strict=given.strict
    )


def _export(spark: SparkSession, given: ParsedArgs) -> None:
    """Export one tenant's database as a PostgreSQL script."""
    job_args = given.source, given.target, given.tenant, given.app_name
    copies.export_script(spark, *job_args, given.plan, given.repair)


def _split(spark: SparkSession, given: ParsedArgs) -> DataFrame:
    """Write every tenant's database, or resume an interrupted split."""
    result = split_all_tenants(
        spark, given.source, given.target, given.serve, given.plan
    )
    return get_split_progress(result.databases)


def _migrate(spark: SparkSession, given: ParsedArgs) -> DataFrame:
    """Migrate a copy of the source to a single tenant, restoring the copy first if needed."""
    carver = _open(spark, given)
    (tenant,) = require_tenants(
        carver.tables, given.plan, {given.tenant: given.app_name}
    )
    if not Database(spark, given.target).latest():
        copies.restore_copy(
            spark, {t: carver.tables[t] for t in carver.outputs}, given.target
        )
    counts_df = migrate_in_place(carver, tenant, given.target, _delivery(given))
    log.warning(
        "hand over %s; %s still holds other tenants' rows",
        _delivery(given),
        given.target,
    )
    return counts_df


def _transfer(spark: SparkSession, given: ParsedArgs) -> DataFrame:
    """Load one tenant from a frozen relational database into the empty tables of another."""
    source = SqlDatabase(spark, given.source_url)
    target = SqlDatabase(spark, given.target_url)
    job_args = source, target, given.tenant, given.app_name
    result = transfer_tenant(
        *job_args, given.plan, repair=given.repair, keep_at=given.keep_at
    )
    return result.report(ROW_COUNTS)


def _verify(spark: SparkSession, given: ParsedArgs) -> None:
    """Verify the tenant databases of a split against the source."""
    results_df = verify_split(_open(spark, given), TenantDatabases(spark, given.target))
    if failures := sorted(results_df.filter("NOT intact").collect()):
        messages = (
            f"{row.table_name} of {row.tenant!r} {'is missing' if row.missing else 'differs'}"
            for row in failures
        )
        raise StorageError(f"the split doesn't match the source: {', '.join(messages)}")
    print("all databases match the source")


def _upgrade(spark: SparkSession, given: ParsedArgs) -> DataFrame:
    """Drop the emptied multi-tenant tables and cleared columns from each tenant database."""
    steps = [upgrade.build_single_tenant_upgrade(given.plan)]
    upgraded = upgrade.upgrade_databases(spark, given.target, steps)
    return upgrade.get_schema_overview(copies.hand_over_all(upgraded, _delivery(given)))


def _copy_latest_version(spark: SparkSession, given: ParsedArgs) -> None:
    """Copy the latest version of a database without its history."""
    copies.hand_over(spark, given.source, given.target)


def _dump(spark: SparkSession, given: ParsedArgs) -> None:
    """Write a database as text dumps in PostgreSQL COPY format."""
    copies.write_dumps(spark, load_tables(spark, given.source), given.target)


def _archive(spark: SparkSession, given: ParsedArgs) -> DataFrame:
    """Archive the rows that are not delivered to any selected tenant."""
    carver = _open(spark, given)
    tenants, _ = select_tenants(carver, given.serve)
    archived = retire.archive_undelivered(carver, tenants, given.target).tables()
    return row_counts(archived, archived).selectExpr(
        "table_name", "rows_left AS rows_archived"
    )


def _retire(spark: SparkSession, given: ParsedArgs) -> DataFrame:
    """Write a copy of the shared database that excludes a migrated tenant."""
    return retire.retire_tenant(_open(spark, given), given.tenant, given.target).report(
        ROW_COUNTS
    )


COMMANDS: dict[str, tuple[CommandHandler, Sequence[str]]] = {
    "restore": (_restore, ["source", "target", "--schemas"]),
    "targets": (_targets, ["source"]),
    "references": (_references, ["source"]),
    "discover": (_discover, ["source"]),
    "preview": (_preview, ["source", "--tenant"]),
    "rehearse": (_create_sample, ["source", "target", "--root", "--fraction"]),
    "extract": (
        _extract,
        ["source", "target", "--tenant", "--app-name", "--repair", "--strict"],
    ),
    "export": (_export, ["source", "target", "--tenant", "--app-name", "--repair"]),
    "split": (_split, ["source", "target", "--serve"]),
    "migrate": (
        _migrate,
        ["source", "target", "--tenant", "--app-name", "--deliver-to"],
    ),
    "transfer": (
        _transfer,
        ["source_url", "target_url", "--tenant", "--app-name", "--repair", "--keep-at"],
    ),
    "verify": (_verify, ["source", "target"]),
    "upgrade": (_upgrade, ["target", "--deliver-to"]),
    "hand-over": (_copy_latest_version, ["source", "target"]),
    "dump": (_dump, ["source", "target"]),
    "archive": (_archive, ["source", "target", "--serve"]),
    "retire": (_retire, ["source", "target", "--tenant"]),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    if args.command == "plan":
        print(plan_to_json(args.plan))
        return 0
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("carveout").setLevel(logging.INFO)
    spark, (handler, _) = build_session(), COMMANDS[args.command]
    if "source" in args:
        tune_shuffle_partitions(spark, FileSystem(spark, args.source).size(args.source))
    try:
        report_df = handler(spark, args)
    except CarveoutError as error:
        print(f"carveout: {error}", file=sys.stderr)
        return 1
    if report_df is not None:
        print(*report_df.columns, sep="\t")
        for row in report_df.orderBy(report_df.columns).toLocalIterator():
            print(*("" if value is None else value for value in row), sep="\t")
    return 0


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--plan",
        type=_load_plan,
        default="warehouse",
        help=f"{', '.join(PLANS)} or a JSON file",
    )
    parser = argparse.ArgumentParser(prog="carveout", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    commands.add_parser(
        "plan", parents=[common], help="Print a plan as JSON, to start one's own."
    )
    for name, (handler, options) in COMMANDS.items():
        subparser = commands.add_parser(name, parents=[common], help=handler.__doc__)
        for option in options:
            subparser.add_argument(option, **OPTIONS[option])
    return parser


def _load_plan(name_or_path: str) -> SplitPlan:
    try:
        return PLANS.get(name_or_path) or plan_from_json(
            Path(name_or_path).read_text("utf-8")
        )
    except (OSError, CarveoutError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _open(spark: SparkSession, given: ParsedArgs) -> Carver:
    return open_source(spark, given.source, given.plan)


def _delivery(given: ParsedArgs) -> str:
    return given.deliver_to or f"{given.target.rstrip('/')}-delivery"
