"""Validation of a plan against the source schemas, before any data is read."""

from collections.abc import Iterable, Iterator

from pyspark.errors import AnalysisException

from carveout.errors import PlanError
from carveout.functions.columns import is_integral
from carveout.functions.frames import Tables
from carveout.plans.model import Directory, Path, SplitPlan, TableRule, TenantValue


def validate(plan: SplitPlan, tables: Tables) -> None:
    """Validate the plan against the table schemas, reporting failures in one ``PlanError``."""
    _raise_if_errors(
        f"table {name} is missing" for name in plan.inputs if name not in tables
    )
    errors = list(_check_directory(plan.directory, tables))
    for table, rule in plan.rules.items():
        errors += _check_rule(table, rule, plan.directory, tables)
    for reference in plan.references:
        errors += _check_columns_exist(
            tables, reference.table, reference.column, reference.scope
        )
        errors += _check_columns_exist(
            tables, reference.parent, reference.key, reference.scope
        )
    _raise_if_errors(errors)


def _raise_if_errors(errors: Iterable[str]) -> None:
    errors = list(dict.fromkeys(errors))
    if errors:
        raise PlanError("the plan does not fit the source: " + "; ".join(errors))


def _check_directory(directory: Directory, tables: Tables) -> Iterator[str]:
    yield from _check_columns_exist(
        tables, directory.table, directory.id, directory.name, directory.type
    )
    yield from _check_integral_column(tables, directory.table, directory.id)
    if home := directory.home:
        yield from _check_columns_exist(tables, home.table, home.id, home.tenant_column)
        yield from _check_integral_column(tables, home.table, home.id)
        yield from _check_conditions(tables, home.table, home.where)


def _check_rule(
    table: str, rule: TableRule, directory: Directory, tables: Tables
) -> Iterator[str]:
    yield from _check_conditions(tables, table, rule.spare, rule.junk)
    for step in (*rule.routes, *rule.reassign):
        yield from _check_conditions(tables, table, step.when)
        yield from _check_path(table, step.path, directory, tables)
    if any(route.when is None for route in rule.routes[:-1]):
        yield f"only the last route of {table} may lack a condition"
    for assign in rule.assign:
        yield from _check_columns_exist(tables, table, assign.column)
        yield from _check_conditions(tables, table, assign.when)
        if assign.value is TenantValue.HOME and not directory.home:
            yield f"{table}.{assign.column} is set to the tenant's home, but none is defined"
    if entitlement := rule.entitlement:
        yield from _check_columns_exist(tables, table, *entitlement.keys)
        yield from _check_columns_exist(
            tables,
            entitlement.grants,
            *entitlement.keys.values(),
            entitlement.type_column,
        )
        if not directory.type:
            yield f"{table} is given out by tenant type, but the directory has no type column"
        if rule.routes:
            yield f"{table} can't both have an owner and be given out by tenant type"


def _check_path(
    start_table: str, path: Path, directory: Directory, tables: Tables
) -> Iterator[str]:
    table = start_table
    for hop in path:
        yield from _check_columns_exist(tables, table, hop.column)
        yield from _check_columns_exist(tables, hop.table, hop.key)
        yield from _check_conditions(tables, hop.table, hop.where)
        table = hop.table
    if not path or table != directory.table:
        yield f"a path from {start_table} does not lead to {directory.table}"


def _check_columns_exist(
    tables: Tables, table: str, *columns: str | None
) -> Iterator[str]:
    for column in columns:
        if column is not None and column not in tables[table].columns:
            yield f"column {table}.{column} is missing"


def _check_integral_column(tables: Tables, table: str, column: str) -> Iterator[str]:
    if column in tables[table].columns and not is_integral(tables[table], column):
        yield f"column {table}.{column} must hold whole numbers"


def _check_conditions(
    tables: Tables, table: str, *conditions: str | None
) -> Iterator[str]:
    for condition in filter(None, conditions):
        try:
            tables[table].filter(condition)
        except AnalysisException as error:
            yield f"condition {condition!r} can't be applied to {table} ({error.getCondition()})"
