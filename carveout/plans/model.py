"""Data model for declaring a split plan.

A plan is plain data. It defines which tenant owns each table's rows and how the rows a tenant
receives are transformed. Conditions are Spark SQL expressions over the columns of a single table.
"""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field, replace
from enum import Enum

from carveout.errors import PlanError

Literal = str | int | float | bool | None


@dataclass(frozen=True)
class Hop:
    """One join in an ownership path, matching ``column`` to ``key`` in ``table``.

    ``key`` must be unique in ``table`` unless ``to_many`` is set, as in a join from a header to
    its lines. ``where`` filters the rows of ``table`` that take part in the join.
    """

    column: str
    table: str
    key: str = "id"
    where: str | None = None
    to_many: bool = False


Path = tuple[Hop, ...]


@dataclass(frozen=True)
class Route:
    """A join path to the tenant table for rows matching ``when``, or for all rows if unset."""

    path: Path
    when: str | None = None


@dataclass(frozen=True)
class Entitlement:
    """Assigns rows by tenant type, based on a grants table.

    ``keys`` maps the row's key columns to the corresponding columns of the grants table.
    """

    grants: str
    keys: Mapping[str, str]
    type_column: str


@dataclass(frozen=True)
class Reassign:
    """Set the first column of ``path`` to ``replacement`` if it references another tenant's row."""

    path: Path
    replacement: Literal
    when: str | None = None


class TenantValue(Enum):
    """A placeholder for a value that is resolved per target tenant."""

    NAME = "name"
    APP_NAME = "app_name"
    HOME = "home"


@dataclass(frozen=True)
class Assign:
    """Set ``column`` in rows matching ``when``, or in all rows if unset, preserving its type."""

    column: str
    value: Literal | TenantValue
    when: str | None = None


@dataclass(frozen=True)
class TableRule:
    """How one table is filtered and transformed for a tenant. The default copies it unchanged.

    Attributes:
        routes: Each row uses the first matching route and is dropped if it resolves to another
            tenant. Rows with no matching route or an unresolved owner are shared by all tenants.
        spare: Condition for keeping other tenants' rows. They are kept if it is true or NULL.
            The exemption does not cascade to rows that inherit their owner from a kept row.
        entitlement: Drops rows that have grants, but none for the tenant's type.
        junk: Condition for dropping rows regardless of owner. They are dropped if it is true.
        emptied: Whether to output only the schema, with no rows.
        reassign: References to other tenants' rows that are remapped instead of left dangling.
        assign: Column overwrites, applied in order after all other steps.
    """

    routes: tuple[Route, ...] = ()
    spare: str | None = None
    entitlement: Entitlement | None = None
    junk: str | None = None
    emptied: bool = False
    reassign: tuple[Reassign, ...] = ()
    assign: tuple[Assign, ...] = ()

    @property
    def rewritten_columns(self) -> set[str]:
        """The columns this rule may modify."""
        return {step.path[0].column for step in self.reassign} | {
            step.column for step in self.assign
        }

    @property
    def lookups(self) -> tuple[str, ...]:
        """The lookup tables required to apply this rule."""
        tables = [
            hop.table for step in (*self.routes, *self.reassign) for hop in step.path
        ]
        if self.entitlement:
            tables.append(self.entitlement.grants)
        return tuple(dict.fromkeys(tables))


@dataclass(frozen=True)
class Reference:
    """A foreign key from ``table.column`` to ``parent.key``.

    ``scope`` is an additional join column in both tables, for keys that are only unique within
    it. ``fallback`` is the value that replaces a dangling reference during repair.
    """

    table: str
    column: str
    parent: str
    key: str = "id"
    scope: str | None = None
    fallback: Literal = None

    @property
    def name(self) -> str:
        return f"{self.table}.{self.column}"


@dataclass(frozen=True)
class Home:
    """Defines a tenant's home as the minimum ``id`` of its rows in ``table`` matching ``where``."""

    table: str
    tenant_column: str
    where: str
    id: str = "id"


@dataclass(frozen=True)
class Directory:
    """The tenant table. Tenants are identified by name, which several rows may share."""

    table: str
    id: str = "id"
    name: str = "name"
    type: str | None = None
    home: Home | None = None


@dataclass(frozen=True)
class SplitPlan:
    """The complete split configuration for one database schema.

    Tables without a rule are copied to every tenant if ``pass_through`` is set, and excluded
    otherwise.
    """

    directory: Directory
    rules: Mapping[str, TableRule] = field(default_factory=dict)
    references: tuple[Reference, ...] = ()
    pass_through: bool = True

    def rule(self, table: str) -> TableRule:
        if table not in self.rules and not self.pass_through:
            raise PlanError(f"the plan does not cover table {table!r}")
        return self.rules.get(table, TableRule())

    def reference(self, name: str) -> Reference:
        """Look up a foreign key by its ``table.column`` name."""
        for reference in self.references:
            if reference.name == name:
                return reference
        raise PlanError(f"the plan has no reference {name!r}")

    @property
    def needs_type(self) -> bool:
        """Whether the plan requires the tenant to have a type."""
        return any(rule.entitlement for rule in self.rules.values())

    @property
    def inputs(self) -> tuple[str, ...]:
        """The required source tables."""
        tables = [self.directory.table, *self.rules]
        if self.directory.home:
            tables.append(self.directory.home.table)
        for rule in self.rules.values():
            tables += rule.lookups
        for reference in self.references:
            tables += (reference.table, reference.parent)
        return tuple(dict.fromkeys(tables))

    def outputs(self, source_tables: Iterable[str]) -> tuple[str, ...]:
        """Return the tables written to a tenant's database, given the available source tables."""
        return tuple(
            dict.fromkeys(
                (*self.rules, *source_tables) if self.pass_through else self.rules
            )
        )

    def only(self, *tables: str) -> "SplitPlan":
        """Return the subset of the plan that produces only the given tables."""
        unknown_tables = [table for table in tables if table not in self.rules]
        if unknown_tables:
            raise PlanError(f"the plan has no rule for {', '.join(unknown_tables)}")
        rules = {table: self.rules[table] for table in tables}
        assigned_values = [
            assign.value for rule in rules.values() for assign in rule.assign
        ]
        home = self.directory.home if TenantValue.HOME in assigned_values else None
        references = tuple(
            r for r in self.references if r.table in rules and r.parent in rules
        )
        return SplitPlan(
            replace(self.directory, home=home), rules, references, pass_through=False
        )

    def with_rule(self, table: str, rule: TableRule) -> "SplitPlan":
        """Return a copy of the plan with one rule added or replaced."""
        return replace(self, rules={**self.rules, table: rule})

    def without_rewrites(self) -> "SplitPlan":
        """Return a copy of the plan that selects the same rows without modifying any values."""
        rules = {
            table: replace(rule, reassign=(), assign=())
            for table, rule in self.rules.items()
        }
        return replace(self, directory=replace(self.directory, home=None), rules=rules)


def owned_by(path: Path, **options) -> TableRule:
    """Build a rule that resolves the owner of every row through the same join path."""
    return TableRule(routes=(Route(path),), **options)
