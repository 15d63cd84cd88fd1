"""Constants and rules shared by all table layouts of the optical-shop application."""

from collections.abc import Iterable

from carveout.plans.model import (
    Assign,
    Directory,
    Home,
    Hop,
    Path,
    TableRule,
    TenantValue,
    owned_by,
)

# IDs of the built-in rows that every installation requires.
SYSTEM_USER = 1000000000
DEFAULT_ADMIN = 1000000001
ANONYMOUS_CLIENT = 1000000002
PROTECTED_USERS = (SYSTEM_USER, DEFAULT_ADMIN)

# Department types, and a city that only appears in leftover sample data.
OFFICE = "Офис"
WORKSHOP = "Цех"
JUNK_CITY = "Москва"

# Goods categories; each has its own subtype table and price list.
CATEGORIES = ("accessories", "glasses", "lenses", "sunglasses")

# Settings that are enabled in a franchise network and must be disabled in a standalone install.
NETWORK_SETTINGS = (
    "hasFranchise",
    "franchiseTypesMode",
    "franchiseFixPrice",
    "franchiseConsignation",
    "lightVersion1",
    "lightVersion1Depot",
    "lightVersion1Doctor",
    "packageGlassesOrder",
    "onePageOrderClientSelection",
    "onePageOrderExpectedGlassesMode",
)

DIRECTORY = Directory(
    table="franchise",
    type="type",
    home=Home(
        "departments", tenant_column="franchise", where=f"department_type = '{OFFICE}'"
    ),
)


def sql_in(column: str, values: Iterable[str | int]) -> str:
    """Build a SQL ``IN`` predicate. Values must be simple strings or integers."""
    return f"{column} IN ({', '.join(map(repr, values))})"


def via_franchise(column: str = "franchise") -> Path:
    """Return the ownership path for a column that references a franchise directly."""
    return (Hop(column, "franchise"),)


def via_department(column: str) -> Path:
    """Return the ownership path for a column that references a department."""
    return (Hop(column, "departments"), *via_franchise())


def franchise_owned(column: str = "franchise", spare: str | None = None) -> TableRule:
    """Build a rule that filters on a franchise column, then nulls it as obsolete after a split."""
    return owned_by(via_franchise(column), spare=spare, assign=(Assign(column, None),))


EMPTIED_RULE = TableRule(emptied=True)

# Workshops make glasses for the whole network, so every tenant keeps them.
DEPARTMENTS_RULE = franchise_owned(spare=f"department_type = '{WORKSHOP}'")

CLIENTS_RULE = franchise_owned(spare=f"id = {ANONYMOUS_CLIENT}")

USERS_RULE = owned_by(
    via_department("department_id"),
    spare=sql_in("id", PROTECTED_USERS),
    assign=(
        Assign("department_id", TenantValue.HOME, when=sql_in("id", PROTECTED_USERS)),
        Assign("datasource", TenantValue.APP_NAME),
        Assign("can_login_without_certificate", True),
    ),
)

SETTINGS_RULE = TableRule(
    assign=(Assign("value", "false", when=sql_in("name", NETWORK_SETTINGS)),)
)
