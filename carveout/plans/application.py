"""Split plan for the application's native schema of 73 separate tables.

The schema is declared as an ownership tree: each table references a franchise, a department or a
parent table. Both the join paths and the foreign keys are derived from that tree.
"""

from dataclasses import replace

from carveout.plans import optics
from carveout.plans.model import (
    Entitlement,
    Hop,
    Path,
    Reassign,
    Reference,
    SplitPlan,
    TableRule,
    owned_by,
)

# Table name patterns for each goods category's price list and its grants.
PRICE_LIST_PATTERN = "{category}prices"
PRICE_GRANTS_PATTERN = "franchisestypes_{category}prices"

# Tables that reference a franchise directly, mapped to the foreign key column.
FRANCHISE_COLUMNS = {
    "servicestypes": "franchise_id",
    "discounts": "franchise",
    "clients": "franchise",
    "departments": "franchise",
}

# Tables that reference a department directly, mapped to the foreign key column.
DEPARTMENT_COLUMNS = {
    "access_journal": "department_id",
    "registry_records_settings": "department_id",
    "versions_browsers": "department_id",
    "cancellations": "department",
    "revisions": "department",
    "reevaluationgoods": "dept_id",
    "orderstosuppliers": "department_id",
    "returns": "department",
    "goods": "location",
    "orders": "department",
    "supplies": "department",
    "newsdepartments": "department_id",
    "users": "department_id",
    "departmentssettings": "department_id",
    "legalentitiesdepartments": "department_id",
    "legalentityrules": "department_id",
}

# Tables that inherit their owner from a parent, keyed by (parent table, foreign key column).
CHILD_TABLES = {
    ("cancellations", "cancellation_id"): ("cancellationsgoods",),
    ("revisions", "revision_id"): (
        "revisionscomments",
        "revisionsusers",
        "revisionsgoods",
        "revisionsaccessories",
        "revisionsglasses",
        "revisionslenses",
        "revisionssunglasses",
    ),
    ("orderstosuppliers", "ordertosupplier_id"): (
        "orderstosupplierscomments",
        "orderstosuppliersgoods",
    ),
    ("returns", "return_id"): ("returnedgoods", "servicesreturns"),
    ("orders", "order_id"): (
        "medicalchartinstances",
        "returns",
        "orderspaymentssubsections",
        "orderspaymentssections",
        "orderspayments",
        "orderscomments",
        "ordersframes",
        "cancelledordersgoods",
        "expectedlenses",
        "expectedglasses",
        "applieddiscounts",
        "services",
        "prescriptions",
    ),
    ("servicestypes", "servicetype"): ("servicestypes_groups",),
    ("discounts", "discount_id"): ("discountsdepartments",),
    ("discounts", "common_discount"): ("discountsdetalizations",),
    ("goods", "id"): optics.CATEGORIES,
    ("clients", "client_id"): ("clientscomments",),
    ("users", "user_id"): ("newsusers",),
}

# History tables whose rows are kept even if their author is removed, mapped to the author column.
AUTHOR_COLUMNS = {
    "orderscomments": "user_id",
    "orderstosupplierscomments": "user_id",
    "supplies": "user_id",
    "services": "employee",
}

# Tables that start out empty in a standalone installation.
EMPTIED_TABLES = (
    "franchisestypes_packageordercategories",
    "cldiameters",
    "clradiuses",
    "orderspaymentssubtypes",
    "package_order_categories",
    "suppliers_integration_settings",
    "wholesale_clients",
    "franchise",
    "franchisetypes",
)


def _department_path(table: str) -> Path:
    if table in FRANCHISE_COLUMNS:
        return optics.via_franchise(FRANCHISE_COLUMNS[table])
    return optics.via_department(DEPARTMENT_COLUMNS[table])


def _build_rules() -> dict[str, TableRule]:
    rules = {
        table: optics.franchise_owned(column)
        for table, column in FRANCHISE_COLUMNS.items()
    }
    rules |= {table: owned_by(_department_path(table)) for table in DEPARTMENT_COLUMNS}
    # "returns" is in both DEPARTMENT_COLUMNS and CHILD_TABLES: a return inherits its owner from
    # its order, while its lines inherit theirs from the return's own department.
    for (parent, column), children in CHILD_TABLES.items():
        rules |= dict.fromkeys(
            children, owned_by((Hop(column, parent), *_department_path(parent)))
        )
    for table, column in AUTHOR_COLUMNS.items():
        reassignment = Reassign(
            (Hop(column, "users"), *_department_path("users")), optics.SYSTEM_USER
        )
        rules[table] = replace(rules[table], reassign=(reassignment,))
    for category in optics.CATEGORIES:
        grants_table = PRICE_GRANTS_PATTERN.format(category=category)
        entitlement = Entitlement(grants_table, {"id": "rule_id"}, "franchise_type")
        rules[PRICE_LIST_PATTERN.format(category=category)] = TableRule(
            entitlement=entitlement
        )
        rules[grants_table] = optics.EMPTIED_RULE
    repricing_lines_hop = Hop("id", "reevaluationgoods", key="reeval_id", to_many=True)
    return {
        **rules,
        **dict.fromkeys(EMPTIED_TABLES, optics.EMPTIED_RULE),
        "reevaluation": owned_by(
            (repricing_lines_hop, *_department_path("reevaluationgoods"))
        ),
        "cities": TableRule(junk=f"city = '{optics.JUNK_CITY}'"),
        "clients": optics.CLIENTS_RULE,
        "users": optics.USERS_RULE,
        "departments": optics.DEPARTMENTS_RULE,
        "innersettings": optics.SETTINGS_RULE,
    }


def _references() -> tuple[Reference, ...]:
    return (
        *(
            Reference(table, column, "franchise")
            for table, column in FRANCHISE_COLUMNS.items()
        ),
        *(
            Reference(table, column, "departments")
            for table, column in DEPARTMENT_COLUMNS.items()
        ),
        *(
            Reference(child, column, parent)
            for (parent, column), children in CHILD_TABLES.items()
            for child in children
        ),
        *(
            Reference(table, column, "users", fallback=optics.SYSTEM_USER)
            for table, column in AUTHOR_COLUMNS.items()
        ),
        Reference("reevaluationgoods", "reeval_id", "reevaluation"),
        Reference("orders", "prescription_id", "prescriptions"),
    )


APPLICATION_PLAN = SplitPlan(optics.DIRECTORY, _build_rules(), _references())
