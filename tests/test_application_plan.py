"""Test the plan for all 73 application tables with own-tenant, other-tenant and unowned rows.

In every table, row 1 belongs to the extracted tenant and row 2 to another tenant, so a foreign key
of 1 keeps a row and a foreign key of 2 removes it. Row 3 has a null foreign key and row 4 has a
dangling one.
"""

import pytest

from carveout import APPLICATION_PLAN, extract_tenant
from tests.compare import to_multiset, values
from tests.snapshots import ADMIN, ANONYMOUS, SYSTEM

CATEGORIES = ["accessories", "glasses", "lenses", "sunglasses"]

TABLES_BY_FOREIGN_KEY = {
    "department_id": "access_journal registry_records_settings versions_browsers orderstosuppliers "
    "newsdepartments departmentssettings legalentitiesdepartments legalentityrules",
    "department": "cancellations revisions",
    "location": "goods",
    "cancellation_id": "cancellationsgoods",
    "revision_id": "revisionscomments revisionsusers revisionsgoods revisionsaccessories "
    "revisionsglasses revisionslenses revisionssunglasses",
    "ordertosupplier_id": "orderstosuppliersgoods",
    "return_id": "returnedgoods servicesreturns",
    "order_id": "medicalchartinstances orderspaymentssubsections orderspaymentssections "
    "orderspayments ordersframes cancelledordersgoods expectedlenses expectedglasses "
    "applieddiscounts prescriptions",
    "servicetype": "servicestypes_groups",
    "franchise_id": "servicestypes",
    "franchise": "discounts",
    "discount_id": "discountsdepartments",
    "common_discount": "discountsdetalizations",
    "client_id": "clientscomments",
    "user_id": "newsusers",
}
FOREIGN_KEY_BY_TABLE = {
    table: column
    for column, tables in TABLES_BY_FOREIGN_KEY.items()
    for table in tables.split()
}
AUTHORED_TABLE_KEYS = {
    "orderscomments": ("order_id", "user_id"),
    "services": ("order_id", "employee"),
    "orderstosupplierscomments": ("ordertosupplier_id", "user_id"),
    "supplies": ("department", "user_id"),
}
TRUNCATED_TABLES = [
    "franchisestypes_packageordercategories",
    "cldiameters",
    "clradiuses",
    "orderspaymentssubtypes",
    "package_order_categories",
    "suppliers_integration_settings",
    "wholesale_clients",
    "franchisetypes",
]
FOREIGN_KEY_ROWS = [(1, 1), (2, 2), (3, None), (4, 99)]


@pytest.fixture(scope="module")
def source(frame):
    def make_bigint_df(rows, *columns):
        return frame(rows, ", ".join(f"{column} bigint" for column in columns))

    tables = {
        table: make_bigint_df(FOREIGN_KEY_ROWS, "id", column)
        for table, column in FOREIGN_KEY_BY_TABLE.items()
    }
    authored_rows = [(1, 1, 2), (2, 2, 1), (3, None, 1), (4, 99, None)]
    tables |= {
        table: make_bigint_df(authored_rows, "id", *columns)
        for table, columns in AUTHORED_TABLE_KEYS.items()
    }
    ids_df = make_bigint_df([(1,), (2,), (3,), (4,)], "id")
    tables |= dict.fromkeys([*TRUNCATED_TABLES, *CATEGORIES, "reevaluation"], ids_df)
    for category in CATEGORIES:
        grants = [(1, "gold"), (2, "silver"), (3, "gold"), (3, "silver")]
        tables[f"{category}prices"] = ids_df
        tables[f"franchisestypes_{category}prices"] = frame(
            grants, "rule_id bigint, franchise_type string"
        )
    return tables | {
        "franchise": frame(
            [(1, "Own", "gold"), (2, "Other", "silver")],
            "id bigint, name string, type string",
        ),
        "departments": frame(
            [(1, 1, "Офис"), (2, 2, "Офис"), (5, 2, "Цех")],
            "id bigint, franchise bigint, department_type string",
        ),
        "users": frame(
            [*FOREIGN_KEY_ROWS, (SYSTEM, 2), (ADMIN, 2)],
            "id bigint, department_id bigint, datasource string, "
            "can_login_without_certificate string",
        ),
        "clients": make_bigint_df(
            [*FOREIGN_KEY_ROWS, (ANONYMOUS, 2)], "id", "franchise"
        ),
        "orders": make_bigint_df(
            FOREIGN_KEY_ROWS, "id", "department", "prescription_id"
        ),
        "returns": make_bigint_df(
            [(1, 2, 1), (2, 1, 2)], "id", "order_id", "department"
        ),
        "reevaluationgoods": make_bigint_df(
            [(1, 1), (2, 2), (2, 1), (4, None)], "reeval_id", "dept_id"
        ),
        "cities": frame([("Москва",), ("Kaveldo",), (None,)], "city string"),
        "innersettings": frame([("hasFranchise", "true")], "name string, value string"),
    }


@pytest.fixture(scope="module")
def stored(spark, source, tmp_path_factory):
    target = str(tmp_path_factory.mktemp("application"))
    return extract_tenant(
        spark, source, target, "Own", "own_app", APPLICATION_PLAN
    ).tables()


def test_plan_covers_all_tables_and_preserves_schemas(source, stored):
    assert len(source) == 73
    assert APPLICATION_PLAN.rules.keys() == source.keys() == stored.keys()
    assert all(stored[table].dtypes == df.dtypes for table, df in source.items())


@pytest.mark.parametrize(
    "table",
    [
        *FOREIGN_KEY_BY_TABLE,
        *CATEGORIES,
        *(f"{c}prices" for c in CATEGORIES),
        "orders",
        "reevaluation",
    ],
)
def test_removes_only_other_tenant_rows(stored, table):
    assert values(stored[table]) == [1, 3, 4]


@pytest.mark.parametrize("table", AUTHORED_TABLE_KEYS)
def test_remaps_other_tenant_authors_to_system_user(stored, table):
    assert to_multiset(stored[table]) == to_multiset(
        [(1, 1, SYSTEM), (3, None, 1), (4, 99, None)]
    )


@pytest.mark.parametrize(
    "table",
    [
        *TRUNCATED_TABLES,
        "franchise",
        *(f"franchisestypes_{c}prices" for c in CATEGORIES),
    ],
)
def test_truncates_franchise_network_tables(stored, table):
    assert stored[table].isEmpty()


def test_sets_franchise_columns_to_null(stored):
    assert to_multiset(stored["departments"]) == to_multiset(
        [(1, None, "Офис"), (5, None, "Цех")]
    )
    assert to_multiset(stored["clients"]) == to_multiset(
        (id_, None) for id_ in (1, 3, 4, ANONYMOUS)
    )
    for table in ("servicestypes", "discounts"):
        assert to_multiset(stored[table]) == to_multiset(
            (id_, None) for id_ in (1, 3, 4)
        )


def test_preserves_string_type_of_login_flag(stored):
    users = [(1, 1), (3, None), (4, 99), (SYSTEM, 1), (ADMIN, 1)]
    assert to_multiset(stored["users"]) == to_multiset(
        (*user, "own_app", "true") for user in users
    )


def test_applies_table_specific_rules(stored):
    assert values(stored["returns"]) == [2]
    assert to_multiset(stored["reevaluationgoods"]) == to_multiset(
        [(1, 1), (2, 1), (4, None)]
    )
    assert values(stored["cities"], "city") == [None, "Kaveldo"]
    assert values(stored["innersettings"], "value") == ["false"]
