"""Test single-tenant extraction against hand-computed expected results."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from carveout import WAREHOUSE_PLAN, Database, extract_tenant, load_tables
from carveout.errors import BrokenReferenceError, StorageError, TenantError
from carveout.jobs.extract import broken_rows
from tests.compare import to_multiset, get_file_mtimes, values
from tests.snapshots import ADMIN, ANONYMOUS, SCHEMAS, SYSTEM


@pytest.fixture(scope="module")
def velmora(spark, by_hand, tmp_path_factory):
    target = str(tmp_path_factory.mktemp("velmora"))
    return extract_tenant(spark, by_hand.path, target, "Velmora", "new_app")


def test_keeps_workshop_untyped_and_unowned_departments(velmora):
    departments_df = velmora.table("departments")
    assert values(departments_df) == [10, 11, 12, 21, 31, 40, 41]
    assert set(values(departments_df, "franchise")) == {None}


def test_reassigns_built_in_users_to_lowest_office_id_for_tenant_name(velmora):
    users_df = velmora.table("app_users").drop("full_name", "role_names")
    user_departments = [(SYSTEM, 10), (ADMIN, 10), (1, 11), (4, None)]
    assert to_multiset(users_df) == to_multiset(
        (*user, "new_app", True) for user in user_departments
    )


def test_removes_only_other_tenant_orders_including_workshop_orders(velmora):
    assert values(velmora.table("shop_orders")) == [100, 102, 103, 105, 106]
    assert values(velmora.table("prescriptions")) == [500, 502]


def test_remaps_other_tenant_authors_to_system_user_and_keeps_duplicates(velmora):
    assert to_multiset(
        velmora.table("order_records").select("order_id", "user_id", "employee")
    ) == to_multiset(
        [
            *[(100, 1, None)] * 2,
            *[(100, SYSTEM, None)] * 2,
            (100, None, None),
            (100, 900, None),
            (None, SYSTEM, None),
            (100, None, SYSTEM),
        ]
    )
    assert values(velmora.table("stock_docs").filter("id = 80"), "user_id") == [SYSTEM]


def test_keeps_anonymous_client(velmora):
    clients_df = velmora.table("shop_clients").select("id", "franchise")
    assert to_multiset(clients_df) == to_multiset(
        [(7, None), (9, None), (ANONYMOUS, None)]
    )


def test_filters_returns_and_repricings_separately_from_their_lines(velmora):
    assert values(velmora.table("stock_docs")) == [60, 70, 73, 80]
    lines_df = velmora.table("stock_lines").select("doc_id", "dept_id")
    assert to_multiset(lines_df) == to_multiset(
        [(61, None), (70, 10), (70, 11), (72, 10)]
    )


def test_filters_price_rules_by_type_of_lowest_franchise_id(velmora):
    rules_df = velmora.table("price_rules").select("id", "category")
    assert to_multiset(rules_df) == to_multiset(
        [(1, "lenses"), (3, "lenses"), (4, "lenses"), (2, "glasses")]
    )


def test_disables_franchise_settings_without_inserting_missing_ones(velmora):
    expected = [
        ("hasFranchise", "false"),
        ("lightVersion1", "false"),
        ("other", "true"),
    ]
    assert to_multiset(velmora.table("innersettings")) == to_multiset(expected)


def test_reports_broken_references(velmora):
    assert broken_rows(velmora) == {
        "shop_orders.department": 1,
        "shop_orders.prescription_id": 1,
        "shop_orders.client_id": 1,
        "shop_orders.seller_id": 1,
        "order_records.user_id": 1,
        "stock_docs.department": 1,
        "stock_lines.doc_id": 2,
    }


@pytest.mark.parametrize("table", SCHEMAS)
def test_parquet_output_preserves_source_schema(velmora, table):
    (path,) = velmora.stored(table).paths
    output_table = pq.read_table(velmora.locate(path).removeprefix("file:"))
    assert output_table.schema.names == SCHEMAS[table].names
    assert output_table.schema.types == SCHEMAS[table].types
    assert (output_table.num_rows == 0) == (table in ("franchise", "price_grants"))


def test_built_in_users_have_null_department_when_tenant_has_no_office(
    spark, by_hand, target
):
    plan = WAREHOUSE_PLAN.only("app_users")
    users_df = extract_tenant(spark, by_hand.path, target, "Rival", "app", plan).table(
        "app_users"
    )
    expected = [(SYSTEM, None), (ADMIN, None), (2, 20), (4, None)]
    assert to_multiset(users_df.select("id", "department_id")) == to_multiset(expected)


def test_unlisted_tables_and_columns_pass_through(spark, by_hand, target):
    source = load_tables(spark, by_hand.path)
    nested_col = F.expr("map('k', array(named_struct('x', 1.5BD, 'y', X'00ff')))")
    source["shop_orders"] = source["shop_orders"].withColumn("odd.name", nested_col)
    source["brands"] = spark.range(3).withColumn("extra", nested_col)

    result = extract_tenant(spark, source, target, "Velmora", "app")
    assert to_multiset(result.table("brands")) == to_multiset(source["brands"])
    expected_orders_df = source["shop_orders"].filter("id NOT IN (101, 104)")
    assert to_multiset(result.table("shop_orders")) == to_multiset(expected_orders_df)


@pytest.mark.parametrize(
    ("tenant", "complaint"),
    [("velmora", "unknown"), ("Velmora ", "unknown"), ("Untyped", "no type")],
)
def test_rejects_invalid_tenant_before_writing(
    spark, by_hand, target, tenant, complaint
):
    with pytest.raises(TenantError, match=complaint):
        extract_tenant(spark, by_hand.path, target, tenant, "app")
    assert not Path(target).exists()


def test_rejects_non_empty_target_without_modifying_it(spark, by_hand, velmora):
    for existing_path in (velmora.database.path, by_hand.path):
        mtimes_before = get_file_mtimes(existing_path)
        with pytest.raises(StorageError, match="already holds data"):
            extract_tenant(spark, by_hand.path, existing_path, "Velmora", "app")
        assert get_file_mtimes(existing_path) == mtimes_before


def test_failed_run_leaves_no_output_and_can_be_retried(spark, by_hand, target):
    source = load_tables(spark, by_hand.path)
    failing_df = spark.range(1).select(
        F.raise_error("disk on fire").cast("int").alias("id")
    )
    with pytest.raises(Exception, match="disk on fire"):
        extract_tenant(
            spark, {**source, "unreadable": failing_df}, target, "Velmora", "app"
        )
    assert Database(spark, target).latest() is None
    assert not get_file_mtimes(target)
    assert extract_tenant(spark, source, target, "Velmora", "app").number == 1


def test_strict_mode_raises_on_broken_reference_and_leaves_no_output(
    spark, by_hand, target
):
    with pytest.raises(
        BrokenReferenceError, match=r"shop_orders\.prescription_id \(1 rows\)"
    ):
        extract_tenant(spark, by_hand.path, target, "Velmora", "app", strict=True)
    assert not get_file_mtimes(target)


def test_repaired_references_pass_strict_validation(spark, by_hand, target):
    result = extract_tenant(
        spark, by_hand.path, target, "Velmora", "app", repair=True, strict=True
    )
    key_columns = ("id", "department", "prescription_id", "client_id", "seller_id")
    assert to_multiset(
        result.table("shop_orders").filter("id >= 105").select(*key_columns)
    ) == to_multiset(
        [(105, 11, None, ANONYMOUS, SYSTEM), (106, None, None, None, None)]
    )


def test_duplicate_parent_rows_do_not_cause_join_fan_out(
    spark, by_hand, velmora, target
):
    source = load_tables(spark, by_hand.path)
    for parent in ("franchise", "departments", "app_users", "shop_orders"):
        source[parent] = source[parent].union(source[parent])
    result = extract_tenant(spark, source, target, "Velmora", "app", repair=True)
    assert (
        result.table("order_records").count() == velmora.table("order_records").count()
    )
