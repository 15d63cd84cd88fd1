"""Unit tests for the row operators on a standalone schema, plus property-based invariant tests."""

from itertools import product

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from carveout import Carver, SplitPlan, Tenant
from carveout.operators import audit
from carveout.operators.bags import compare_delivery, merge_tenant_rows
from carveout.operators.entitlements import count_grants
from carveout.operators.fanout import TENANT
from carveout.operators.prune import delete_by_keys, delete_where, empty_table
from carveout.operators.references import ReferenceCheck, discover_references
from carveout.operators.rewrite import (
    nullify_column,
    reassign_foreign_refs,
    set_constant,
)
from carveout.operators.tenants import list_tenants
from carveout.plans import Directory, Entitlement, Hop, Reference, Route, TableRule
from carveout.queries import planning
from tests.compare import to_multiset, values
from tests.snapshots import SCHEMAS

FIRMS = [(0, "a"), (1, "b"), (2, "a"), (3, None)]
VIA_FIRM = (Hop("firm", "firms"),)
VIA_LINES = (Hop("id", "lines", key="header", to_many=True), *VIA_FIRM)
VIA_HEADER = (Hop("header", "headers"), *VIA_LINES)
PLAN = SplitPlan(
    Directory("firms"),
    {
        "headers": TableRule(routes=(Route(VIA_LINES),), spare="pinned"),
        "notes": TableRule(routes=(Route(VIA_HEADER, when="private"),)),
    },
)

keys = st.none() | st.integers(0, 4)
nullable_booleans = st.none() | st.booleans()


@settings(max_examples=15, deadline=None, derandomize=True, database=None)
@given(
    pins=st.lists(nullable_booleans, min_size=3, max_size=4),
    lines=st.lists(st.tuples(keys, keys), min_size=4, max_size=12),
    notes=st.lists(st.tuples(keys, nullable_booleans), max_size=10),
)
@example(
    pins=[False, None, True, False],
    lines=[*product(range(3), (0, 1)), (3, 0), (3, 2), (3, 3)],
    notes=[*product(range(5), (True, False, None))],
)
def test_pruning_and_fanout_match_reference_implementation(frame, pins, lines, notes):
    headers = list(enumerate(pins))
    tables = {
        "firms": frame(FIRMS, "id int, name string"),
        "headers": frame(headers, "id bigint, pinned boolean"),
        "lines": frame(lines, "header int, firm bigint"),
        "notes": frame(notes, "header bigint, private boolean"),
    }
    carver = Carver(tables, PLAN)
    tenants = [Tenant("a", 0), Tenant("b", 1)]

    def has_other_owner(header_id, tenant):
        owners = {
            dict(FIRMS).get(firm_id)
            for parent_id, firm_id in lines
            if parent_id == header_id
        }
        return header_id in dict(headers) and bool(owners - {None, tenant.name})

    def is_pruned(table, row, tenant):
        rule_applies = row[1] is False if table == "headers" else row[1] is True
        return rule_applies and has_other_owner(row[0], tenant)

    for table, rows in {"headers": headers, "notes": notes}.items():
        expected = [
            (*row, t.name)
            for row, t in product(rows, tenants)
            if not is_pruned(table, row, t)
        ]
        fanout_df = carver.deal(table, tenants).withColumn(
            TENANT, F.col(TENANT)["name"]
        )
        assert to_multiset(fanout_df) == to_multiset(expected)
        assert to_multiset(carver.extract(table, tenants[0])) == to_multiset(
            r[:2] for r in expected if r[2] == "a"
        )


@pytest.mark.usefixtures("no_broadcast")
def test_string_join_keys_behave_like_numeric_keys(frame):
    tables = {
        "firms": frame(FIRMS, "id int, name string"),
        "shops": frame([("x", 0), ("X", 1), ("", 1)], "code string, firm int"),
        "sales": frame([("x",), ("X",), ("",), ("x ",), (None,)] * 30, "shop string"),
    }
    rule = TableRule(routes=(Route((Hop("shop", "shops", key="code"), *VIA_FIRM)),))
    carver = Carver(tables, SplitPlan(Directory("firms"), {"sales": rule}))
    assert to_multiset(carver.extract("sales", Tenant("a"))) == to_multiset(
        [("x",), ("x ",), (None,)] * 30
    )
    assert (
        carver.deal("sales", list_tenants(tables, carver.plan.directory)).count()
        == 7 * 30
    )


def test_reassign_with_or_condition_leaves_own_rows_unchanged(frame):
    tables = {"firms": frame(FIRMS, "id int, name string")}
    ownership = Carver(tables, SplitPlan(Directory("firms"))).ownership
    df = frame([(0, 1), (1, 1), (1, 2), (1, 3), (1, None), (9, 1)], "firm int, n int")

    def reassign(df):
        return reassign_foreign_refs(
            df, ownership, VIA_FIRM, "a", 3, when="n = 2 OR n = 1"
        )

    expected = to_multiset([(0, 1), (3, 1), (3, 2), (1, 3), (1, None), (9, 1)])
    assert to_multiset(reassign(df)) == to_multiset(reassign(reassign(df))) == expected


def test_deletes_keep_rows_with_null_keys(frame):
    df = frame([(1,), (1,), (2,), (2,), (None,)], "id int")
    assert values(delete_where(df, "id = 1")) == [None, 2, 2]
    delete_keys_df = frame([(1,), (1,), (None,)], "key int")
    assert values(delete_by_keys(df, delete_keys_df, {"id": "key"})) == [None, 2, 2]


def test_rewrites_preserve_schema(spark):
    df = spark.sql("SELECT 1.50BD AS `a.b`, 'x' AS flag, array(1) AS tags, 7S AS small")
    rewritten_df = nullify_column(
        set_constant(df, {"a.b": 2, "flag": True, "small": "8"}), "tags"
    )
    assert rewritten_df.dtypes == empty_table(df).dtypes == df.dtypes
    assert to_multiset(rewritten_df) == to_multiset([(2, "true", None, 8)])
    assert empty_table(df).isEmpty()


def test_compare_delivery_uses_multiset_semantics(frame):
    expected_df = frame(
        [("same",), ("twice",), ("twice",), ("lost",), (None,)], "v string"
    )
    delivered_df = frame([("same",), ("twice",), ("Same",), (None,)], "v string")
    assert to_multiset(compare_delivery(expected_df, delivered_df)) == to_multiset(
        [
            ("twice", 2, 1, "miscounted"),
            ("lost", 1, 0, "missing"),
            ("Same", 0, 1, "leaked"),
        ]
    )


def test_merge_tenant_rows_deduplicates_across_but_not_within_tenants(frame):
    tenant_rows = [
        ("a", None),
        ("a", None),
        ("b", None),
        ("b", None),
        ("a", 1),
        ("b", 2),
        ("b", 2),
    ]
    assert to_multiset(
        merge_tenant_rows(frame(tenant_rows, "tenant string, v int"))
    ) == to_multiset([(None, 2, 2), (1, 1, 1), (2, 2, 1)])


def test_grants_are_counted_per_rule(frame):
    grants_df = frame(
        [(1, "x"), (1, "x"), (1, None), (None, "x")], "rule int, type string"
    )
    entitlement = Entitlement("grants", {"id": "rule"}, "type")
    counts_df = count_grants(frame([(1,), (2,)], "id int"), grants_df, entitlement)
    assert to_multiset(counts_df) == to_multiset([(1, 3), (2, 0)])


def test_reference_check_handles_mixed_key_types(frame):
    tables = {
        "shops": frame([(1, "x")], "id int, code string"),
        "sales": frame([(1, "x"), (2, "1"), (2, None)], "shop bigint, code string"),
    }
    references = [
        Reference("sales", "shop", "shops"),
        Reference("sales", "code", "shops", key="code"),
    ]
    assert to_multiset(
        ReferenceCheck(tables, references).missing_keys()
    ) == to_multiset([("sales.shop", "2", 2), ("sales.code", "1", 1)])


def test_discovers_undeclared_foreign_key(spark):
    tables = {
        "clients": spark.range(100, 200),
        "letters": spark.range(10).selectExpr("id + 192 AS sent_to", "id AS pages"),
    }
    discovered_df = discover_references(tables, declared=[])
    assert to_multiset(discovered_df) == to_multiset(
        [("letters.sent_to", "clients", 10, 8, False)]
    )


def test_monthly_row_counts_have_one_column_per_input(spark, setting):
    setting("spark.sql.session.timeZone", "Pacific/Kiritimati")
    timestamps_df = spark.sql(
        "SELECT explode(array(TIMESTAMP_NTZ '2024-01-31 23:59:59', NULL)) AS at"
    )
    counts_df = audit.count_rows_per_month(
        {"all": timestamps_df, "dated": timestamps_df.dropna()}, "at"
    )
    assert to_multiset(
        counts_df.withColumn("month", F.col("month").cast("string"))
    ) == to_multiset([("2024-01-01", 1, 1), (None, 1, 0)])


@pytest.mark.parametrize("snapshot", ["messy", "idle"])
def test_load_tables_profiles_every_column(spark, request, snapshot):
    snapshot = request.getfixturevalue(snapshot)
    expected = [
        (table, column, position, *counts)
        for table, schema in SCHEMAS.items()
        for position, column in enumerate(schema.names, start=1)
        for counts in snapshot.rows(
            f"SELECT count(*), count(*) - count({column}) FROM {table}"
        )
    ]
    assert to_multiset(
        planning.load_tables(spark, snapshot.path).drop("data_type")
    ) == to_multiset(expected)
