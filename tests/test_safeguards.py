"""Tests for misspelled tenant names, duplicate parent keys and tables without a rule."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from carveout import (
    WAREHOUSE_PLAN,
    Database,
    Tenant,
    TenantDatabases,
    load_tables,
    open_source,
)
from carveout.errors import TenantError, UnknownTenantError
from carveout.jobs.split import split_tables
from carveout.queries import (
    dumps,
    extraction,
    feeds,
    maintenance,
    planning,
    pruning,
    splitting,
)
from carveout.queries.sql import WITH_OWNERS, kept
from tests.compare import assert_matches_sql, to_multiset
from tests.snapshots import Snapshot, edge_case_rows

WRITERS = [
    extraction.extract_tenant,
    extraction.extract_tenant_strict,
    extraction.write_tenant,
    pruning.prune_by_chain,
    maintenance.migrate_copy_in_place,
    maintenance.retire_tenant,
    dumps.export_tenant_dump,
    feeds.stream_extract_order_history,
    feeds.stream_prune_audit,
    feeds.stream_repricing_verdicts,
    feeds.stream_late_parents,
]


@pytest.mark.parametrize("write", WRITERS, ids=lambda write: write.__name__)
def test_unknown_or_missing_tenant_name_writes_nothing(spark, by_hand, target, write):
    extra_args = (
        ["app"]
        if write in (extraction.extract_tenant, dumps.export_tenant_dump)
        else []
    )
    with pytest.raises(UnknownTenantError, match="'Velmorra' is unknown"):
        write(spark, by_hand.path, "Velmorra", target, *extra_args)
    with pytest.raises(TenantError, match="only an example"):
        write(spark, by_hand.path, target=target)
    assert not Path(target).exists()


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request) -> None:
    if request.param == "shuffled":
        request.getfixturevalue("no_broadcast")


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (splitting.split_order_history, splitting.SPLIT_ORDER_HISTORY_SQL),
        (planning.prune_audit, planning.PRUNE_AUDIT_SQL),
        (maintenance.retire_tenant, maintenance.RETIRE_TENANT_SQL),
        (feeds.stream_route_records, feeds.STREAM_ROUTE_RECORDS_SQL),
    ],
    ids=["split", "audit", "retire", "feed"],
)
@pytest.mark.usefixtures("either_join")
def test_duplicate_parent_keys_do_not_duplicate_child_rows(
    spark, by_hand, tmp_path, query, statement
):
    tables = edge_case_rows()
    duplicated_parents = {
        name: tables[name] * 2 for name in ("departments", "app_users", "shop_orders")
    }
    result_df = query(
        spark, Snapshot.write(tmp_path, {**tables, **duplicated_parents}).path
    )
    actual, expected = (
        [row for row in rows if not {"orders", "shop_orders"} & set(row)]
        for rows in (result_df.collect(), by_hand.rows(statement))
    )
    assert actual and to_multiset(actual) == to_multiset(expected)


@pytest.mark.usefixtures("either_join")
def test_children_of_parent_with_two_owners_are_excluded_from_both(spark, tmp_path):
    tables = edge_case_rows()
    tables["shop_orders"] = [*tables["shop_orders"], (100, 20), (101, None)]
    carver = open_source(spark, Snapshot.write(tmp_path, tables).path, WAREHOUSE_PLAN)
    tenants = [Tenant("Velmora"), Tenant("Rival")]
    fanout_df = carver.deal("prescriptions", tenants).select("__tenant.name", "id")
    assert to_multiset(fanout_df) == to_multiset(
        [("Velmora", 502), ("Rival", 501), ("Rival", 502)]
    )
    assert to_multiset(fanout_df) == to_multiset(
        (t.name, row.id)
        for t in tenants
        for row in carver.extract("prescriptions", t).collect()
    )


def test_table_without_rule_is_copied_to_every_database(spark, by_hand, tmp_path):
    source = {**load_tables(spark, by_hand.path), "brands": spark.range(3)}
    extract_path = str(tmp_path / "one")
    split_path = str(tmp_path / "every")
    assert (
        extraction.extract_tenant(spark, source, "Rival", extract_path, "app").count()
        == 13
    )
    assert Database(spark, extract_path).open().table("brands").count() == 3
    splitting.split_all_tenants(spark, source, split_path)
    assert TenantDatabases(spark, split_path).table("brands").count() == 9


def test_goods_offers_and_side_records_are_filtered_by_owner(spark, sample, target):
    extra_tables = ["goods", "offers", "side_records", "lookups"]
    source = load_tables(spark, sample.path, [*WAREHOUSE_PLAN.inputs, *extra_tables])
    extraction.extract_tenant(spark, source, "Velmora", target, "app")
    version = Database(spark, target).open()
    source_ctes = ", ".join(
        f"{name} AS (FROM '{sample.path}/{name}.parquet')" for name in extra_tables
    )
    ownership_ctes = f"""{WITH_OWNERS}, {source_ctes},
        owned_goods AS (
            SELECT g.*, owner FROM goods g LEFT JOIN owned_departments d ON d.id = g.location),
        owned_offers AS (
            SELECT o.*, f.name AS owner FROM offers o LEFT JOIN franchise f ON f.id = o.franchise),
        owned_sides AS (
            SELECT s.kind, CASE
                WHEN s.kind IN ('accessories', 'glasses', 'lenses', 'sunglasses') THEN g.owner
                WHEN s.kind LIKE 'discounts%' OR s.kind LIKE 'servicestypes%' THEN o.owner
                WHEN s.kind = 'clientscomments' THEN c.owner
                WHEN s.kind = 'newsusers' THEN u.owner ELSE d.owner END AS owner
            FROM side_records s
            LEFT JOIN owned_goods g ON g.id = s.goods_id
            LEFT JOIN owned_offers o ON o.id = s.offer_id AND starts_with(s.kind, o.kind)
            LEFT JOIN owned_clients c ON c.id = s.client_id
            LEFT JOIN owned_users u ON u.id = s.user_id
            LEFT JOIN stock_docs x ON x.id = s.doc_id
            LEFT JOIN owned_departments d
                   ON d.id = if(s.kind = 'revisionsusers', x.department, s.department_id))"""
    for table, view, columns in (
        ("goods", "owned_goods", ["id"]),
        ("offers", "owned_offers", ["kind", "id"]),
        ("side_records", "owned_sides", ["kind"]),
    ):
        expected = sample.sql(
            f"{ownership_ctes} SELECT {', '.join(columns)} FROM {view} WHERE {kept()}"
        )
        assert_matches_sql(version.table(table).select(columns), expected)
    assert version.table("offers").filter(F.col("franchise").isNotNull()).isEmpty()
    lookups = {(row.kind, row.name) for row in version.table("lookups").collect()}
    assert {kind for kind, _ in lookups} == {
        "cities",
        "brands",
        "legalentities",
        "news",
    }
    assert ("cities", "Москва") not in lookups and (
        "legalentities",
        "Москва",
    ) in lookups
