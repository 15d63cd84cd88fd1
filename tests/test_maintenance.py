"""Tests for jobs that modify an existing database."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from carveout import WAREHOUSE_PLAN, Tenant, open_source, split_all_tenants
from carveout.errors import StorageError, TenantError
from carveout.jobs.extract import write_tenant_database
from carveout.jobs.increments import append_batch, merge_changes
from carveout.jobs.retire import archive_undelivered, retire_tenant
from carveout.jobs.split import select_tenants
from carveout.operators.fanout import TENANT
from tests.compare import to_multiset, get_file_mtimes, values
from tests.snapshots import ANONYMOUS

VELMORA = Tenant("Velmora")


@pytest.fixture(scope="module")
def carver(spark, by_hand):
    return open_source(spark, by_hand.path, WAREHOUSE_PLAN)


@pytest.fixture(scope="module")
def orders_only(spark, by_hand):
    return open_source(spark, by_hand.path, WAREHOUSE_PLAN.only("shop_orders"))


def test_merge_changes_is_idempotent(orders_only, target):
    write_tenant_database(orders_only, VELMORA, target)
    updates = {
        100: (100, 20),
        101: (101, 11),
        102: (102, 12),
        104: (200, 20),
        105: (105, 11),
    }
    lookup = F.create_map(
        *(F.lit(v) for old, new in updates.items() for v in (old, list(new)))
    )
    new_values = lookup[F.col("id").cast("int")].cast("array<bigint>")
    changes_df = orders_only.tables["shop_orders"].filter(new_values.isNotNull())
    changes_df = changes_df.withColumns(
        {"id": new_values[0], "department": new_values[1]}
    )

    actions_df = merge_changes(orders_only, VELMORA, target, "shop_orders", changes_df)
    assert to_multiset(
        actions_df.select("id", "merge_action", "department")
    ) == to_multiset(
        [
            (100, "deleted", None),
            (101, "inserted", 11),
            (102, "updated", 12),
            (103, "kept", 41),
            (105, "updated", 11),
            (106, "kept", 99),
        ]
    )
    mtimes_after_merge = get_file_mtimes(target)
    merge_changes(orders_only, VELMORA, target, "shop_orders", changes_df)
    assert get_file_mtimes(target) == mtimes_after_merge
    with pytest.raises(StorageError, match="one row per"):
        merge_changes(
            orders_only, VELMORA, target, "shop_orders", changes_df.union(changes_df)
        )


def test_append_batch_deduplicates_by_batch_id_not_by_row(carver, target):
    def append_and_count(batch_id: str, tenant: Tenant = VELMORA) -> int:
        records_df = carver.tables["order_records"]
        version = append_batch(
            carver, tenant, target, "order_records", records_df, batch_id
        )
        return version.table("order_records").count()

    assert [
        append_and_count(batch_id) for batch_id in ("may", "may", "june", "may")
    ] == [8, 8, 16, 16]
    with pytest.raises(TenantError):
        append_and_count("july", Tenant("Rival"))


def test_retire_tenant_keeps_shared_exempt_and_jointly_owned_rows(carver, tmp_path):
    without_velmora = retire_tenant(carver, "Velmora", str(tmp_path / "one"))
    assert values(without_velmora.table("shop_orders")) == [101, 102, 103, 104, 106]
    assert values(without_velmora.table("stock_docs")) == [61, 71, 72, 73]
    assert to_multiset(without_velmora.table("price_grants")) == to_multiset(
        carver.tables["price_grants"]
    )
    without_supplier = retire_tenant(carver, "Supplier", str(tmp_path / "other"))
    assert ANONYMOUS in values(without_supplier.table("shop_clients"))


def test_delivered_and_archived_rows_reconcile_with_source(spark, messy, target):
    plan = WAREHOUSE_PLAN.without_rewrites().only(
        "app_users", "stock_docs", "price_rules"
    )
    carver = open_source(spark, messy.path, plan)
    tenants = select_tenants(carver)[0][:2]
    for table, archived_df in (
        archive_undelivered(carver, tenants, target).tables().items()
    ):
        delivered_df = carver.deal(table, tenants).drop(TENANT).distinct()
        assert not archived_df.isEmpty()
        assert to_multiset(delivered_df) + to_multiset(
            archived_df.drop("loss_reason")
        ) == to_multiset(carver.tables[table])
