import json
import shutil
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from carveout import (
    WAREHOUSE_PLAN,
    TenantDatabases,
    load_tables,
    open_source,
    split_all_tenants,
)
from carveout.errors import StorageError, TenantError
from carveout.jobs.extract import broken_rows, write_tenant_database
from carveout.jobs.split import SplitRun, select_tenants, get_split_progress
from carveout.jobs.verify import verify_split
from carveout.operators import ownership
from carveout.queries import feeds, splitting
from carveout.sources import tenant_databases
from tests.compare import assert_matches_sql, to_multiset, get_file_mtimes, values
from tests.snapshots import Snapshot, edge_case_rows


@pytest.fixture(scope="module")
def outcome(spark, messy, tmp_path_factory):
    return split_all_tenants(spark, messy.path, str(tmp_path_factory.mktemp("split")))


@pytest.fixture(scope="module")
def carver(spark, messy):
    return open_source(spark, messy.path, WAREHOUSE_PLAN)


def test_each_database_matches_single_tenant_extraction(outcome, carver):
    assert len(outcome.written) > 4
    for tenant in outcome.written:
        version = outcome.databases.database(tenant.id).open()
        assert version.facts["tenant"] == tenant.name
        for table, expected_df in carver.extract_all(tenant).items():
            assert version.table(table).dtypes == carver.tables[table].dtypes
            assert to_multiset(version.table(table)) == to_multiset(expected_df), (
                tenant.name,
                table,
            )


def assert_reports_equal_single_extractions(outcome, carver, output_dir: Path) -> None:
    for tenant in outcome.written[:2]:
        extract_version = write_tenant_database(
            carver, tenant, str(output_dir / str(tenant.id))
        )
        split_version = outcome.databases.database(tenant.id).open()
        assert broken_rows(split_version)
        for report in ("row_counts", "broken_references"):
            assert to_multiset(split_version.report(report)) == to_multiset(
                extract_version.report(report)
            )


def test_reports_match_single_tenant_extraction(outcome, carver, tmp_path):
    assert_reports_equal_single_extractions(outcome, carver, tmp_path)


@pytest.mark.usefixtures("no_broadcast")
def test_broken_references_report_is_unchanged_without_broadcast(
    spark, messy, outcome, target
):
    report_df = split_all_tenants(spark, messy.path, target).databases.report(
        "broken_references"
    )
    assert to_multiset(report_df) == to_multiset(
        outcome.databases.report("broken_references")
    )


def test_tenant_database_is_relocatable(spark, outcome, tmp_path):
    original = outcome.databases.database(outcome.written[0].id)
    copy_path = shutil.copytree(
        original.path.removeprefix("file:"), tmp_path / "with space"
    )
    copied_tables = load_tables(spark, str(copy_path))
    assert copied_tables.keys() == WAREHOUSE_PLAN.rules.keys()
    assert to_multiset(copied_tables["shop_orders"]) == to_multiset(
        original.open().table("shop_orders")
    )
    assert (
        spark.read.parquet(f"{copy_path}/v000001/franchise").dtypes
        == copied_tables["franchise"].dtypes
    )


def test_untyped_tenants_are_skipped_and_recorded(spark, by_hand, target):
    plan = WAREHOUSE_PLAN.only("price_rules")
    outcome = split_all_tenants(spark, by_hand.path, target, plan=plan)
    assert [tenant.name for tenant in outcome.written] == [
        "Velmora",
        "Rival",
        "Supplier",
    ]
    assert [tenant.name for tenant in outcome.skipped] == ["Untyped"]
    run_record = json.loads(Path(target, "_runs", "000001.json").read_text())
    assert run_record["skipped_for_lack_of_type"] == ["Untyped"]


def test_requested_tenants_get_their_own_app_names(spark, by_hand, target):
    plan = WAREHOUSE_PLAN.only("app_users")
    pairs = [("Rival", "r"), ("Velmora", "v")]
    users_df = split_all_tenants(
        spark, by_hand.path, target, pairs, plan
    ).databases.table("app_users")
    assert to_multiset(
        users_df.select("tenant", "datasource").distinct()
    ) == to_multiset(pairs)
    with pytest.raises(StorageError, match="was not written for 'Rival' as 'other'"):
        split_all_tenants(spark, by_hand.path, target, {"Rival": "other"}, plan)
    with pytest.raises(StorageError, match="under this plan"):
        split_all_tenants(spark, by_hand.path, target, pairs, WAREHOUSE_PLAN)


@pytest.mark.parametrize(
    ("pairs", "complaint"),
    [
        (
            {"Velmora": "v", "Nobody": "n", "Untyped": "u"},
            "Nobody.*unknown.*Untyped.*no type",
        ),
        ([("Velmora", "v"), ("Velmora", "w")], "two app names"),
    ],
)
def test_rejects_invalid_request_before_writing(
    spark, by_hand, target, pairs, complaint
):
    with pytest.raises(TenantError, match=complaint):
        split_all_tenants(spark, by_hand.path, target, pairs)
    assert not Path(target).exists()


@pytest.mark.usefixtures("no_broadcast")
def test_split_matches_extraction_for_keys_with_two_owners(spark, messy, tmp_path):
    plan = WAREHOUSE_PLAN.only("shop_orders", "prescriptions")
    source = load_tables(spark, messy.path)
    duplicate_keys_df = (
        source["shop_orders"].filter("id % 3 = 0").withColumn("id", F.col("id") + 1)
    )
    source["shop_orders"] = source["shop_orders"].union(duplicate_keys_df)
    outcome = split_all_tenants(spark, source, str(tmp_path / "all"), plan=plan)
    assert_reports_equal_single_extractions(
        outcome, open_source(spark, source, plan), tmp_path
    )


def test_resumes_interrupted_split(spark, messy, carver, outcome, target):
    databases = TenantDatabases(spark, target)
    tenants, _ = select_tenants(carver)
    interrupted_run = SplitRun(carver, databases, tenants)
    interrupted_run.write(tenants[:-1], carver.outputs[:5])
    interrupted_run.finish(tenants[:2])
    SplitRun(carver, databases, tenants[2:]).write(tenants[3:], carver.outputs[3:8])
    assert list(databases.published()) == [tenant.id for tenant in tenants[:2]]
    assert len(databases.abandoned_drafts()) == len(tenants[2:])
    finished_mtimes = get_file_mtimes(databases.database(tenants[0].id).path)

    resumed = split_all_tenants(spark, messy.path, target)
    assert (resumed.already_finished, resumed.written) == (
        tuple(tenants[:2]),
        tuple(tenants[2:]),
    )
    assert get_file_mtimes(databases.database(tenants[0].id).path) == finished_mtimes
    assert values(get_split_progress(databases), "finished_in_run") == [1, 1] + [
        3
    ] * len(tenants[2:])
    assert set(values(verify_split(carver, databases), "intact")) == {True}
    for report in ("row_counts", "broken_references"):
        assert to_multiset(databases.report(report)) == to_multiset(
            outcome.databases.report(report)
        )
    assert not databases.abandoned_drafts()

    all_mtimes = get_file_mtimes(target)
    assert not split_all_tenants(spark, messy.path, target).written
    assert get_file_mtimes(target) == all_mtimes


def test_rejects_resume_from_different_snapshot(spark, tmp_path, target):
    plan = WAREHOUSE_PLAN.only("shop_orders")
    tables = edge_case_rows()
    source = Snapshot.write(tmp_path / "source", tables).path
    split_all_tenants(spark, source, target, {"Velmora": "v"}, plan)
    split_all_tenants(
        spark, source, f"{target}-named", {"Velmora": "v"}, plan, "monday"
    )
    mtimes_before = get_file_mtimes(target)

    Snapshot.write(
        tmp_path / "source", {**tables, "shop_orders": tables["shop_orders"][::-1]}
    )
    with pytest.raises(StorageError, match="another snapshot"):
        split_all_tenants(spark, source, target, {"Rival": "r"}, plan)
    assert get_file_mtimes(target) == mtimes_before
    named_snapshot_outcome = split_all_tenants(
        spark, source, f"{target}-named", {"Rival": "r"}, plan, "monday"
    )
    assert named_snapshot_outcome.written


def test_verification_reports_missing_databases_and_writes_nothing(
    spark, by_hand, target
):
    carver = open_source(
        spark, by_hand.path, WAREHOUSE_PLAN.only("shop_orders", "price_rules")
    )
    databases, (tenants, _) = TenantDatabases(spark, target), select_tenants(carver)
    assert to_multiset(verify_split(carver, databases).select("missing", "intact")) == {
        (True, False): 6
    }
    assert not Path(target).exists()

    SplitRun(carver, databases, tenants).finish(tenants[:2])
    mtimes_before = get_file_mtimes(target)
    failed_df = (
        verify_split(carver, databases).filter("NOT intact").select("tenant", "missing")
    )
    assert to_multiset(failed_df) == {("Supplier", True): 2}
    assert get_file_mtimes(target) == mtimes_before


def test_output_file_count_is_bounded_for_many_small_partitions(spark, messy, target):
    cores = spark.sparkContext.defaultParallelism
    source = load_tables(spark, messy.path)
    source["order_records"] = source["order_records"].repartition(5 * cores)
    records_df = splitting.split_order_history(spark, source, target)
    assert len(records_df.inputFiles()) <= cores * len(
        TenantDatabases(spark, target).published()
    )


def test_verification_detects_missing_duplicated_and_modified_rows(
    spark, messy, target
):
    plan = WAREHOUSE_PLAN.only("shop_orders", "order_records")
    databases = split_all_tenants(spark, messy.path, target, plan=plan).databases
    first_db, second_db = list(databases.published().values())[:2]
    swapped_columns = {"user_id": F.col("employee"), "employee": F.col("user_id")}
    with first_db.revise() as draft:
        draft.write(
            "order_records",
            first_db.table("order_records").withColumns(swapped_columns),
        )
        draft.append("shop_orders", first_db.table("shop_orders").limit(1))
        draft.publish()
    with second_db.revise() as draft:
        draft.write("order_records", second_db.table("order_records").distinct())
        draft.publish()

    verification_df = verify_split(open_source(spark, messy.path, plan), databases)
    assert to_multiset(
        verification_df.filter("NOT intact").select("tenant", "table_name")
    ) == to_multiset(
        [
            ("Velmora", "order_records"),
            ("Velmora", "shop_orders"),
            ("Rival", "order_records"),
        ]
    )


@pytest.mark.usefixtures("no_broadcast")
def test_query_plans_for_high_tenant_counts_return_same_rows(
    spark, messy, monkeypatch, target
):
    monkeypatch.setattr(ownership, "MAX_PACKED_OWNERS", 3)
    monkeypatch.setattr(tenant_databases, "MAX_FILES_PER_TASK", 3)
    source = {
        name: df.repartition(4) for name, df in load_tables(spark, messy.path).items()
    }
    records_df = splitting.split_order_history(spark, source, target)
    assert_matches_sql(records_df, messy.sql(splitting.SPLIT_ORDER_HISTORY_SQL))
    assert len(records_df.inputFiles()) == len(
        TenantDatabases(spark, target).published()
    )


def test_rejects_run_exceeding_max_tenants(spark, by_hand, monkeypatch, target):
    monkeypatch.setattr("carveout.operators.tenants.MAX_TENANTS_PER_RUN", 2)
    with pytest.raises(TenantError, match="several runs"):
        split_all_tenants(spark, by_hand.path, target)


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (splitting.split_all_tenants, splitting.SPLIT_ALL_TENANTS_SQL),
        (splitting.split_orders, splitting.SPLIT_ORDERS_SQL),
        (feeds.stream_route_records, feeds.STREAM_ROUTE_RECORDS_SQL),
    ],
    ids=["databases", "table", "feed"],
)
def test_split_with_no_tenants_returns_no_rows(spark, tmp_path, query, statement):
    snapshot = Snapshot.write(
        tmp_path, {**edge_case_rows(), "franchise": [(1, None, "gold")]}
    )
    assert_matches_sql(query(spark, snapshot.path), snapshot.sql(statement))
