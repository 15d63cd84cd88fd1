"""Test the approximate queries against exact results."""

from collections import Counter, defaultdict
from itertools import combinations
from math import sqrt

import pytest
from pyspark.sql import functions as F

from carveout import Database, load_tables
from carveout.operators.sketches import KeySummary, approx_overlaps, find_frequent_keys
from carveout.queries import estimates
from carveout.queries.sql import WITH_OWNERS, kept
from tests.compare import to_multiset, get_file_mtimes, values
from tests.snapshots import Snapshot

IDENTIFIED_VISITS_SQL = (
    "FROM owned_orders WHERE owner IS NOT NULL AND client_id <> 1000000002"
)


@pytest.fixture(params=["sample", "messy", "idle"])
def snapshot(request) -> Snapshot:
    if request.param == "messy":
        request.getfixturevalue("no_broadcast")
    return request.getfixturevalue(request.param)


def rows_to_dict(rows) -> dict:
    return {tuple(row[:-1]): row[-1] for row in rows}


def test_split_size_estimates_are_within_tolerance(spark, snapshot):
    exact = rows_to_dict(
        snapshot.rows(f"""{WITH_OWNERS} SELECT t.tenant, count(r.kind) FROM tenants t
            LEFT JOIN owned_records r ON {kept("r.owner", "t.tenant")} GROUP BY ALL""")
    )
    estimated = rows_to_dict(
        estimates.estimate_split_sizes(spark, snapshot.path).collect()
    )
    assert estimated.keys() == exact.keys()
    assert all(
        abs(estimated[key] - row_count) <= 50 + 15 * sqrt(row_count)
        for key, row_count in exact.items()
    )


def test_approx_clients_per_tenant_is_within_tolerance(spark, snapshot):
    exact = rows_to_dict(
        snapshot.rows(
            f"""{WITH_OWNERS}
            SELECT owner, coalesce(year(created_at)::VARCHAR, 'all'), count(DISTINCT client_id)
            {IDENTIFIED_VISITS_SQL} AND created_at IS NOT NULL GROUP BY owner, ROLLUP (year(created_at))"""
        )
    )
    estimated = rows_to_dict(
        estimates.approx_clients_per_tenant(spark, snapshot.path).collect()
    )
    assert estimated == pytest.approx(exact, rel=0.05, abs=2)


def test_client_overlap_is_exact_for_small_sets(spark, snapshot):
    clients = defaultdict(set)
    for tenant, client_id in snapshot.rows(
        f"{WITH_OWNERS} SELECT owner, client_id {IDENTIFIED_VISITS_SQL}"
    ):
        clients[tenant].add(client_id)
    expected = [
        (a, b, len(clients[a] & clients[b]))
        for a, b in combinations(sorted(clients), 2)
    ]
    assert to_multiset(
        estimates.approx_client_overlap(spark, snapshot.path)
    ) == to_multiset(expected)


def test_overlap_error_is_within_one_percent_of_union_for_large_sets(spark):
    id_ranges = {
        "a": (0, 2_000_000),
        "b": (1_000_000, 2_500_000),
        "c": (2_400_000, 2_400_100),
    }
    members_sql = " UNION ALL ".join(
        f"SELECT '{name}' name, id FROM range{bounds}"
        for name, bounds in id_ranges.items()
    )
    overlaps = rows_to_dict(
        approx_overlaps(spark.sql(members_sql), "name", "id").collect()
    )
    assert overlaps["a", "b"] == pytest.approx(1_000_000, abs=25_000)
    assert overlaps["b", "c"] == pytest.approx(100, abs=100)
    assert overlaps["a", "c"] == 0


def test_foreign_record_screening_has_no_false_negatives(spark, snapshot):
    exact = snapshot.rows(
        f"""{WITH_OWNERS} SELECT order_id, count(*), NOT {kept()} FROM owned_records
        WHERE order_id IS NOT NULL GROUP BY order_id, owner"""
    )
    screened = rows_to_dict(
        estimates.screen_foreign_records(spark, snapshot.path).collect()
    )
    assert screened.keys() == rows_to_dict(exact).keys()
    confusion_matrix = Counter(
        (is_foreign, screened[key]) for key, is_foreign in rows_to_dict(exact).items()
    )
    assert confusion_matrix[True, False] == 0
    assert confusion_matrix[False, True] <= 5 + 0.02 * confusion_matrix[False, False]


def test_saved_key_summary_is_compact_with_low_false_positive_rate(spark, target):
    num_keys = 300_000
    KeySummary.of(spark.range(0, 2 * num_keys, 2), "id").save(target)
    assert sum(path.stat().st_size for path in get_file_mtimes(target)) <= 3 * num_keys

    probe_df = spark.range(2 * num_keys).select(F.col("id").cast("int"))
    matched_df = (
        KeySummary.load(spark, target).screen(probe_df, "id", "maybe").filter("maybe")
    )
    counts_by_parity = dict(matched_df.groupBy(F.col("id") % 2).count().collect())
    assert counts_by_parity[0] == num_keys
    assert counts_by_parity[1] < 0.003 * num_keys


def test_hot_key_estimates_are_within_tolerance(spark, snapshot):
    reported = rows_to_dict(estimates.hot_parent_keys(spark, snapshot.path).collect())
    for table, columns in estimates.JOIN_COLUMNS.items():
        for column in columns:
            counts = dict(
                snapshot.rows(f"SELECT {column}, count(*) FROM {table} GROUP BY ALL")
            )
            total = sum(counts.values())
            for key, row_count in counts.items():
                estimate = reported.pop((f"{table}.{column}", key), None)
                if estimate is None:
                    assert key is None or row_count < 0.01 * total
                else:
                    assert key is not None and row_count >= 0.005 * total
                    assert abs(estimate - row_count) <= 0.005 * total
    assert not reported


def test_finds_key_at_frequency_threshold_in_high_cardinality_column(spark):
    key = (
        F.when(F.col("id") % 100 == 0, -1)
        .when(F.col("id") % 250 == 1, -2)
        .otherwise(F.col("id"))
    )
    df = spark.range(0, 1_000_000, numPartitions=20).select(key.alias("link"))
    assert rows_to_dict(find_frequent_keys(df, ["link"], 0.01).collect()) == {
        ("link", -1): pytest.approx(10_000, abs=1000)
    }


def test_rehearsal_sample_is_stratified_by_owner_and_includes_child_rows(
    spark, snapshot, target
):
    orders = snapshot.rows(f"""{WITH_OWNERS}
        SELECT id, owner, (SELECT count(*) FROM order_records WHERE order_id = o.id),
               (SELECT count(*) FROM prescriptions WHERE order_id = o.id)
        FROM owned_orders o""")
    sampled_orders = estimates.rehearsal_sample(spark, snapshot.path, target).collect()
    assert to_multiset(sampled_orders) <= to_multiset(orders)
    sample_counts = Counter(order.owner_name for order in sampled_orders)
    for owner, order_count in Counter(order[1] for order in orders).items():
        assert sample_counts[owner] >= 1
        assert abs(sample_counts[owner] - order_count / 10) <= 2 + 1.5 * sqrt(
            order_count
        )

    assert {
        t: df.count() for t, df in Database(spark, target).open().tables().items()
    } == {
        "franchise": len(snapshot.rows("FROM franchise")),
        "departments": len(snapshot.rows("FROM departments")),
        "shop_orders": len(sampled_orders),
        "order_records": sum(order.record_count for order in sampled_orders),
        "prescriptions": sum(order.prescription_count for order in sampled_orders),
    }


def test_rehearsal_sample_is_independent_of_row_order(spark, messy):
    shuffled = {
        t: df.orderBy(F.rand(1)) for t, df in load_tables(spark, messy.path).items()
    }
    assert values(estimates.rehearsal_sample(spark, shuffled)) == values(
        estimates.rehearsal_sample(spark, messy.path)
    )
