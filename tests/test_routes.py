"""Check that tables with multiple ownership routes are scanned as few times as possible."""

import pytest

from carveout import WAREHOUSE_PLAN, Tenant, open_source
from carveout.operators.ownership import split_by_scan
from carveout.plans import Hop, Route
from tests.compare import physical_plan, values


@pytest.mark.parametrize("table", ["stock_docs", "stock_lines"])
def test_shuffle_free_routes_share_one_scan(spark, by_hand, setting, table):
    setting("spark.sql.maxMetadataStringLength", "1000")
    carver = open_source(spark, by_hand.path, WAREHOUSE_PLAN)
    retained_df = carver.surviving(table, Tenant("Velmora"))
    for df in (retained_df, carver.claims(table), carver.tally(table, ["kind"])):
        assert physical_plan(df).count(f"{table}.parquet") == 1


def test_shuffled_route_receives_only_matching_rows(frame):
    broadcast_path = (Hop("n", "near"),)
    shuffle_path = (Hop("n", "far"),)
    routes = (
        Route(broadcast_path, "n < 2"),
        Route((), "n = 2"),
        Route(shuffle_path, "n < 5"),
        Route(broadcast_path),
    )
    df = frame([(n,) for n in (None, *range(7))], "n int")
    (shuffle_df, shuffle_steps), (shared_df, shared_steps) = split_by_scan(
        df, routes, lambda path: path == broadcast_path
    )
    assert (values(shuffle_df, "n"), shuffle_steps) == ([3, 4], [(shuffle_path, None)])
    assert values(shared_df, "n") == [None, 0, 1, 2, 5, 6]
    assert [
        values(shared_df.filter(condition), "n") for _, condition in shared_steps
    ] == [[0, 1], [None, 5, 6]]
