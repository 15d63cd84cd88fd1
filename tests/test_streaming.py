"""Tests for streaming queries across multiple micro-batches, restarts and failures."""

import shutil
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from carveout import WAREHOUSE_PLAN, Database, Tenant, extract_tenant, open_source
from carveout.queries import feeds
from carveout.queries.sql import RECORD_COLUMNS, WITH_OWNERS, kept
from carveout.sources import compaction
from carveout.sources.database import Draft
from carveout.streaming.batches import read_parquet_stream
from carveout.streaming.deliveries import stream_to_tenant
from tests.compare import assert_matches_sql, to_multiset, values
from tests.snapshots import SCHEMAS, Snapshot, arrow_table

NUM_BATCHES = 3

parametrize_streams = pytest.mark.parametrize(
    ("name", "streamed"),
    [
        ("stream_extract_order_history", ["order_records"]),
        ("stream_route_records", ["order_records"]),
        ("stream_prune_audit", ["order_records"]),
        ("stream_repricing_verdicts", ["stock_lines"]),
        ("stream_late_parents", ["order_records", "shop_orders"]),
    ],
)


class FileStreamSource:
    """A snapshot copy whose streamed tables start empty and are appended to one file at a time."""

    def __init__(
        self, snapshot: Snapshot, source_dir: Path, streamed_tables: list[str]
    ):
        self.path = str(source_dir)
        self._streamed = {
            t: pq.read_table(f"{snapshot.path}/{t}.parquet") for t in streamed_tables
        }
        source_dir.mkdir()
        for table in SCHEMAS.keys() - streamed_tables:
            shutil.copy(f"{snapshot.path}/{table}.parquet", source_dir)
        for table in streamed_tables:
            (source_dir / f"{table}.parquet").mkdir()
            self.add(table, arrow_table(table, []))

    def add(self, table: str, rows) -> None:
        table_dir = Path(self.path, f"{table}.parquet")
        pq.write_table(rows, table_dir / f"{len(list(table_dir.iterdir()))}.parquet")

    def add_part(self, batch_index: int) -> None:
        for table, rows in self._streamed.items():
            self.add(table, rows[batch_index::NUM_BATCHES])


@parametrize_streams
@pytest.mark.parametrize(
    "published", [False, True], ids=["before_publishing", "after_publishing"]
)
def test_restart_after_crash_writes_rows_exactly_once(
    spark, messy, tmp_path, target, monkeypatch, name, streamed, published
):
    run_stream = getattr(feeds, name)
    expected_sql = getattr(feeds, f"{name.upper()}_SQL")
    run_stream = (
        run_stream
        if name == "stream_route_records"
        else partial(run_stream, tenant="Velmora")
    )
    source = FileStreamSource(messy, tmp_path / "inbox", streamed)
    publish = Draft.publish
    attempts = []

    def publish_with_failure(draft, **metadata):
        attempts.append(draft)
        if published and draft is attempts[0]:
            publish(draft, **metadata)
        raise OSError("power cut")

    source.add_part(0)
    run_stream(spark, source.path, target=target)
    source.add_part(1)
    with monkeypatch.context() as patch, pytest.raises(Exception, match="power cut"):
        patch.setattr(Draft, "publish", publish_with_failure)
        run_stream(spark, source.path, target=target)
    source.add_part(2)
    assert_matches_sql(
        run_stream(spark, source.path, target=target), messy.sql(expected_sql)
    )
    assert_matches_sql(
        run_stream(spark, source.path, target=target), messy.sql(expected_sql)
    )


@parametrize_streams
def test_long_running_stream_compacts_small_files(
    spark, by_hand, tmp_path, target, monkeypatch, name, streamed
):
    monkeypatch.setattr(compaction, "VERSIONS_PER_MERGE", 2)
    run_stream = getattr(feeds, name)
    expected_sql = getattr(feeds, f"{name.upper()}_SQL")
    run_stream = (
        run_stream
        if name == "stream_route_records"
        else partial(run_stream, tenant="Velmora")
    )
    source = FileStreamSource(by_hand, tmp_path / "inbox", streamed)
    for batch_index in range(NUM_BATCHES):
        source.add_part(batch_index)
        result_df = run_stream(spark, source.path, target=target)
    assert_matches_sql(result_df, by_hand.sql(expected_sql))
    versions = [
        Database(spark, str(path.parent)).open()
        for path in Path(target).rglob("v000001")
    ]
    assert {
        len(table.paths)
        for version in versions
        for table in version.manifest.tables.values()
    } == {1}
    # All records fall on the same day, so the daily counts never have a second part to compact.
    was_compacted = max(version.number for version in versions) > NUM_BATCHES
    assert was_compacted is (name != "stream_prune_audit")


def test_repricing_drop_verdict_persists_across_batches(
    spark, by_hand, tmp_path, target
):
    source = FileStreamSource(by_hand, tmp_path / "inbox", ["stock_lines"])
    verdicts = []
    for department_id in (10, 20, 10):
        stock_line = (72, "reevaluationgoods", department_id)
        source.add("stock_lines", arrow_table("stock_lines", [stock_line]))
        verdicts += feeds.stream_repricing_verdicts(
            spark, source.path, "Velmora", target
        ).collect()
    assert verdicts == [(72, 1, 0, "keep"), (72, 2, 1, "drop"), (72, 3, 1, "drop")]


def test_records_are_buffered_until_parent_order_arrives(
    spark, messy, tmp_path, target
):
    source = FileStreamSource(
        messy, tmp_path / "inbox", ["order_records", "shop_orders"]
    )

    def ingest_table(table: str):
        source.add(table, pq.read_table(f"{messy.path}/{table}.parquet"))
        verdicts_df = feeds.stream_late_parents(spark, source.path, "Velmora", target)
        return set(values(verdicts_df, "verdict")), Database(spark, target).open()

    def query_expected_records(condition: str):
        select_sql = f"SELECT {RECORD_COLUMNS} FROM owned_records WHERE {condition}"
        return messy.sql(f"{WITH_OWNERS} {select_sql}")

    verdicts, version = ingest_table("order_records")
    assert verdicts == {"waiting"}
    assert_matches_sql(
        version.table("order_records"), query_expected_records("order_id IS NULL")
    )
    assert_matches_sql(
        version.table("waiting"), query_expected_records("order_id IS NOT NULL")
    )

    verdicts, version = ingest_table("shop_orders")
    is_orphan = "coalesce(order_id NOT IN (SELECT id FROM shop_orders), false)"
    assert verdicts == {"waiting", "keep", "drop"}
    assert_matches_sql(
        version.table("order_records"),
        query_expected_records(f"{kept()} AND NOT {is_orphan}"),
    )
    assert_matches_sql(version.table("waiting"), query_expected_records(is_orphan))


def test_running_stream_appends_to_extracted_database(spark, by_hand, tmp_path, target):
    initial_version = extract_tenant(spark, by_hand.path, target, "Velmora", "app")
    extractor = open_source(spark, by_hand.path, WAREHOUSE_PLAN)
    source = FileStreamSource(by_hand, tmp_path / "inbox", ["order_records"])
    for order_id in (101, 105):
        source.add(
            "order_records", arrow_table("order_records", [(order_id, "services")])
        )
    table_dir = f"{source.path}/order_records.parquet"
    schema = extractor.tables["order_records"].schema
    stream_df = read_parquet_stream(spark, table_dir, schema, files_per_batch=1)

    query = stream_to_tenant(
        extractor, Tenant("Velmora"), target, "order_records", stream_df, "1 second"
    )
    query.processAllAvailable()
    query.stop()

    latest_version = Database(spark, target).open()
    added_df = latest_version.table("order_records").exceptAll(
        initial_version.table("order_records")
    )
    assert (
        values(added_df, "order_id"),
        latest_version.number,
        latest_version.facts["app_name"],
    ) == ([105], 4, "app")
    assert to_multiset(latest_version.table("shop_orders")) == to_multiset(
        initial_version.table("shop_orders")
    )
