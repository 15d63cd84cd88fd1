from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from carveout import Database, load_tables
from carveout.errors import PlanError, StorageError
from carveout.sources import compaction
from carveout.sources.family import read_family, split_family
from carveout.sources.merge import upsert_aggregates, replace_by_key
from carveout.sources.scratch import materialize, materialized, create_scratch_folder
from carveout.sources.snapshot import load_catalog_tables
from tests.compare import to_multiset, get_file_mtimes, values


@pytest.fixture
def database(spark, target) -> Database:
    """Create a database with one table holding ids 0 to 39 across four files."""
    database = Database(spark, f"{target} 100%")
    with database.create() as draft:
        draft.write(
            "numbers", spark.range(0, 40, numPartitions=4).withColumn("n", F.col("id"))
        )
        draft.publish(colour="red")
    return database


def test_draft_is_not_visible_until_published(spark, database):
    first_version = database.open()
    with database.revise() as draft:
        draft.append("numbers", first_version.table("numbers"))
        draft.write("other", spark.range(1))
        assert draft.table("numbers").count() == 80
        assert database.open().tables().keys() == {"numbers"}
        second_version = draft.publish(size="large")
    assert database.open().facts == {"colour": "red", "size": "large"}
    assert [v.table("numbers").count() for v in (first_version, second_version)] == [
        40,
        80,
    ]
    assert second_version.added("numbers").count() == 40


def test_compaction_merges_small_parts_and_skips_large_ones(
    spark, database, monkeypatch
):
    first_version = database.open()
    (large_part,) = first_version.stored("numbers").paths
    monkeypatch.setattr(compaction, "VERSIONS_PER_MERGE", 3)
    monkeypatch.setattr(
        compaction,
        "SMALL_PART_BYTES",
        database.files.size(first_version.locate(large_part)),
    )
    for id_ in (40, 41):
        with database.revise() as draft:
            row_df = spark.range(id_, id_ + 1, numPartitions=1).withColumn(
                "n", F.col("id")
            )
            draft.append("numbers", row_df)
            compaction.compact_small_parts(draft.publish(), {"numbers": None})
    compacted = database.open()
    assert compacted.stored("numbers").paths == (large_part, "v000004/numbers")
    assert (values(compacted.table("numbers"), "id"), compacted.facts) == (
        [*range(42)],
        first_version.facts,
    )


def test_compacted_aggregates_keep_disjoint_key_ranges_and_accept_upserts(
    spark, target, monkeypatch
):
    monkeypatch.setattr(compaction, "VERSIONS_PER_MERGE", 3)
    monkeypatch.setattr(compaction, "MERGED_FILE_BYTES", 1500)
    database = Database(spark, target)
    for keys_df in [*(spark.range(start, 30, 3) for start in range(3)), spark.range(1)]:
        with database.revise() as draft:
            upsert_aggregates(
                draft, "totals", "id", keys_df.withColumn("n", F.lit(1)), {"n": F.sum}
            )
            compaction.compact_small_parts(draft.publish(), {"totals": "id"})
    latest_version = database.open()
    assert {file.partition("/")[0] for file in latest_version.files("totals")} == {
        "v000004",
        "v000005",
    }
    rewritten_ids = values(latest_version.added("totals"))
    assert rewritten_ids == list(range(len(rewritten_ids)))
    assert to_multiset(latest_version.table("totals")) == to_multiset(
        (key, 1 + (key == 0)) for key in range(30)
    )


def test_unpublished_draft_is_rolled_back(spark, database):
    mtimes_before = get_file_mtimes(database.path)
    with database.revise() as draft:
        draft.write("numbers", spark.range(1))
    assert get_file_mtimes(database.path) == mtimes_before


def test_second_concurrent_writer_fails_to_publish(spark, database):
    with database.revise() as first_draft, database.revise() as second_draft:
        first_draft.write("mine", spark.range(1))
        first_draft.publish()
        with pytest.raises(StorageError, match="another job"):
            second_draft.publish()
    assert database.open().tables().keys() == {"numbers", "mine"}


def test_rejects_schema_mismatch_and_invalid_table_names(spark, database):
    with database.revise() as draft:
        with pytest.raises(
            StorageError, match="table numbers is struct<id:bigint,n:bigint>"
        ):
            draft.append("numbers", spark.range(1))
        for name in ("../escape", "_hidden", "a/b", ""):
            with pytest.raises(StorageError, match="folder name"):
                draft.write(name, spark.range(1))


def test_replace_by_key_rewrites_only_changed_files(frame, database):
    keys_df = frame([(1,), (2,), (15,), (77,), (88,)], "id bigint")
    updates_df = frame([(1, None), (15, 15), (77, 0)], "id bigint, n bigint")
    files_before = set(database.open().table("numbers").inputFiles())
    with database.revise() as draft:
        assert replace_by_key(draft, "numbers", "id", keys_df, updates_df)
        merged_df = draft.publish().table("numbers")
    expected = {id_: id_ for id_ in range(40) if id_ != 2} | {1: None, 77: 0}
    assert to_multiset(merged_df) == to_multiset(expected.items())
    assert len(files_before & set(merged_df.inputFiles())) == 3

    with database.revise() as draft:
        assert not replace_by_key(draft, "numbers", "id", keys_df, updates_df)


def test_upsert_aggregates_handles_null_and_new_keys(spark, frame, target):
    database = Database(spark, target)
    for batch in ([(None, 1), (1, 1)], [(None, 2), (None, 3)], [(2, 5)], []):
        with database.revise() as draft:
            upsert_aggregates(
                draft, "totals", "id", frame(batch, "id int, n int"), {"n": F.sum}
            )
            draft.publish()
    assert to_multiset(database.open().table("totals")) == to_multiset(
        [(None, 6), (1, 1), (2, 5)]
    )


def test_upsert_of_adjacent_keys_rewrites_one_file(spark, setting, monkeypatch, target):
    monkeypatch.setattr("carveout.sources.merge.MIN_CLUSTERED_BYTES", 0)
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    database, file_sets = Database(spark, target), []
    for keys_df in (spark.range(8000), spark.range(7900, 8100)):
        with database.revise() as draft:
            upsert_aggregates(
                draft, "totals", "id", keys_df.withColumn("n", F.lit(1)), {"n": F.sum}
            )
            file_sets.append(set(draft.publish().table("totals").inputFiles()))
    assert (len(file_sets[0]), len(file_sets[0] - file_sets[1])) == (8, 1)
    assert database.open().table("totals").agg(F.count("*"), F.sum("n")).first() == (
        8100,
        8200,
    )


@pytest.mark.parametrize("key_type", ["bigint", "string"])
def test_small_batch_reads_only_matching_buckets(
    spark, setting, monkeypatch, target, key_type
):
    monkeypatch.setattr("carveout.sources.merge.MIN_CLUSTERED_BYTES", 0)
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    database = Database(spark, target)

    def upsert_range(start: int, stop: int) -> set[str]:
        batch_df = spark.range(start, stop).select(
            F.col("id").cast(key_type), F.lit(1).alias("n")
        )
        with database.revise() as draft:
            upsert_aggregates(draft, "totals", "id", batch_df, {"n": F.sum})
            return draft.publish().files("totals")

    unchanged_files = upsert_range(0, 8000) & upsert_range(4000, 4001)
    assert len(unchanged_files) == 7
    original_contents = {
        file: Path(target, file).read_bytes() for file in unchanged_files
    }
    # Deliberately corrupt the other buckets so that reading any of them would fail.
    for file in unchanged_files:
        Path(target, file).write_bytes(b"unreadable")
    assert unchanged_files <= upsert_range(4000, 4001)
    for file, content in original_contents.items():
        Path(target, file).write_bytes(content)
    assert database.open().table("totals").agg(F.count("*"), F.max("n")).first() == (
        8000,
        3,
    )


def test_loads_snapshot_from_parquet_files_and_directories(spark, tmp_path):
    spark.range(1).toPandas().to_parquet(tmp_path / "file.parquet")
    spark.range(2).write.parquet(str(tmp_path / "suffixed.parquet"))
    spark.range(3).write.parquet(str(tmp_path / "bare"))
    (tmp_path / "README.txt").write_text("not a table")
    counts = {
        name: df.count() for name, df in load_tables(spark, str(tmp_path)).items()
    }
    assert counts == {"file": 1, "suffixed": 2, "bare": 3}
    with pytest.raises(PlanError, match="no table gone, lost"):
        load_tables(spark, str(tmp_path), ["file", "gone", "lost"])
    with pytest.raises(StorageError, match="no folder"):
        load_tables(spark, str(tmp_path / "elsewhere"))


def test_loads_snapshot_from_catalog_namespace(spark):
    spark.sql("CREATE DATABASE network")
    spark.range(3).write.format("orc").saveAsTable("network.orders")
    assert values(load_catalog_tables(spark, "network")["orders"]) == [0, 1, 2]


def test_read_family_unions_per_category_tables(spark, frame):
    source_df = frame([("a", 1), ("b", 1), ("B", 2)], "category string, id int")
    category_tables = split_family(source_df, "{category}_prices", ["a", "b", "c"])
    category_tables["b_prices"] = category_tables["b_prices"].withColumn(
        "extra", F.lit("x")
    )
    union_df = read_family(spark, category_tables, "{category}_prices", ["a", "b", "c"])
    assert to_multiset(union_df) == to_multiset([("a", 1, None), ("b", 1, "x")])
    with pytest.raises(PlanError, match="d_prices"):
        read_family(spark, category_tables, "{category}_prices", ["a", "d"])


def test_scratch_tables_are_written_to_shared_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )

    def get_first_file(df) -> Path:
        return Path(urlparse(df.inputFiles()[0]).path)

    persistent_file = get_first_file(materialize(spark.range(3), "test"))
    with materialized(spark.range(3), "test") as df:
        temp_file = get_first_file(df)
    assert all(
        file.is_relative_to(urlparse(checkpoint_dir).path)
        for file in (persistent_file, temp_file)
    )
    assert persistent_file.exists() and not temp_file.exists()


def test_rejects_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(StorageError, match=r"spark\.checkpoint\.dir"):
        create_scratch_folder(SimpleNamespace(conf={}, sparkContext=context), "test")
