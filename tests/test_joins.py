import re

import pytest
from pyspark.sql import functions as F

from carveout.operators.joins import fits_broadcast, lookup_join, estimate_max_bytes
from carveout.operators.packing import KeySet, PackedIndex
from tests.compare import to_multiset, physical_plan

HOT_KEY = 7


@pytest.fixture
def children(spark):
    """Skewed child rows: a third share one hot key, a third are null, and some have no parent."""
    key = F.when(F.col("id") % 3 == 0, HOT_KEY).when(
        F.col("id") % 3 == 1, F.col("id") % 1100
    )
    return spark.range(0, 12_000, numPartitions=32).select(
        key.cast("int").alias("link")
    )


@pytest.fixture
def parents(spark):
    return spark.range(1000).withColumn("label", F.concat(F.lit("p"), "id"))


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
@pytest.mark.usefixtures("no_broadcast")
def test_salted_join_matches_plain_join(children, parents, how):
    salted_df = lookup_join(children, parents, {"link": "id"}, how)
    assert "__salt" in physical_plan(salted_df)
    assert to_multiset(salted_df) == to_multiset(
        children.join(parents, children.link == parents.id, how).drop("id")
    )


@pytest.mark.parametrize(
    "layout", ["copies in many partitions", "different rows in one"]
)
@pytest.mark.usefixtures("no_broadcast")
def test_hot_and_null_keys_are_spread_across_partitions(
    children, parents, setting, layout
):
    setting("spark.sql.adaptive.enabled", "false")
    if layout == "different rows in one":
        unique_timestamp = F.timestamp_seconds(F.monotonically_increasing_id())
        children = children.coalesce(1).withColumn("at", unique_timestamp)

    def max_partition_fraction(sample: bool) -> float:
        joined_df = lookup_join(children, parents, {"link": "id"}, sample=sample)
        partition_sizes_df = joined_df.groupBy(F.spark_partition_id()).count()
        return partition_sizes_df.agg(F.max("count") / F.sum("count")).first()[0]

    assert max_partition_fraction(sample=False) > 1 / 3
    assert max_partition_fraction(sample=True) < 1 / 4


@pytest.mark.usefixtures("no_broadcast")
def test_struct_and_composite_keys_are_salted(children, parents):
    nullable_one = F.when(F.col("id") >= 0, 1)
    left_df = children.select(
        F.col("link").cast("bigint").alias("id"), F.lit(1).alias("part")
    )
    right_df = parents.withColumn("part", nullable_one)
    expected = to_multiset(left_df.join(right_df, ["id", "part"]).select("label"))

    composite_join_df = lookup_join(left_df, right_df, ["id", "part"], "inner")
    struct_key = F.struct("id", "part").alias("both")
    struct_join_df = lookup_join(
        left_df.select(struct_key),
        right_df.select(struct_key, "label"),
        ["both"],
        "inner",
    )
    for joined_df in (composite_join_df, struct_join_df):
        assert "__salt" in physical_plan(joined_df)
        assert to_multiset(joined_df.select("label")) == expected


def test_small_parent_table_is_broadcast(children, parents):
    assert "Exchange hashpartitioning" not in physical_plan(
        lookup_join(children, parents, {"link": "id"})
    )


def test_small_child_table_avoids_shuffling_large_parent_table(spark, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "10k")
    parent_df = spark.range(100_000).withColumn("double", F.col("id") * 2)
    child_df = spark.range(4).select((F.col("id") % 2 * 200_000 + 5).alias("link"))
    joined_df = lookup_join(child_df, parent_df, {"link": "id"})
    assert not fits_broadcast(parent_df)
    assert re.findall(
        r"Exchange hashpartitioning\((\w+)", physical_plan(joined_df)
    ) == ["link"]
    assert "SortMergeJoin" not in physical_plan(joined_df)
    assert to_multiset(joined_df) == to_multiset([(5, 10), (200_005, None)] * 2)


def test_chained_lookup_size_is_not_estimated_as_cartesian_product(parents):
    chained_df = lookup_join(parents, parents.toDF("id", "other"), ["id"]).select(
        "id", "other"
    )
    assert estimate_max_bytes(chained_df) <= 2 * estimate_max_bytes(parents)


def test_highly_compressed_table_uses_sort_merge_join(spark, setting, target):
    options = {"parquet.writer.version": "v2", "compression": "zstd"}
    spark.range(0, 2_000_000, numPartitions=1).write.options(**options).parquet(target)
    setting("spark.sql.autoBroadcastJoinThreshold", "1m")
    compressed_df = spark.read.parquet(target)
    assert estimate_max_bytes(compressed_df) < 2**20
    assert not fits_broadcast(compressed_df)
    child_df = spark.range(3_000_000).toDF("link")
    assert "SortMergeJoin" in physical_plan(
        lookup_join(child_df, compressed_df, {"link": "id"}, sample=False)
    )


def test_dataframe_of_unknown_size_is_not_broadcast(spark):
    assert not fits_broadcast(spark.sparkContext.parallelize([(1,)]).toDF("id bigint"))


@pytest.mark.parametrize("largest", [1, 21, 4095])
def test_packed_index_returns_code_for_each_key(frame, largest):
    keys = [-(2**63), -65, -64, -1, 0, 1, 63, 64, 127, 2**40 + 63, 2**63 - 1]
    codes = {key: largest - position % largest for position, key in enumerate(keys)}
    codes_df = frame(codes.items(), "id bigint, code int")
    index = PackedIndex(codes_df, "id", F.col("code"), largest)

    probe_keys = [*keys, *keys, None, 2, -2, 2**40]
    result_df = index.attach(frame(zip(probe_keys), "link bigint"), "link", "code")
    assert to_multiset(result_df) == to_multiset(
        (key, codes.get(key, 0)) for key in probe_keys
    )


def test_packed_index_marks_conflicting_codes_as_mixed(frame):
    codes_df = frame(
        [(5, 1), (5, 2), (6, 3), (6, 3), (7, 1), (7, 3)], "id int, code int"
    )
    index = PackedIndex(codes_df, "id", F.col("code"), largest=3)
    result_df = index.attach(codes_df.select("id").distinct(), "id", "code")
    assert index.mixed > 3
    assert to_multiset(result_df) == to_multiset(
        [(5, index.mixed), (6, 3), (7, index.mixed)]
    )


def test_large_packed_index_uses_shuffled_hash_join(spark, children, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "20k")
    index = PackedIndex(spark.range(0, 640_000, 2), "id", F.lit(1), largest=1)
    result_df = index.attach(children, "link", "code")
    assert "ShuffledHashJoin" in physical_plan(result_df)
    assert to_multiset(result_df) == to_multiset(
        children.selectExpr("link", "if(link % 2 = 0, 1, 0)")
    )


def test_packed_index_stores_64_consecutive_keys_per_row(spark):
    assert PackedIndex(spark.range(6400), "id", F.lit(1), 1).blocks.count() == 100


@pytest.mark.parametrize("limit", ["10m", "-1"])
@pytest.mark.parametrize("link_type", ["int", "decimal(9,0)"])
def test_key_set_membership_is_same_with_and_without_packing(
    frame, setting, limit, link_type
):
    setting("spark.sql.autoBroadcastJoinThreshold", limit)
    key_set = KeySet(
        frame([(1, "a"), (2, "b"), (3, None), (None, "a")], "id bigint, scope string")
    )
    matched_rows = [(1, "a")] * 30
    unmatched_rows = [(1, "b"), (3, None), (None, "a"), (65, "a")]
    df = frame(matched_rows + unmatched_rows, "link int, scope string")
    df = df.withColumn("link", F.col("link").cast(link_type))
    assert key_set.is_small == (limit != "-1")
    assert to_multiset(key_set.select(df, "link", inside=True)) == to_multiset(
        matched_rows
    )
    assert to_multiset(key_set.select(df, "link", inside=False)) == to_multiset(
        unmatched_rows
    )
