import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from carveout.llm import cluster, texts
from carveout.llm.columns import add_group_row_number
from carveout.llm.components import connected_components
from carveout.llm.sieve import sparse_join
from carveout.llm.texts import TextBlock, iter_text_blocks
from carveout.llm.training import sample_labelled_texts
from tests.compare import to_multiset, physical_plan


@given(
    st.lists(
        st.text("ab é\0\t\n\v\f\r", max_size=40).map(str.encode), min_size=1, max_size=5
    )
)
def test_words_are_split_and_hashed_by_bytes(raw_texts):
    block = TextBlock(raw_texts)
    words = block.words()
    word_bytes = [block.data[start:end] for start, end in zip(words.starts, words.ends)]
    assert word_bytes == [word for text in raw_texts for word in text.split()]
    assert words.counts.tolist() == [len(text.split()) for text in raw_texts]
    hashes = block.hashes(words).tolist()
    assert len(set(hashes)) == len(set(word_bytes)) == len(set(zip(hashes, word_bytes)))


def test_blocks_contain_each_text_exactly_once(monkeypatch):
    monkeypatch.setattr(texts, "BLOCK_BYTES", 5)
    blocks = list(iter_text_blocks(pa.array([b"abc", None, b"defghijkl", b"m", b"n"])))
    assert [(row_slice, block.texts) for row_slice, block in blocks] == [
        (slice(0, 3), [b"abc", b"", b"defghijkl"]),
        (slice(3, 5), [b"m", b"n"]),
    ]


def test_row_numbers_are_consecutive_and_independent_of_partitioning(spark, setting):
    df = spark.range(600).withColumn("group", F.least(F.col("id") % 10, F.lit(2)))
    baseline = to_multiset(add_group_row_number(df, "group", F.col("id"), "number"))
    for group, size in enumerate([60, 60, 480]):
        assert sorted(
            number for _, row_group, number in baseline if row_group == group
        ) == list(range(size))
    setting("spark.sql.shuffle.partitions", "3")
    assert (
        to_multiset(
            add_group_row_number(df.repartition(5), "group", F.col("id"), "number")
        )
        == baseline
    )


@pytest.mark.parametrize("own_limit", ["-1", "10m"])
def test_broadcasts_only_when_measured_size_is_within_limit(
    spark, setting, monkeypatch, own_limit
):
    setting("spark.sql.autoBroadcastJoinThreshold", own_limit)
    monkeypatch.setattr(cluster, "MAX_BROADCAST_BYTES", 2000)
    for extra_bytes, expect_broadcast in ((0, True), (100, False)):
        joined_df = sparse_join(
            spark.range(9), spark.range(100), "id", F.lit(extra_bytes)
        )
        (join_line,) = [
            line for line in physical_plan(joined_df).splitlines() if "Inner" in line
        ]
        assert ("Broadcast" in join_line) is expect_broadcast


def test_buffer_limits_apply_unless_overridden_by_user(spark, setting):
    config_keys = (
        "spark.sql.execution.arrow.maxBytesPerBatch",
        "parquet.hadoop.vectored.io.enabled",
    )
    cluster.distribute_library(spark)
    assert [spark.conf.get(key) for key in config_keys] == [
        str(cluster.ARROW_BATCH_BYTES),
        "false",
    ]
    for key, user_value in zip(config_keys, ("64m", "true")):
        setting(key, user_value)
        cluster.distribute_library(spark)
        assert spark.conf.get(key) == user_value


def test_balanced_sample_is_bounded_and_preserves_rare_classes(spark):
    df = spark.range(3000).select(
        F.col("id").alias("doc_id"),
        F.lit("text").alias("text"),
        (F.col("id") < 40).alias("label"),
    )
    class_counts = dict(
        sample_labelled_texts(df, df, 200, balanced=True)
        .groupBy("label")
        .count()
        .collect()
    )
    assert 170 <= sum(class_counts.values()) <= 200
    assert class_counts[True] >= 35


@pytest.mark.parametrize("edges_per_task", [10_000, 100])
def test_connected_components_are_independent_of_edge_partitioning(
    frame, edges_per_task
):
    nodes = random.Random(1).sample(range(-1000, 1000), 330)
    path = nodes[:200]
    star = nodes[200:300]
    ring = nodes[300:]
    edges = [*zip(path, path[1:]), *zip(ring, np.roll(ring, 1))]
    edges += [(star[0], leaf) for leaf in star]
    roots_df = connected_components(
        frame(edges + edges[:9], "a bigint, b bigint"), edges_per_task
    )
    assert to_multiset(roots_df) == to_multiset(
        (node, min(component))
        for component in (path, star, ring)
        for node in component
        if node != min(component)
    )
