from collections.abc import Iterator

import pytest
from pyspark.sql import functions as F

from carveout.llm import cluster, sieve
from carveout.llm.sieve import sparse_join
from tests.compare import to_multiset


@pytest.fixture(autouse=True)
def nothing_is_small(monkeypatch):
    monkeypatch.setattr(cluster, "MAX_BROADCAST_BYTES", -1)


def shuffle_row_counts(plan) -> Iterator[int]:
    """Yield the number of rows written by each shuffle in an executed plan."""
    node_name = plan.nodeName()
    if node_name == "Exchange":
        yield plan.metrics().apply("shuffleRecordsWritten").value()
    if node_name == "AdaptiveSparkPlan":
        yield from shuffle_row_counts(plan.executedPlan())
    if node_name.endswith("QueryStage"):
        yield from shuffle_row_counts(plan.plan())
    for child_index in range(plan.children().size()):
        yield from shuffle_row_counts(plan.children().apply(child_index))


@pytest.mark.parametrize(
    ("sieve_bits", "how"), [(20, "inner"), (20, "left"), (1, "left")]
)
def test_sparse_join_matches_regular_join(
    frame, cluttered, monkeypatch, sieve_bits, how
):
    monkeypatch.setattr(sieve, "SIEVE_BITS", sieve_bits)
    join_keys = [None, "", "7", *map(str, range(300))]
    left_df = cluttered(frame(enumerate(join_keys), "salt int, word string"))
    right_df = frame(
        enumerate([None, "", "7", "7", *join_keys[::5]]), "partner int, word string"
    )
    joined_df = sparse_join(
        left_df, right_df, "word", spread_by="salt", keep_unmatched=how == "left"
    )
    expected_df = left_df.join(right_df, "word", how)
    assert (joined_df.columns, to_multiset(joined_df)) == (
        expected_df.columns,
        to_multiset(expected_df),
    )


@pytest.mark.parametrize("partners", [0, 500])
def test_unmatched_rows_are_not_shuffled(spark, partners):
    right_df = spark.range(partners).withColumn("partner", F.col("id") + 1)
    joined_df = sparse_join(spark.range(20_000), right_df, "id", keep_unmatched=True)
    assert len(joined_df.collect()) == 20_000
    num_shuffled = sum(
        shuffle_row_counts(joined_df._jdf.queryExecution().executedPlan())
    )
    assert 2 * partners <= num_shuffled <= 2 * partners + 10


def test_skewed_key_is_spread_across_partitions(spark, frame, setting):
    setting("spark.sql.adaptive.enabled", "false")
    left_df = spark.range(9000).withColumn("key", F.col("id") % 3)
    joined_df = sparse_join(left_df, frame([(1,)], "key bigint"), "key", spread_by="id")
    rows_per_partition = to_multiset(joined_df.select(F.spark_partition_id()))
    assert (
        rows_per_partition.total() == 3000 and max(rows_per_partition.values()) < 1000
    )
