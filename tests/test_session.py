import time

import pytest

from carveout.session import (
    MAX_CONCURRENT_ACTIONS,
    SHUFFLE_PARTITIONS_KEY,
    run_concurrently,
    tune_shuffle_partitions,
)


def test_shuffle_partitions_scale_with_source_size_unless_configured(spark):
    session = spark.newSession()
    tune_shuffle_partitions(session, 10 * 2**40)
    assert session.conf.get(SHUFFLE_PARTITIONS_KEY) == "8"
    session.conf.unset(SHUFFLE_PARTITIONS_KEY)
    tune_shuffle_partitions(session, 10 * 2**40)
    assert session.conf.get(SHUFFLE_PARTITIONS_KEY) == "20480"


def test_run_concurrently_preserves_order_and_local_properties(spark):
    context = spark.sparkContext
    context.setLocalProperty("label", "split")
    results = run_concurrently(
        spark, lambda n: (n, context.getLocalProperty("label")), range(20)
    )
    context.setLocalProperty("label", None)
    assert results == [(n, "split") for n in range(20)]


def test_failure_waits_for_running_actions_and_cancels_pending_ones(spark):
    started, finished = [], []

    def action(index: int) -> None:
        if index == 1:
            raise OSError("second")
        started.append(index)
        time.sleep(2 if index == 0 else 0.2)
        finished.append(index)

    with pytest.raises(OSError, match="second"):
        run_concurrently(spark, action, range(10 * MAX_CONCURRENT_ACTIONS))
    assert sorted(started) == sorted(finished)
    assert len(started) < 5 * MAX_CONCURRENT_ACTIONS
