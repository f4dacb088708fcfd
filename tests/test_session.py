"""Tests for running actions concurrently and reading limits from the session config."""

from threading import Barrier

import pytest

from shortlist.session import shuffle_partitions, run_concurrently
from tests.building import settings


def test_actions_run_concurrently_and_inherit_local_properties(spark):
    barrier = Barrier(2, timeout=60)
    context = spark.sparkContext

    def action():
        barrier.wait()
        return context.getLocalProperty("team")

    context.setLocalProperty("team", "ads")
    assert run_concurrently(spark, action, action) == ["ads", "ads"]


def test_error_is_raised_after_other_actions_complete(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(5).count())
        )
    assert counts == [5]


def test_aqe_initial_partition_count_takes_precedence(spark):
    assert shuffle_partitions(spark) == 8
    with settings(
        spark, {"spark.sql.adaptive.coalescePartitions.initialPartitionNum": 4000}
    ):
        assert shuffle_partitions(spark) == 4000
