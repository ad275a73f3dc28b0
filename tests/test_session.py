"""Session helpers: concurrent work, bounded caching, spreading small inputs."""

from __future__ import annotations

import pytest

from hedonic import session


def test_concurrently_keeps_task_order_and_raises(spark):
    results = session.concurrently([lambda i=i: spark.range(i + 1).count() for i in range(5)])
    assert results == [1, 2, 3, 4, 5]

    def broken():
        raise ValueError("boom")

    with pytest.raises(ValueError, match="boom"):
        session.concurrently([lambda: 1, broken])


def test_cached_frames_are_bounded_per_session(spark):
    frames = [session.cache_for_passes(spark.range(10).selectExpr(f"id + {i} AS x"))
              for i in range(session.MAX_CACHED + 2)]
    for f in frames:
        f.count()
    cached = [f for f in frames if f.storageLevel.useMemory or f.storageLevel.useDisk]
    assert len(cached) <= session.MAX_CACHED
    assert frames[-1].is_cached


def test_small_inputs_are_spread_over_all_cores(spark):
    one = spark.range(100).coalesce(1)
    spread = session.spread(one)
    assert spread.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    big = spark.range(100).repartition(spark.sparkContext.defaultParallelism * 2)
    assert session.spread(big) is big
