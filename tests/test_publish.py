"""Messages written like a topic: one partition per key, in order, by as many tasks as they need."""

from __future__ import annotations

import datetime as dt
import glob

import pytest

from plantlens.plans.jobs import publish_messages


@pytest.fixture
def small_tasks(spark):
    """Keep Spark from merging the shuffle partitions of so few rows."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_a_busy_key_is_written_by_several_tasks_in_order(spark, scratch_dir, small_tasks):
    start = dt.datetime(2024, 1, 1)
    rows = [(key, f"{key}{i}", start + dt.timedelta(minutes=i)) for key, n in (("busy", 200), ("a", 5), ("b", 5)) for i in range(n)]
    messages = spark.createDataFrame(rows[::-1], "key string, value string, timestamp timestamp_ntz").repartition(4)
    publish_messages(messages, f"{scratch_dir}/topic", partitions=2, block_rows=400)
    files = {path: [tuple(r) for r in spark.read.parquet(path).select("key", "value").collect()]
             for path in sorted(glob.glob(f"{scratch_dir}/topic/topic_partition=*/*.parquet"))}
    for key, n in (("busy", 200), ("a", 5), ("b", 5)):
        holding = [path for path, found in files.items() if any(k == key for k, _ in found)]
        assert len({path.rsplit("/", 1)[0] for path in holding}) == 1 and (len(holding) > 1) == (key == "busy")
        assert [value for path in holding for k, value in files[path] if k == key] == [f"{key}{i}" for i in range(n)]
