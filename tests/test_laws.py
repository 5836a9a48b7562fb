"""Properties the jobs promise across runs: a stream restarted part-way gives the same rows
as one run, and archiving neither loses nor repeats documents."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from plantlens.sources.docstore import DocumentStore
from plantlens.sources.tables import load_table

def split_messages(data_dir: str, target: str):
    """Write the message table as two files under ``target``: earlier and later arrivals."""
    table = pq.read_table(os.path.join(data_dir, "sensor_messages.parquet"))
    order = pc.sort_indices(table, sort_keys=[("received_at", "ascending"), ("topic_partition", "ascending"),
                                              ("msg_offset", "ascending")])
    table = table.take(order)
    half = table.num_rows // 2
    folder = os.path.join(target, "sensor_messages.parquet")   # a table stored as a folder of files
    os.makedirs(folder)
    first, second = os.path.join(folder, "part-0.parquet"), os.path.join(folder, "part-1.parquet")
    pq.write_table(table.slice(0, half), first)
    return folder, second, table.slice(half)


def test_archive_moves_every_old_document_once(spark, tiny, scratch_dir):
    docs = load_table(spark, tiny, "device_docs")
    newest = docs.agg(F.max("timestamp")).first()[0]
    cutoff = newest - dt.timedelta(days=7)
    store = DocumentStore.create(spark, os.path.join(scratch_dir, "store"), docs)
    store.archive_old(cutoff)
    store.archive_old(cutoff)        # a repeated run archives nothing twice
    live, archive = store.live().drop("date"), store.archive().drop("date")
    assert live.where(F.col("timestamp") < F.lit(cutoff)).count() == 0
    assert archive.where(F.col("timestamp") >= F.lit(cutoff)).count() == 0
    assert archive.count() == archive.select("doc_id").distinct().count()
    both = live.unionByName(archive)
    assert sorted(both.collect(), key=repr) == sorted(docs.collect(), key=repr)


def test_retention_keeps_exactly_the_recent_documents(spark, tiny, scratch_dir):
    docs = load_table(spark, tiny, "device_docs")
    newest = docs.agg(F.max("timestamp")).first()[0]
    cutoff = newest - dt.timedelta(days=30, hours=5)   # mid-day: one partition is split
    store = DocumentStore.create(spark, os.path.join(scratch_dir, "store"), docs)
    store.apply_retention(cutoff)
    expected = docs.where(F.col("timestamp") >= F.lit(cutoff))
    assert sorted(store.live().drop("date").collect(), key=repr) == sorted(expected.collect(), key=repr)


def test_partition_replacement_keeps_other_partitions(spark, scratch_dir):
    from plantlens.sources.snapshots import overwrite_partitions, replace_partitions
    folder = os.path.join(scratch_dir, "table")
    spark.createDataFrame([(1, "a"), (2, "b")], "v int, d string").write.partitionBy("d").parquet(folder)
    replace_partitions(spark.createDataFrame([(3, "b")], "v int, d string"), folder, "d")
    assert sorted(tuple(r) for r in spark.read.parquet(folder).collect()) == [(1, "a"), (3, "b")]

    name = f"t_{os.path.basename(scratch_dir).replace('-', '_')}"
    spark.createDataFrame([(1, "a"), (2, "b")], "v int, d string").write.partitionBy("d").saveAsTable(name)
    overwrite_partitions(spark.createDataFrame([(3, "b")], "v int, d string"), name)
    assert sorted(tuple(r) for r in spark.table(name).collect()) == [(1, "a"), (3, "b")]
    assert spark.conf.get("spark.sql.sources.partitionOverwriteMode") == "static"


def test_window_sums_match_a_plain_loop():
    import numpy as np
    from plantlens.streaming.monitor import window_sums
    values = np.array([1.0, np.nan, 3.0, 4.25, np.nan, np.nan, np.nan, 8.5, 0.1, 0.2])
    n = 3
    sums, counts = window_sums(values, n)
    for i in range(len(values)):
        window = [v for v in values[max(0, i - n + 1):i + 1] if not np.isnan(v)]
        assert counts[i] == len(window) and sums[i] == round(sum(window) * 1_000_000)
    # A resumed series (last n - 1 values kept) gives the same sums for the new values.
    resumed_sums, resumed_counts = window_sums(values[-(n - 1) - 3:], n)
    assert list(resumed_sums[n - 1:]) == list(sums[-3:]) and list(resumed_counts[n - 1:]) == list(counts[-3:])
