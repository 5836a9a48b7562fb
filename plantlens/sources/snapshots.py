"""Publishing table states as immutable snapshots and partition-replacing writes.

Plain Parquet folders have no UPDATE or DELETE, so a job that changes a table computes
the next state and writes it as a new snapshot folder; readers of the old state are
never disturbed, because a path that is being read is never overwritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plantlens.session import run_folder


def publish_snapshot(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` to a new folder and return a scan of what was written."""
    df.write.mode("errorifexists").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def new_snapshot(spark: SparkSession, df: DataFrame, job: str) -> DataFrame:
    """Publish ``df`` as a fresh snapshot of ``job`` under the shared folder."""
    return publish_snapshot(df, run_folder(spark, job) + "/snapshot")


def written_small(df: DataFrame, job: str) -> DataFrame:
    """Write a small table, such as one value per group, and return a scan of it.

    Spark then knows its real size when it is joined to a large one: it is broadcast while
    that is allowed, and the large side is not shuffled by a key of which one value may
    hold most rows.
    """
    return new_snapshot(df.sparkSession, df, job)


def replace_table(df: DataFrame, folder: str) -> DataFrame:
    """Replace the whole table at ``folder`` with ``df`` and return the written rows."""
    df.write.mode("overwrite").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def replace_partitions(df: DataFrame, folder: str, partition_col: str) -> None:
    """Overwrite only the partitions present in ``df``; other partitions are kept."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_col).parquet(folder))


DYNAMIC_OVERWRITE = "spark.sql.sources.partitionOverwriteMode"


def overwrite_partitions(df: DataFrame, table: str) -> None:
    """Replace, in catalog table ``table``, exactly the partitions that ``df`` has rows for.

    ``insertInto`` takes the overwrite mode from the session, not from writer options, so
    the session setting is switched to dynamic for this one insert and then restored.
    (With the static default the insert would replace the whole table.)
    """
    spark = df.sparkSession
    previous = spark.conf.get(DYNAMIC_OVERWRITE, "static")
    spark.conf.set(DYNAMIC_OVERWRITE, "dynamic")
    try:
        df.write.insertInto(table, overwrite=True)
    finally:
        spark.conf.set(DYNAMIC_OVERWRITE, previous)
