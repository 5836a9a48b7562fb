"""Session settings and shared storage locations used by the jobs.

Jobs never pick a machine-local temporary folder: everything they write lands under
the shared folder named by ``spark.checkpoint.dir``. When a session has none (a
notebook or a unit test), the warehouse directory is used instead and registered as
the checkpoint folder, so lineage cuts and snapshots share one place.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

UTC = "UTC"


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone so zoned timestamps bucket by UTC calendar days and hours."""
    spark.conf.set("spark.sql.session.timeZone", UTC)


def shared_root(spark: SparkSession) -> str:
    """The shared folder for job outputs: ``spark.checkpoint.dir`` if set, else the warehouse."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_plantlens"
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``; runs never share or overwrite each other's files."""
    return f"{shared_root(spark)}/plantlens/{job}/run-{uuid.uuid4().hex}"
