"""A day-partitioned document store kept as managed catalog tables.

Documents live in a table partitioned by UTC day and laid out sorted by device and
time inside each file (the data-layout replacement for store indexes). Retention and
archiving are expressed with Spark SQL table operations: ``ALTER TABLE ... DROP
PARTITION`` for days that expired completely and a dynamic ``INSERT OVERWRITE`` for a
day that straddles the cutoff, so only affected partitions are touched. A partition
is never overwritten from a scan of itself: kept rows are staged in their own table
first.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantlens.operators.tables import cluster_layout
from plantlens.sources.snapshots import overwrite_partitions


@dataclass
class DocumentStore:
    spark: SparkSession
    database: str

    @property
    def live_table(self) -> str:
        return f"{self.database}.docs"

    @property
    def archive_table(self) -> str:
        return f"{self.database}.docs_archive"

    @classmethod
    def create(cls, spark: SparkSession, location: str, documents: DataFrame) -> "DocumentStore":
        """A new store database at ``location`` holding ``documents`` partitioned by UTC day."""
        database = f"docstore_{uuid.uuid4().hex[:12]}"
        spark.sql(f"CREATE DATABASE {database} LOCATION '{location}'")
        store = cls(spark, database)
        laid_out = cluster_layout(documents.withColumn("date", F.to_date("timestamp")), "date", ["device_id", "timestamp"])
        laid_out.write.partitionBy("date").saveAsTable(store.live_table)
        return store

    def live(self) -> DataFrame:
        return self.spark.table(self.live_table)

    def archive(self) -> DataFrame:
        return self.spark.table(self.archive_table)

    def _partition_dates(self, table: str) -> list[dt.date | None]:
        out = []
        for row in self.spark.sql(f"SHOW PARTITIONS {table}").collect():
            value = row[0].split("=", 1)[1]
            out.append(None if value == "__HIVE_DEFAULT_PARTITION__" else dt.date.fromisoformat(value))
        return out

    def apply_retention(self, cutoff: dt.datetime) -> None:
        """Remove documents with timestamp < cutoff; documents without a timestamp stay."""
        cutoff_utc = cutoff.astimezone(dt.timezone.utc) if cutoff.tzinfo else cutoff
        dates = [d for d in self._partition_dates(self.live_table) if d is not None]
        expired = [d for d in dates if dt.datetime.combine(d + dt.timedelta(days=1), dt.time(),
                                                           tzinfo=cutoff_utc.tzinfo) <= cutoff_utc]
        straddling = [d for d in dates if d not in expired and dt.datetime.combine(d, dt.time(), tzinfo=cutoff_utc.tzinfo) < cutoff_utc]
        if straddling:
            staged = f"{self.database}.staged_{uuid.uuid4().hex[:8]}"
            keep = self.live().where(F.col("date").isin(straddling) & (F.col("timestamp") >= F.lit(cutoff)))
            keep.write.saveAsTable(staged)
            # Days whose rows all expired produce no staged rows; they are dropped below.
            overwrite_partitions(self.spark.table(staged), self.live_table)
            left = {r[0] for r in self.spark.table(staged).select("date").distinct().collect()}
            expired += [d for d in straddling if d not in left]
            self.spark.sql(f"DROP TABLE {staged}")
        if expired:
            specs = ", ".join(f"PARTITION (date='{d.isoformat()}')" for d in sorted(expired))
            self.spark.sql(f"ALTER TABLE {self.live_table} DROP IF EXISTS {specs}")

    def archive_old(self, cutoff: dt.datetime) -> None:
        """Copy documents older than the cutoff into the archive (once), then remove them from live."""
        old = self.live().where(F.col("timestamp") < F.lit(cutoff))
        if not self.spark.catalog.tableExists(self.archive_table):
            old.limit(0).write.partitionBy("date").saveAsTable(self.archive_table)
        fresh = old.join(self.archive().select("doc_id"), "doc_id", "left_anti").select(*self.archive().columns)
        staged = f"{self.database}.staged_{uuid.uuid4().hex[:8]}"
        fresh.write.saveAsTable(staged)
        self.spark.table(staged).write.insertInto(self.archive_table)
        self.spark.sql(f"DROP TABLE {staged}")
        self.apply_retention(cutoff)
