"""Alert episodes: an unbroken run of messages with one alert is one problem, notified once.

The monitor's rows arrive in micro-batches. Open episodes are a small table, one row per
sensor and alert at most, written anew with each batch beside what the batch finished and
started. A batch reads the table of the batch before it, so one that is replayed after a
failure starts from the same state and replaces what it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantlens.operators.timeseries import STREAM_RULES
from plantlens.session import run_folder
from plantlens.streaming import monitor as mon
from plantlens.streaming.jobs import decoded_stream, drain
from plantlens.streaming.messages import ARRIVAL_ORDER, valid_messages

EPISODE = ("sensor_id string, alert string, first_partition int, first_offset bigint, "
           "started_at timestamp, last_at timestamp, messages bigint")
COLUMNS = [column.split(" ")[0] for column in EPISODE.split(", ")]
KEY = ["sensor_id", "alert"]


def runs(results: DataFrame, held: DataFrame) -> DataFrame:
    """Unbroken runs of each alert within a batch; run 0 goes on with the episode held open before."""
    kinds = F.array(*[F.lit(name) for name, _ in STREAM_RULES])
    rows = (results.select("sensor_id", *ARRIVAL_ORDER, "alerts", F.explode(kinds).alias("alert"))
            .withColumn("on", F.array_contains("alerts", F.col("alert"))).drop("alerts")
            .join(held.select(*KEY, F.lit(True).alias("held")), KEY, "left"))
    order = Window.partitionBy(*KEY).orderBy(*ARRIVAL_ORDER)
    before = F.coalesce(F.lag("on").over(order), "held", F.lit(False))
    rows = rows.withColumns({"starts": (F.col("on") & ~before).cast("int"), "latest": F.lead("on").over(order).isNull()})
    arrival = F.struct(*ARRIVAL_ORDER)
    found = (rows.withColumn("run", F.sum("starts").over(order)).where("on").groupBy(*KEY, "run")
             .agg(F.min(arrival).alias("first"), F.max("received_at").alias("last_at"), F.count("*").alias("messages"), F.max("latest").alias("ongoing")))
    return found.select(*KEY, "run", F.col("first.topic_partition").alias("first_partition"), F.col("first.msg_offset").alias("first_offset"),
                        F.col("first.received_at").alias("started_at"), "last_at", "messages", "ongoing")


def carried(held: DataFrame, found: DataFrame, results: DataFrame) -> DataFrame:
    """Episodes held open before the batch, with the rows it adds; silent sensors keep theirs open."""
    more = found.where("run = 0").select(*KEY, F.col("last_at").alias("later"), F.col("messages").alias("more"), "ongoing")
    seen = results.select("sensor_id").distinct().withColumn("seen", F.lit(True))
    return (held.join(more, KEY, "left").join(seen, "sensor_id", "left")
            .withColumns({"last_at": F.coalesce("later", "last_at"), "messages": F.col("messages") + F.coalesce("more", F.lit(0)),
                          "ongoing": F.coalesce("ongoing", F.col("seen").isNull())})
            .select(*COLUMNS, "ongoing"))


def track_episodes(folder: str):
    """The batch function: notifications of new episodes, finished episodes and those still open."""

    def write(results: DataFrame, batch_id: int) -> None:
        spark = results.sparkSession
        results.persist()
        held = (spark.read.schema(EPISODE).parquet(f"{folder}/open/batch_id={batch_id - 1}") if batch_id
                else spark.createDataFrame([], EPISODE))
        found = runs(results, held).persist()
        new = found.where("run > 0").select(*COLUMNS, "ongoing")
        episodes = carried(held, found, results).unionByName(new).persist()
        for name, rows in (("notifications", new.select(*COLUMNS[:5])), ("finished", episodes.where("not ongoing").select(*COLUMNS)),
                           ("open", episodes.where("ongoing").select(*COLUMNS))):
            rows.write.mode("overwrite").parquet(f"{folder}/{name}/batch_id={batch_id}")
        for frame in (episodes, found, results):
            frame.unpersist()

    return write


def run_episodes(spark: SparkSession, data_dir: str, folder: str, n: int = 10, max_files_per_trigger: int | None = None) -> dict[str, DataFrame]:
    """Follow the message log from where the last run in ``folder`` stopped; returns episodes and notifications."""
    valid = valid_messages(decoded_stream(spark, data_dir, max_files_per_trigger))
    results = mon.monitor_rows(mon.moving_averages(valid, n), "received_at")
    drain(results.writeStream.foreachBatch(track_episodes(folder)).option("checkpointLocation", f"{folder}/_checkpoint"))
    stored = {name: spark.read.schema(f"{EPISODE}, batch_id bigint").parquet(f"{folder}/{name}") for name in ("finished", "open", "notifications")}
    latest = stored["open"].where(F.col("batch_id") == last_batch(spark, f"{folder}/open"))
    episodes = (stored["finished"].select(*COLUMNS, F.lit(False).alias("ongoing"))
                .unionByName(latest.select(*COLUMNS, F.lit(True).alias("ongoing"))))
    return {"episodes": episodes, "notifications": stored["notifications"].select(*COLUMNS[:5])}


def last_batch(spark: SparkSession, path: str) -> int:
    """The highest batch id under ``path``, also where that batch left no rows."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    found = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(folder)
    return max(int(x.getPath().getName().split("=")[1]) for x in found if "=" in x.getPath().getName())


def stream_alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every alert episode of the message log, and whether it is still going on."""
    return run_episodes(spark, data_dir, run_folder(spark, "stream_alert_episodes"))["episodes"]
