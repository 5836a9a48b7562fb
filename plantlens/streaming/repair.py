"""Repair of quarantined messages whose only fault is a day-first timestamp.

The repaired table decides where a message is: history is what the stream appended plus
what was repaired, and a message in the repaired table has left the quarantine. One append
therefore moves a message. If it breaks off half-way, the part that was written has moved
and the rest has not, and the next run moves that rest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantlens.session import run_folder
from plantlens.streaming import messages as msg
from plantlens.streaming.jobs import decoded_stream, read_sink, to_files

DAY_FIRST = r"^\d{2}/\d{2}/\d{4} \d{2}:\d{2}$"
MESSAGE = ["topic_partition", "msg_offset"]


def day_first_time(text: Column) -> Column:
    """The time that 'dd/MM/yyyy HH:mm' names, null for other text and for dates that don't exist."""
    trimmed = F.trim(text)
    part = lambda start, size: F.substring(trimmed, start, size)
    iso = F.concat(part(7, 4), F.lit("-"), part(4, 2), F.lit("-"), part(1, 2), F.lit("T"), part(12, 5), F.lit(":00"))
    return F.when(trimmed.rlike(DAY_FIRST), iso.try_cast("timestamp_ntz"))


class MessageStore:
    """History and quarantine of the message log under one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def load(self, data_dir: str, max_files_per_trigger: int | None = None) -> None:
        """Append all messages not read yet: valid ones to the history, others to the quarantine."""
        decoded = decoded_stream(self.spark, data_dir, max_files_per_trigger)
        history = msg.typed_history(msg.valid_messages(decoded))
        rejects = msg.quarantined(decoded, "received_at")
        self.schemas = {"history": history.schema, "quarantine": rejects.schema}
        for name, rows in (("history", history), ("quarantine", rejects)):
            to_files(rows, f"{self.folder}/{name}", f"{self.folder}/_checkpoint_{name}")
        # A table without rows, so that the repaired messages can be read before there are any.
        self.spark.createDataFrame([], history.schema).write.mode("append").parquet(f"{self.folder}/repaired")

    def repaired(self) -> DataFrame:
        return read_sink(self.spark, f"{self.folder}/repaired", self.schemas["history"])

    def history(self) -> DataFrame:
        return read_sink(self.spark, f"{self.folder}/history", self.schemas["history"]).unionByName(self.repaired())

    def quarantine(self) -> DataFrame:
        rows = read_sink(self.spark, f"{self.folder}/quarantine", self.schemas["quarantine"])
        return rows.join(self.repaired().select(*MESSAGE), MESSAGE, "left_anti").select(*rows.columns)

    def replay(self) -> DataFrame:
        """Move what can be repaired from the quarantine to the history; returns all repaired messages."""
        faulty = msg.decode(self.quarantine().where(F.col("reason") == "invalid_timestamp"))
        fixed = faulty.withColumn("event_time", day_first_time(F.col("timestamp"))).where("event_time is not null")
        fixed.select(*self.schemas["history"].names).write.mode("append").parquet(f"{self.folder}/repaired")
        return self.repaired()


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """The messages that a repair of day-first timestamps adds to the reading history."""
    store = MessageStore(spark, run_folder(spark, "quarantine_replay"))
    store.load(data_dir)
    return store.replay()
