"""Landing raw device documents in a day-partitioned store, exactly once.

The lines are read as a stream, so its checkpoint knows what has been read. Each
micro-batch is parsed once and split: documents go to the store, every other line goes to
a quarantine as it came. Both are partitioned by batch id, and a batch that is replayed
after a failure replaces its own partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plantlens.functions.payload import NUMBER, computed_once, is_a, parse_objects, typed_field
from plantlens.session import run_folder
from plantlens.sources.schemas import DEVICE_DOCS, DOC_PAYLOAD
from plantlens.streaming.jobs import drain
from plantlens.streaming.messages import stream_table

# ISO-8601 date-time with an offset from UTC.
ISO_OFFSET = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})$"
OTHER = "array<struct<name: string, value: double>>"
DOCUMENT = T.StructType([
    T.StructField("line_id", T.LongType()),
    *[DEVICE_DOCS[name] for name in ("device_id", "timestamp", "sensor_type", "data")],
    T.StructField("other", T.ArrayType(T.StructType([T.StructField("name", T.StringType()), T.StructField("value", T.DoubleType())]))),
    *[DEVICE_DOCS[name] for name in ("location", "battery_level", "signal_strength")],
    T.StructField("date", T.DateType()),
])


def other_numbers(data: Column) -> Column:
    """Number fields of the payload that the store has no column for, by name."""
    known = [field.name for field in DOC_PAYLOAD.fields]
    entries = F.map_entries(F.try_variant_get(data, "$", "map<string, variant>"))
    number = F.filter(entries, lambda x: ~x["key"].isin(known) & F.schema_of_variant(x["value"]).rlike(NUMBER))
    found = F.transform(number, lambda x: F.struct(x["key"].alias("name"), F.try_variant_get(x["value"], "$", "double").alias("value")))
    return F.coalesce(F.array_sort(found), F.array().cast(OTHER)).cast(OTHER)


def parse_documents(lines: DataFrame) -> DataFrame:
    """Add the fields of each device document to ``lines`` (line_id, line); ``timestamp`` is null where a line is none.

    A document needs a text ``device_id`` and a ``timestamp`` with an offset from UTC. Other
    fields that are absent or of another type are null.
    """
    parsed = parse_objects(lines, "line", "__p")
    whole = F.col("__p")
    time = F.try_variant_get(whole, "$.timestamp", "string")
    text = F.schema_of_variant(F.try_variant_get(whole, "$.timestamp", "variant")) == "STRING"
    device = typed_field(whole, DEVICE_DOCS["device_id"])
    parsed = computed_once(parsed, {"__data": F.try_variant_get(whole, "$.data", "variant"), "device_id": device,
                                    "timestamp": F.when(device.isNotNull() & text & time.rlike(ISO_OFFSET), time.try_cast("timestamp"))})
    data = F.when(is_a("__data", "OBJECT"), F.col("__data"))
    fields = F.struct(*[typed_field(data, field) for field in DOC_PAYLOAD.fields])
    return computed_once(parsed, {
        "data": F.when(data.isNotNull(), fields), "other": other_numbers(data), "date": F.to_date("timestamp"),
        **{name: typed_field(whole, DEVICE_DOCS[name]) for name in ("sensor_type", "location", "battery_level", "signal_strength")},
    }).drop("__p", "__data")


def replace_batch(rows: DataFrame, path: str, batch_id: int, *by: str) -> None:
    """Write a batch's rows to partitions of its own, replacing those of an earlier attempt.

    Rows are spread by day and size: a full day gets several files, a nearly empty one a single file.
    """
    if by:
        rows = rows.hint("rebalance", *by)
    (rows.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*by, "batch_id").parquet(path))


def land_documents(spark: SparkSession, data_dir: str, folder: str, max_files_per_trigger: int | None = None) -> dict[str, DataFrame]:
    """Land all lines not landed yet in ``folder``; returns the store and the quarantine (line_id, line)."""
    lines = stream_table(spark, data_dir, "device_docs_json", max_files_per_trigger)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        replace_batch(batch.where("timestamp is not null").select(*DOCUMENT.names), f"{folder}/documents", batch_id, "date")
        replace_batch(batch.where("timestamp is null").select("line_id", "line"), f"{folder}/quarantine", batch_id)
        batch.unpersist()

    drain(parse_documents(lines).writeStream.foreachBatch(write).option("checkpointLocation", f"{folder}/_checkpoint"))
    stored = {"documents": DOCUMENT, "quarantine": lines.schema}
    return {name: spark.read.schema(schema).parquet(f"{folder}/{name}").select(*schema.names) for name, schema in stored.items()}


def document_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The document store after landing every raw device document."""
    return land_documents(spark, data_dir, run_folder(spark, "document_ingest"))["documents"]
