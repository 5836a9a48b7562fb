"""Queries over the device registry, device documents and device alerts: nested-field
filters and rollups, alert generation, health and silence, and document-store
maintenance (retention, archive, re-layout, de-duplication, acknowledgement)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantlens.operators import documents as dc
from plantlens.operators import filters as flt
from plantlens.session import run_folder, use_utc
from plantlens.sources.snapshots import new_snapshot
from plantlens.sources.tables import load_table

AS_OF = dt.datetime(2024, 4, 1, tzinfo=dt.timezone.utc)
TEMPERATURE_TYPE = "temperature_humidity"


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    use_utc(spark)
    return load_table(spark, data_dir, name)


def docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return _t(spark, data_dir, "device_docs")


def warm_documents(spark: SparkSession, data_dir: str, above: float = 25.0) -> DataFrame:
    return docs(spark, data_dir).where(F.col("data.temperature") > above).select(
        "doc_id", "device_id", "timestamp", F.col("data.temperature").alias("temperature"))


WARM_DOCUMENTS_SQL = """
SELECT doc_id, device_id, timestamp, data.temperature AS temperature FROM device_docs WHERE data.temperature > 25"""


def hottest_documents(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The k documents with the highest payload temperature (a top-k report, ties by id)."""
    d = docs(spark, data_dir).where(F.col("data.temperature").isNotNull())
    return flt.top_k(d, k, F.desc("data.temperature"), "doc_id").select(
        "doc_id", "device_id", "timestamp", F.col("data.temperature").alias("temperature"))


HOTTEST_DOCUMENTS_SQL = """
SELECT doc_id, device_id, timestamp, data.temperature AS temperature FROM device_docs
WHERE data.temperature IS NOT NULL ORDER BY data.temperature DESC, doc_id LIMIT 5"""


def low_battery_documents(spark: SparkSession, data_dir: str, below: int = 70) -> DataFrame:
    """Documents reporting a battery level under ``below`` percent; no level never matches."""
    return docs(spark, data_dir).where(F.col("battery_level") < below).select(
        "doc_id", "device_id", "timestamp", "battery_level")


LOW_BATTERY_DOCUMENTS_SQL = """
SELECT doc_id, device_id, timestamp, battery_level FROM device_docs WHERE battery_level < 70"""


def recent_motion(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF, hours: int = 24) -> DataFrame:
    d = docs(spark, data_dir)
    return (d.where((F.col("data.motion_detected")) & (F.col("timestamp") >= F.lit(as_of - dt.timedelta(hours=hours))))
            .select("doc_id", "device_id", "timestamp", F.col("data.motion_intensity").alias("motion_intensity"))
            .orderBy(F.desc("timestamp"), F.desc("doc_id")))


RECENT_MOTION_SQL = """
SELECT doc_id, device_id, timestamp, data.motion_intensity AS motion_intensity FROM device_docs
WHERE data.motion_detected AND timestamp >= TIMESTAMPTZ '2024-04-01 00:00:00+00' - INTERVAL 24 HOUR"""


def latest_documents(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return (docs(spark, data_dir).orderBy(F.desc("timestamp"), F.desc("doc_id")).limit(k)
            .select("doc_id", "device_id", "timestamp", "sensor_type", "battery_level"))


LATEST_DOCUMENTS_SQL = """
SELECT doc_id, device_id, timestamp, sensor_type, battery_level FROM device_docs
ORDER BY timestamp DESC, doc_id DESC LIMIT 10"""


def device_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    d = docs(spark, data_dir).where(F.col("sensor_type") == TEMPERATURE_TYPE)
    return (d.groupBy("device_id").agg(F.avg("data.temperature").alias("avg_temperature"),
                                        F.avg("data.humidity").alias("avg_humidity"),
                                        F.count(F.lit(1)).alias("doc_count"))
            .orderBy(F.desc_nulls_last("avg_temperature"), "device_id"))


DEVICE_AVERAGES_SQL = """
SELECT device_id, avg(data.temperature) AS avg_temperature, avg(data.humidity) AS avg_humidity, count(*) AS doc_count
FROM device_docs WHERE sensor_type = 'temperature_humidity' GROUP BY device_id"""


def document_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    d = docs(spark, data_dir).where(F.col("sensor_type") == TEMPERATURE_TYPE)
    t = F.col("timestamp")
    return (d.groupBy(F.year(t).alias("year"), F.month(t).alias("month"), F.dayofmonth(t).alias("day"))
            .agg(F.avg("data.temperature").alias("avg_temperature"), F.min("data.temperature").alias("min_temperature"),
                 F.max("data.temperature").alias("max_temperature"), F.count(F.lit(1)).alias("doc_count"))
            .orderBy(F.desc("year"), F.desc("month"), F.desc("day")))


DOCUMENT_DAILY_ROLLUP_SQL = """
SELECT CAST(year(timestamp) AS INT) AS year, CAST(month(timestamp) AS INT) AS month, CAST(day(timestamp) AS INT) AS day,
       avg(data.temperature) AS avg_temperature, min(data.temperature) AS min_temperature,
       max(data.temperature) AS max_temperature, count(*) AS doc_count
FROM device_docs WHERE sensor_type = 'temperature_humidity' GROUP BY 1, 2, 3"""


def document_hourly_rollup(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF, hours: int = 24) -> DataFrame:
    d = docs(spark, data_dir).where((F.col("sensor_type") == TEMPERATURE_TYPE)
                                    & (F.col("timestamp") >= F.lit(as_of - dt.timedelta(hours=hours))))
    return (d.groupBy(F.date_trunc("hour", "timestamp").alias("hour"))
            .agg(F.avg("data.temperature").alias("avg_temperature"), F.avg("data.humidity").alias("avg_humidity"),
                 F.count(F.lit(1)).alias("doc_count")).orderBy("hour"))


DOCUMENT_HOURLY_ROLLUP_SQL = """
SELECT date_trunc('hour', timestamp) AS hour, avg(data.temperature) AS avg_temperature,
       avg(data.humidity) AS avg_humidity, count(*) AS doc_count
FROM device_docs WHERE sensor_type = 'temperature_humidity'
  AND timestamp >= TIMESTAMPTZ '2024-04-01 00:00:00+00' - INTERVAL 24 HOUR GROUP BY 1"""


def payload_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return docs(spark, data_dir).agg(
        F.avg("data.temperature").alias("avg_temperature"),
        F.count_if(F.col("data.motion_detected")).alias("motion_events"),
        F.avg("data.light_intensity").alias("avg_light"),
        F.count(F.lit(1)).alias("documents"),
        F.count_distinct("device_id").alias("devices"))


PAYLOAD_OVERVIEW_SQL = """
SELECT avg(data.temperature) AS avg_temperature, count(*) FILTER (WHERE data.motion_detected) AS motion_events,
       avg(data.light_intensity) AS avg_light, count(*) AS documents, count(DISTINCT device_id) AS devices
FROM device_docs"""


def alert_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    a = _t(spark, data_dir, "device_alerts")
    return (a.groupBy("device_id").agg(F.count(F.lit(1)).alias("total_alerts"),
                                        F.count_if(F.col("severity") == "high").alias("high_alerts"),
                                        F.max("timestamp").alias("latest_alert"))
            .orderBy(F.desc("total_alerts"), "device_id"))


ALERT_SUMMARY_SQL = """
SELECT device_id, count(*) AS total_alerts, count(*) FILTER (WHERE severity = 'high') AS high_alerts,
       max(timestamp) AS latest_alert FROM device_alerts GROUP BY device_id"""


def alert_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    a = _t(spark, data_dir, "device_alerts")
    return (a.where(~F.col("acknowledged"))
            .select("alert_id", "device_id", "timestamp", "alert_type", "severity", "message")
            .orderBy(F.desc("timestamp"), F.desc("alert_id")))


ALERT_QUEUE_SQL = """
SELECT alert_id, device_id, timestamp, alert_type, severity, message FROM device_alerts WHERE NOT acknowledged"""


def silent_devices(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF,
                   gap: dt.timedelta = dt.timedelta(minutes=5)) -> DataFrame:
    return dc.silent_devices(_t(spark, data_dir, "devices"), docs(spark, data_dir), as_of, gap).select(
        "device_id", "device_name", "last_seen")


SILENT_DEVICES_SQL = """
SELECT device_id, device_name, last_seen FROM devices d WHERE NOT EXISTS (
  SELECT 1 FROM device_docs x WHERE x.device_id = d.device_id
    AND x.timestamp >= TIMESTAMPTZ '2024-04-01 00:00:00+00' - INTERVAL 5 MINUTE)"""


def device_health(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF,
                  gap: dt.timedelta = dt.timedelta(minutes=5)) -> DataFrame:
    """One row per registered device: volume, last report, latest battery, alerts, silence."""
    devices, d, a = _t(spark, data_dir, "devices"), docs(spark, data_dir), _t(spark, data_dir, "device_alerts")
    cutoff = F.lit(as_of - gap)
    doc_stats = d.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("docs"), F.max("timestamp").alias("last_doc"),
        F.max_by("battery_level", F.when(F.col("battery_level").isNotNull(), F.struct("timestamp", "doc_id")))
        .alias("last_battery"),
        F.count_if(F.col("timestamp") >= cutoff).alias("__recent"))
    alert_stats = a.groupBy("device_id").agg(F.count(F.lit(1)).alias("alerts"),
                                             F.count_if(~F.col("acknowledged")).alias("open_alerts"))
    out = devices.select("device_id").join(doc_stats, "device_id", "left").join(alert_stats, "device_id", "left")
    return out.select("device_id", F.coalesce("docs", F.lit(0)).alias("docs"), "last_doc", "last_battery",
                      F.coalesce("alerts", F.lit(0)).alias("alerts"), F.coalesce("open_alerts", F.lit(0)).alias("open_alerts"),
                      (F.coalesce("__recent", F.lit(0)) == 0).alias("silent"))


DEVICE_HEALTH_SQL = """
SELECT d.device_id, coalesce(x.docs, 0) AS docs, x.last_doc, x.last_battery, coalesce(a.alerts, 0) AS alerts,
       coalesce(a.open_alerts, 0) AS open_alerts, coalesce(x.recent, 0) = 0 AS silent
FROM devices d
LEFT JOIN (SELECT device_id, count(*) AS docs, max(timestamp) AS last_doc,
                  arg_max(battery_level, (timestamp, doc_id)) FILTER (WHERE battery_level IS NOT NULL) AS last_battery,
                  count(*) FILTER (WHERE timestamp >= TIMESTAMPTZ '2024-04-01 00:00:00+00' - INTERVAL 5 MINUTE) AS recent
           FROM device_docs GROUP BY device_id) x ON x.device_id = d.device_id
LEFT JOIN (SELECT device_id, count(*) AS alerts, count(*) FILTER (WHERE NOT acknowledged) AS open_alerts
           FROM device_alerts GROUP BY device_id) a ON a.device_id = d.device_id"""


def document_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return dc.document_alerts(docs(spark, data_dir)).select(
        "doc_id", "device_id", "timestamp", "alert_type", "acknowledged", "severity", "message")


def refresh_last_seen(spark: SparkSession, data_dir: str, publish: bool = True) -> DataFrame:
    out = dc.refresh_last_seen(_t(spark, data_dir, "devices"), docs(spark, data_dir))
    return new_snapshot(spark, out, "devices") if publish else out


REFRESH_LAST_SEEN_SQL = """
SELECT d.device_id, d.device_name, d.location, d.device_type, d.status, d.created_at,
       CASE WHEN d.last_seen IS NULL THEN x.newest WHEN x.newest IS NULL THEN d.last_seen
            ELSE greatest(d.last_seen, x.newest) END AS last_seen
FROM devices d LEFT JOIN (SELECT device_id, max(timestamp) AS newest FROM device_docs GROUP BY device_id) x
ON x.device_id = d.device_id"""


def acknowledge_alerts(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF,
                       before: dt.datetime = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc),
                       alert_type: str = "low_light", publish: bool = True) -> DataFrame:
    """Acknowledge the listed alerts: here every open alert of one type raised before a date."""
    alerts = _t(spark, data_dir, "device_alerts")
    ids = alerts.where(~F.col("acknowledged") & (F.col("alert_type") == alert_type)
                       & (F.col("timestamp") < F.lit(before))).select("alert_id")
    out = dc.acknowledge(alerts, ids, as_of)
    return new_snapshot(spark, out, "device_alerts") if publish else out


ACKNOWLEDGE_ALERTS_SQL = """
SELECT alert_id, device_id, timestamp, alert_type, severity, message,
       CASE WHEN hit THEN true ELSE acknowledged END AS acknowledged, created_at,
       CASE WHEN hit THEN TIMESTAMPTZ '2024-04-01 00:00:00+00' ELSE acknowledged_at END AS acknowledged_at
FROM (SELECT *, (NOT acknowledged AND alert_type = 'low_light'
                 AND timestamp < TIMESTAMPTZ '2024-03-01 00:00:00+00') AS hit FROM device_alerts)"""


def dedupe_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return dc.dedupe_resent(docs(spark, data_dir))


DEDUPE_DOCUMENTS_SQL = """
SELECT * FROM device_docs WHERE doc_id IN (
  SELECT min(doc_id) FROM device_docs
  GROUP BY device_id, timestamp, sensor_type, data, location, battery_level, signal_strength)"""


def _store(spark: SparkSession, data_dir: str, job: str):
    from plantlens.sources import docstore
    return docstore.DocumentStore.create(spark, run_folder(spark, job), docs(spark, data_dir))


def apply_retention(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF, days: int = 30) -> DataFrame:
    """Delete documents older than the cutoff from the day-partitioned store.

    The store is laid out from the table first (``cluster_documents``); retention then
    drops day partitions that expired completely and rewrites only a partition that
    straddles the cutoff. Returns the kept documents.
    """
    store = _store(spark, data_dir, "documents_retention")
    store.apply_retention(as_of - dt.timedelta(days=days))
    return store.live().drop("date")


APPLY_RETENTION_SQL = """
SELECT * FROM device_docs WHERE timestamp IS NULL OR timestamp >= TIMESTAMPTZ '2024-04-01 00:00:00+00' - INTERVAL 30 DAY"""


def archive_old_documents(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF, days: int = 7) -> DataFrame:
    """Move documents older than the cutoff into the archive, then delete them from live.

    The cutoff is computed once. The archive is written before live shrinks, and a
    document already archived is not added again, so a rerun adds nothing. Returns the
    archive after the run.
    """
    store = _store(spark, data_dir, "documents_archive")
    store.archive_old(as_of - dt.timedelta(days=days))
    return store.archive().drop("date")


ARCHIVE_OLD_DOCUMENTS_SQL = """
SELECT * FROM device_docs WHERE timestamp < TIMESTAMPTZ '2024-04-01 00:00:00+00' - INTERVAL 7 DAY"""


def cluster_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-lay documents partitioned by UTC day and sorted by device and time within files."""
    return _store(spark, data_dir, "documents_layout").live()


CLUSTER_DOCUMENTS_SQL = "SELECT *, CAST(timestamp AS DATE) AS date FROM device_docs"
