"""Device documents: nested payload filters and rollups, alert rules, de-duplication of
re-sent documents, device health and last-seen refresh."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Alert rules on document payloads: (alert_type, predicate, severity, message template).
ALERT_RULES = [
    ("high_temperature", lambda d: d.getField("temperature") > 30, "high",
     lambda d: F.format_string("Temperature %.1f°C above 30°C", d.getField("temperature"))),
    ("motion_detected", lambda d: d.getField("motion_detected") & (d.getField("motion_intensity") > 7), "medium",
     lambda d: F.format_string("Motion detected, intensity %d", d.getField("motion_intensity"))),
    ("low_light", lambda d: d.getField("light_intensity") < 100, "low",
     lambda d: F.format_string("Low light level %d lux", d.getField("light_intensity"))),
]


def document_alerts(docs: DataFrame) -> DataFrame:
    """One unacknowledged alert per rule a document meets; null fields meet no rule.

    The alert id hashes the document and the rule, so re-running yields the same ids.
    Works on a batch or a stream (the rules are a stateless projection).
    """
    d = F.col("data")
    hits = F.array(*[F.when(F.coalesce(rule(d), F.lit(False)),
                            F.struct(F.lit(name).alias("alert_type"), F.lit(sev).alias("severity"),
                                     msg(d).alias("message")))
                     for name, rule, sev, msg in ALERT_RULES])
    out = docs.select("doc_id", "device_id", "timestamp", F.explode(F.array_compact(hits)).alias("a"))
    return out.select(
        F.sha2(F.concat_ws("|", "doc_id", F.col("a.alert_type")), 256).substr(1, 24).alias("alert_id"),
        "doc_id", "device_id", "timestamp", F.col("a.alert_type").alias("alert_type"),
        F.lit(False).alias("acknowledged"), F.col("a.severity").alias("severity"), F.col("a.message").alias("message"))


def dedupe_resent(docs: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Keep one document per group of copies equal in every field but the id (smallest id wins).

    The grouping columns are the document itself, so one aggregate gives the whole result.
    """
    others = [c for c in docs.columns if c != id_col]
    return docs.groupBy(*[F.col(c) for c in others]).agg(F.min(id_col).alias(id_col)).select(*docs.columns)


def silent_devices(devices: DataFrame, docs: DataFrame, as_of: dt.datetime, gap: dt.timedelta) -> DataFrame:
    recent = docs.where(F.col("timestamp") >= F.lit(as_of - gap)).select("device_id").distinct()
    return devices.join(recent, "device_id", "left_anti")


def latest_by(df: DataFrame, key: str, order: list[Column], value: str) -> DataFrame:
    """Per key, the value of the row that is greatest in ``order`` (an aggregate, no window)."""
    return df.groupBy(key).agg(F.max_by(value, F.struct(*order)).alias(value))


def refresh_last_seen(devices: DataFrame, docs: DataFrame) -> DataFrame:
    newest = docs.groupBy("device_id").agg(F.max("timestamp").alias("__newest"))
    joined = devices.join(newest, "device_id", "left")
    return joined.withColumn("last_seen", F.greatest("last_seen", "__newest")).select(*devices.columns)


def acknowledge(alerts: DataFrame, ids: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Mark the listed alerts acknowledged at ``as_of``; listing an id twice counts once."""
    listed = ids.select(F.col("alert_id")).distinct().withColumn("__hit", F.lit(True))
    joined = alerts.join(listed, "alert_id", "left")
    hit = F.col("__hit").isNotNull()
    return joined.select(*[
        F.when(hit, F.lit(True)).otherwise(F.col(c)).alias(c) if c == "acknowledged"
        else F.when(hit, F.lit(as_of)).otherwise(F.col(c)).alias(c) if c == "acknowledged_at"
        else F.col(c) for c in alerts.columns])


def newest_first(df: DataFrame, ts: str, tiebreak: str) -> Window:
    return Window.orderBy(F.desc(ts), F.desc(tiebreak))
