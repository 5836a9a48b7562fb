"""Inventory queries over stations, sites, maintenance jobs, users and the activity log,
and inventory maintenance (appends, conditional updates, change logs, constraint audit)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plantlens.functions.numeric import rounded_cents_mean
from plantlens.operators import quality as q
from plantlens.operators import tables as tb
from plantlens.operators.warehouse import locate_readings
from plantlens.sources.snapshots import new_snapshot
from plantlens.sources.tables import load_table

AS_OF_DATE = dt.date(2024, 4, 1)


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return load_table(spark, data_dir, name)


def sensors_per_site(spark: SparkSession, data_dir: str) -> DataFrame:
    sites, stations = _t(spark, data_dir, "sites"), _t(spark, data_dir, "stations")
    counts = stations.where(F.col("site_id").isNotNull()).groupBy("site_id").agg(F.count(F.lit(1)).alias("station_count"))
    return sites.join(counts, "site_id", "left").select(
        "site_id", "site_name", F.coalesce("station_count", F.lit(0)).alias("station_count"))


SENSORS_PER_SITE_SQL = """
SELECT s.site_id, s.site_name, count(st.sensor_id) AS station_count
FROM sites s LEFT JOIN stations st ON st.site_id = s.site_id GROUP BY s.site_id, s.site_name"""


def inactive_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    stations = _t(spark, data_dir, "stations")
    not_active = stations.where(F.col("status").isNotNull() & (F.lower("status") != "active"))
    return not_active.join(_t(spark, data_dir, "sites"), "site_id").select("sensor_id", "sensor_type", "status", "site_name")


INACTIVE_STATIONS_SQL = """
SELECT st.sensor_id, st.sensor_type, st.status, s.site_name FROM stations st JOIN sites s ON s.site_id = st.site_id
WHERE st.status IS NOT NULL AND lower(st.status) <> 'active'"""


def recent_installs(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF_DATE, months: int = 6) -> DataFrame:
    y, m = divmod(as_of.month - 1 - months, 12)
    since = as_of.replace(year=as_of.year + y, month=m + 1)
    recent = _t(spark, data_dir, "stations").where(F.col("installed_on") >= F.lit(since))
    return recent.join(_t(spark, data_dir, "sites"), "site_id").select("sensor_id", "sensor_type", "installed_on", "site_name")


RECENT_INSTALLS_SQL = """
SELECT st.sensor_id, st.sensor_type, st.installed_on, s.site_name FROM stations st JOIN sites s ON s.site_id = st.site_id
WHERE st.installed_on >= DATE '2024-04-01' - INTERVAL 6 MONTH"""


def empty_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    stations = _t(spark, data_dir, "stations").where(F.col("site_id").isNotNull()).select("site_id")
    return _t(spark, data_dir, "sites").join(stations, "site_id", "left_anti")


EMPTY_SITES_SQL = "SELECT * FROM sites s WHERE NOT EXISTS (SELECT 1 FROM stations st WHERE st.site_id = s.site_id)"


def daily_temperature_maintenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site and day: mean temperature and distinct maintenance jobs on sensors that reported.

    Both facts are first reduced to (sensor, location, day) so several jobs on one
    sensor-day cannot multiply its readings.
    """
    located = locate_readings(_t(spark, data_dir, "temp_readings"), _t(spark, data_dir, "stations"),
                              _t(spark, data_dir, "sites")).withColumn("date", F.to_date("recorded_at"))
    cents = (F.col("temperature") * 100).cast(T.LongType())
    temps = located.groupBy("location", "date").agg(F.sum(cents).alias("__c"), F.count("temperature").alias("__n"))
    reported = located.select("sensor_id", "location", "date").distinct()
    jobs = _t(spark, data_dir, "maintenance_jobs").select("job_id", "sensor_id", F.col("job_date").alias("date"))
    job_counts = (reported.join(jobs, ["sensor_id", "date"]).groupBy("location", "date")
                  .agg(F.count_distinct("job_id").alias("maintenance_jobs")))
    return temps.join(job_counts, ["location", "date"], "left").select(
        "location", "date", rounded_cents_mean(F.col("__c"), F.col("__n")).cast(T.DecimalType(5, 2)).alias("avg_temp"),
        F.coalesce("maintenance_jobs", F.lit(0)).alias("maintenance_jobs"))


DAILY_TEMPERATURE_MAINTENANCE_SQL = """
WITH once AS (SELECT reading_id, any_value(sensor_id) AS sensor_id, any_value(temperature) AS temperature,
                     any_value(recorded_at) AS recorded_at FROM temp_readings GROUP BY reading_id),
loc AS (SELECT o.sensor_id, s2.site_name AS location, CAST(o.recorded_at AS DATE) AS date, o.temperature
        FROM once o JOIN stations s ON o.sensor_id = s.sensor_id JOIN sites s2 ON s.site_id = s2.site_id),
t AS (SELECT location, date, sum(CAST(temperature * 100 AS BIGINT)) AS c, count(temperature) AS n FROM loc GROUP BY 1, 2),
j AS (SELECT r.location, r.date, count(DISTINCT m.job_id) AS k
      FROM (SELECT DISTINCT sensor_id, location, date FROM loc) r
      JOIN maintenance_jobs m ON m.sensor_id = r.sensor_id AND m.job_date = r.date GROUP BY 1, 2)
SELECT t.location, t.date,
       CASE WHEN n > 0 THEN CAST(CAST(sign(c) * floor((2 * abs(c) + n) / (2 * n)) AS DECIMAL(20, 0)) / 100 AS DECIMAL(5, 2)) END
       AS avg_temp, coalesce(j.k, 0) AS maintenance_jobs
FROM t LEFT JOIN j ON j.location = t.location AND j.date = t.date"""


def hot_readings_last_maintenance(spark: SparkSession, data_dir: str, threshold: float = 38.0) -> DataFrame:
    readings = _t(spark, data_dir, "temp_readings").where(F.col("temperature") > F.lit(threshold))
    hot = locate_readings(readings, _t(spark, data_dir, "stations"), _t(spark, data_dir, "sites"))
    last = _t(spark, data_dir, "maintenance_jobs").groupBy("sensor_id").agg(F.max("job_date").alias("last_maintenance"))
    return hot.join(last, "sensor_id", "left").select(
        "reading_id", "sensor_id", "temperature", "recorded_at", "location", "last_maintenance")


HOT_READINGS_LAST_MAINTENANCE_SQL = """
WITH once AS (SELECT reading_id, any_value(sensor_id) AS sensor_id, any_value(temperature) AS temperature,
                     any_value(recorded_at) AS recorded_at FROM temp_readings GROUP BY reading_id)
SELECT o.reading_id, o.sensor_id, o.temperature, o.recorded_at, s2.site_name AS location,
       (SELECT max(job_date) FROM maintenance_jobs m WHERE m.sensor_id = o.sensor_id) AS last_maintenance
FROM once o JOIN stations s ON o.sensor_id = s.sensor_id JOIN sites s2 ON s.site_id = s2.site_id
WHERE o.temperature > 38"""


def most_maintained_sensors(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Top k stations by distinct jobs, with type, site and activity lines mentioning their id.

    The top k is taken first; only those k ids are broadcast into the substring match
    over the activity log, which is then a single filtered scan.
    """
    stations = _t(spark, data_dir, "stations").join(_t(spark, data_dir, "sites"), "site_id")
    jobs = _t(spark, data_dir, "maintenance_jobs").groupBy("sensor_id").agg(F.count_distinct("job_id").alias("maintenance_count"))
    ranked = (stations.join(jobs, "sensor_id", "left")
              .select("sensor_id", "sensor_type", F.col("site_name").alias("location"),
                      F.coalesce("maintenance_count", F.lit(0)).alias("maintenance_count"))
              .orderBy(F.desc("maintenance_count"), "sensor_id").limit(k))
    log = _t(spark, data_dir, "activity_log").where(F.col("activity").isNotNull()).select("activity")
    hits = (log.join(F.broadcast(ranked.select("sensor_id")),
                     F.col("activity").contains(F.col("sensor_id").cast("string")))
            .groupBy("sensor_id").agg(F.count(F.lit(1)).alias("log_count")))
    return ranked.join(hits, "sensor_id", "left").select(
        "sensor_id", "sensor_type", "location", "maintenance_count", F.coalesce("log_count", F.lit(0)).alias("log_count"))


MOST_MAINTAINED_SENSORS_SQL = """
WITH top AS (
  SELECT st.sensor_id, st.sensor_type, s.site_name AS location,
         (SELECT count(DISTINCT job_id) FROM maintenance_jobs m WHERE m.sensor_id = st.sensor_id) AS maintenance_count
  FROM stations st JOIN sites s ON s.site_id = st.site_id
  ORDER BY maintenance_count DESC, st.sensor_id LIMIT 5)
SELECT t.*, (SELECT count(*) FROM activity_log a WHERE contains(a.activity, CAST(t.sensor_id AS VARCHAR))) AS log_count
FROM top t"""


def technician_activity(spark: SparkSession, data_dir: str, role: str = "technician", k: int = 20) -> DataFrame:
    people = (_t(spark, data_dir, "app_users").where(F.lower("role") == role.lower())
              .select("user_id", "full_name").dropDuplicates(["user_id"]))
    log = _t(spark, data_dir, "activity_log")
    return (log.join(people, "user_id").orderBy(F.desc("logged_at"), F.desc("log_id")).limit(k)
            .select("log_id", "full_name", "activity", "logged_at"))


TECHNICIAN_ACTIVITY_SQL = """
SELECT a.log_id, u.full_name, a.activity, a.logged_at FROM activity_log a
JOIN (SELECT DISTINCT user_id, full_name FROM app_users WHERE lower(role) = 'technician') u ON u.user_id = a.user_id
ORDER BY a.logged_at DESC, a.log_id DESC LIMIT 20"""


def register_stations(spark: SparkSession, data_dir: str, installed_on: dt.date = AS_OF_DATE,
                      publish: bool = True) -> DataFrame:
    """Append one active replacement for every faulty station, with ids after the current maximum."""
    stations = _t(spark, data_dir, "stations")
    faulty = stations.where(F.lower("status") == "faulty").select(
        F.col("sensor_id").alias("__replaced"), "site_id", "sensor_type",
        F.lit("active").alias("status"), F.lit(installed_on).alias("installed_on"),
        F.lit(None).cast("long").alias("sensor_id"))
    out = tb.append_with_ids(stations, faulty, "sensor_id", ["__replaced"])
    return new_snapshot(spark, out, "stations") if publish else out


REGISTER_STATIONS_SQL = """
SELECT * FROM stations
UNION ALL
SELECT (SELECT max(sensor_id) FROM stations) + row_number() OVER (ORDER BY sensor_id) AS sensor_id,
       site_id, sensor_type, 'active' AS status, DATE '2024-04-01' AS installed_on
FROM stations WHERE lower(status) = 'faulty'"""


def deactivated_stations(spark: SparkSession, data_dir: str, as_of: dt.datetime = dt.datetime(2024, 4, 1),
                         days: int = 30) -> DataFrame:
    """The next stations state: active stations without a reading in the window become inactive."""
    stations = _t(spark, data_dir, "stations")
    window = (_t(spark, data_dir, "temp_readings")
              .where((F.col("recorded_at") >= F.lit(as_of - dt.timedelta(days=days))) & (F.col("recorded_at") < F.lit(as_of)))
              .where(F.col("sensor_id").isNotNull()).select("sensor_id").distinct())
    heard = stations.join(window.withColumn("__heard", F.lit(True)), "sensor_id", "left")
    silent_active = (F.lower("status") == "active") & F.col("__heard").isNull()
    return tb.update_where(heard, silent_active, {"status": F.lit("inactive")}).select(*stations.columns)


def deactivate_silent_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the deactivated stations as a new snapshot (the table being read is never overwritten)."""
    return new_snapshot(spark, deactivated_stations(spark, data_dir), "stations")


DEACTIVATE_SILENT_STATIONS_SQL = """
SELECT sensor_id, site_id, sensor_type,
  CASE WHEN lower(status) = 'active' AND sensor_id NOT IN (
    SELECT sensor_id FROM temp_readings WHERE sensor_id IS NOT NULL
      AND recorded_at >= TIMESTAMP '2024-04-01' - INTERVAL 30 DAY AND recorded_at < TIMESTAMP '2024-04-01')
  THEN 'inactive' ELSE status END AS status, installed_on
FROM stations"""


def status_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    log = tb.change_log(_t(spark, data_dir, "stations"), deactivated_stations(spark, data_dir), "sensor_id", "status")
    return log.select("sensor_id", "old_status", "new_status")


def constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violating rows of each primary-key, not-null and foreign-key constraint of the inventory."""
    t = {n: _t(spark, data_dir, n) for n in ("stations", "sites", "maintenance_jobs", "app_users", "activity_log",
                                              "temp_readings")}

    def pk(table: str, col: str) -> DataFrame:
        df = t[table]
        sizes = df.groupBy(col).agg(F.count(F.lit(1)).alias("__n"))
        bad = F.col(col).isNull() | (F.col("__n") > 1)
        return sizes.agg(F.coalesce(F.sum(F.when(bad, F.col("__n"))), F.lit(0)).alias("violations")).select(
            F.lit(f"{table}.{col}:pk").alias("constraint_name"), "violations")

    def not_null(table: str, col: str) -> DataFrame:
        return t[table].agg(F.count_if(F.col(col).isNull()).alias("violations")).select(
            F.lit(f"{table}.{col}:not_null").alias("constraint_name"), "violations")

    def fk(table: str, col: str, parent: str, pcol: str) -> DataFrame:
        orphans = q.orphan_rows(t[table], t[parent], col, pcol, include_null=False)
        return orphans.agg(F.count(F.lit(1)).alias("violations")).select(
            F.lit(f"{table}.{col}:fk").alias("constraint_name"), "violations")

    parts = [pk("stations", "sensor_id"), pk("sites", "site_id"), pk("maintenance_jobs", "job_id"),
             pk("app_users", "user_id"), pk("activity_log", "log_id"),
             not_null("sites", "site_name"), not_null("app_users", "full_name"), not_null("app_users", "email"),
             not_null("maintenance_jobs", "job_date"),
             fk("stations", "site_id", "sites", "site_id"), fk("maintenance_jobs", "sensor_id", "stations", "sensor_id"),
             fk("activity_log", "user_id", "app_users", "user_id"), fk("temp_readings", "sensor_id", "stations", "sensor_id")]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("violations", F.col("violations").cast("long"))
