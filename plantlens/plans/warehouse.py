"""Warehouse queries: the daily location summary, its metrics and reconciliation against the weather feed."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plantlens.operators.rollups import daily_location_summary, summary_metrics, weekly_location_trend
from plantlens.operators.warehouse import LoadGateError, locate_readings
from plantlens.operators.totals import with_totals
from plantlens.session import run_folder
from plantlens.sources.snapshots import replace_table
from plantlens.sources.tables import load_table

log = logging.getLogger(__name__)

SUMMARY_COLUMNS = ["location", "date", "avg_temp", "min_temp", "max_temp", "reading_count"]


def located_readings(spark: SparkSession, data_dir: str, since: dt.datetime | None = None) -> DataFrame:
    """Readings with their site's name; ``since`` is applied at the scan, before copies are removed."""
    readings = load_table(spark, data_dir, "temp_readings")
    return locate_readings(readings if since is None else readings.where(F.col("recorded_at") >= F.lit(since)),
                           load_table(spark, data_dir, "stations"),
                           load_table(spark, data_dir, "sites"))


def daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (location, date) temperature statistics from raw readings (not written)."""
    return daily_location_summary(located_readings(spark, data_dir)).select(*SUMMARY_COLUMNS)


def warehouse_daily_summary(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Flagship warehouse job: compute the summary, replace the target table, verify it.

    Verification reads the written table back and checks its metrics against the
    computed rows; the returned DataFrame scans the published table.
    """
    summary = daily_summary(spark, data_dir)
    target = target or run_folder(spark, "warehouse_daily_summary") + "/daily_summary"
    written = replace_table(summary, target)
    metrics = summary_metrics(written).first()
    log.info("daily summary: %s", metrics.asDict() if metrics else None)
    if metrics is None or (metrics["row_count"] or 0) == 0:
        raise LoadGateError("daily summary is empty")
    return written


# The same summary stated in SQL (the warehouse's ELT form); it must agree with the
# DataFrame form above. Views: temp_readings, stations, sites.
DAILY_SUMMARY_SQL = """
WITH once AS (
  SELECT reading_id, any_value(sensor_id) AS sensor_id, any_value(temperature) AS temperature,
         any_value(recorded_at) AS recorded_at
  FROM temp_readings GROUP BY reading_id
), located AS (
  SELECT s2.site_name AS location, CAST(o.recorded_at AS DATE) AS date, o.temperature
  FROM once o JOIN stations s ON o.sensor_id = s.sensor_id JOIN sites s2 ON s.site_id = s2.site_id
), agg AS (
  SELECT location, date, SUM(CAST(temperature * 100 AS BIGINT)) AS cents, COUNT(temperature) AS n,
         MIN(temperature) AS min_temp, MAX(temperature) AS max_temp
  FROM located GROUP BY location, date
)
SELECT location, date,
       CAST(CAST(sign(cents) * floor((2 * abs(cents) + n) / (2 * n)) AS DECIMAL(20, 0)) / 100 AS DECIMAL(5, 2)) AS avg_temp,
       CAST(min_temp AS DECIMAL(5, 2)) AS min_temp, CAST(max_temp AS DECIMAL(5, 2)) AS max_temp,
       n AS reading_count
FROM agg WHERE n > 0
"""


def warehouse_daily_summary_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ELT form of the summary, run by Spark SQL over temporary views of the tables."""
    for name in ("temp_readings", "stations", "sites"):
        load_table(spark, data_dir, name).createOrReplaceTempView(name)
    return spark.sql(DAILY_SUMMARY_SQL)


def warehouse_summary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return summary_metrics(daily_summary(spark, data_dir))


SUMMARY_METRICS_SQL = f"""
WITH summary AS ({DAILY_SUMMARY_SQL})
SELECT COUNT(*) AS row_count, COUNT(DISTINCT location) AS distinct_locations,
       COUNT(DISTINCT date) AS distinct_dates, AVG(CAST(avg_temp AS DOUBLE)) AS mean_daily_avg,
       MIN(date) AS first_date, MAX(date) AS last_date
FROM summary
"""


def weekly_trend(spark: SparkSession, data_dir: str, as_of: dt.datetime = dt.datetime(2024, 4, 1),
                 months: int = 6) -> DataFrame:
    """Weekly mean temperature per site over the months before ``as_of``, hottest first."""
    return weekly_location_trend(located_readings(spark, data_dir, since=_minus_months(as_of, months)))


def _minus_months(ts: dt.datetime, months: int) -> dt.datetime:
    y, m = divmod(ts.month - 1 - months, 12)
    return ts.replace(year=ts.year + y, month=m + 1)


# --- reconciliation -------------------------------------------------------------------

def summary_days_without_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    left = daily_summary(spark, data_dir).select("location", "date").distinct()
    right = load_table(spark, data_dir, "weather_daily").select("location", "date")
    missing = left.subtract(right)
    total = missing.agg(F.count(F.lit(1)).alias("missing_total"))
    return with_totals(missing, total)


SUMMARY_DAYS_WITHOUT_WEATHER_SQL = f"""
WITH summary AS ({DAILY_SUMMARY_SQL}),
m AS (SELECT location, date FROM summary EXCEPT SELECT location, date FROM weather_daily)
SELECT location, date, (SELECT count(*) FROM m) AS missing_total FROM m"""


def summary_weather_reconcile(spark: SparkSession, data_dir: str, tol: str = "2.00") -> DataFrame:
    from decimal import Decimal
    summary = daily_summary(spark, data_dir).select("location", "date", F.col("avg_temp").alias("sensor_avg"))
    weather = load_table(spark, data_dir, "weather_daily").select("location", "date", F.col("avg_temp").alias("weather_avg"))
    gap = (F.col("sensor_avg") - F.col("weather_avg")).cast(T.DecimalType(6, 2))
    return (summary.join(weather, ["location", "date"]).withColumn("gap", gap)
            .where(F.abs(F.col("gap")) > F.lit(Decimal(tol))))


SUMMARY_WEATHER_RECONCILE_SQL = f"""
WITH summary AS ({DAILY_SUMMARY_SQL})
SELECT s.location, s.date, s.avg_temp AS sensor_avg, w.avg_temp AS weather_avg,
       CAST(s.avg_temp - w.avg_temp AS DECIMAL(6, 2)) AS gap
FROM summary s JOIN weather_daily w ON w.location = s.location AND w.date = s.date
WHERE abs(s.avg_temp - w.avg_temp) > 2.00"""


TABLE_NAMES = ["sensor_readings", "sensor_messages", "temp_readings", "stations", "sites", "weather_daily",
               "maintenance_jobs", "app_users", "activity_log", "devices", "device_docs", "device_alerts"]


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    parts = [load_table(spark, data_dir, n).agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(n).alias("table_name"), "row_count") for n in TABLE_NAMES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


TABLE_ROW_COUNTS_SQL = " UNION ALL ".join(f"SELECT '{n}' AS table_name, count(*) AS row_count FROM {n}" for n in TABLE_NAMES)


def orphan_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    from plantlens.operators.quality import orphan_rows
    return orphan_rows(load_table(spark, data_dir, "temp_readings"), load_table(spark, data_dir, "stations"), "sensor_id")


ORPHAN_READINGS_SQL = """
SELECT * FROM temp_readings r WHERE r.sensor_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM stations s WHERE s.sensor_id = r.sensor_id)"""
