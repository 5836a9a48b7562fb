"""Long-term behaviour of sensors: drift against their neighbours, and calendar summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantlens.functions.numeric import round_half_away
from plantlens.operators.timeseries import calendar_resample
from plantlens.plans.readings import readings_clean
from plantlens.plans.sql import with_clean

#: How each measure is summed up over a calendar period.
CALENDAR_MEASURES = {
    "temperature_celsius": F.avg, "humidity_percent": F.max, "pressure_hpa": F.min, "air_quality_aqi": F.sum,
}


def drift(readings: DataFrame, value: str = "temperature_celsius") -> DataFrame:
    """How far each sensor's daily mean lies from that of its neighbours, and how fast this changes.

    The neighbours are the other sensors at its location on that day, each with one daily
    mean. Readings are reduced to sensor-days first, so a busy sensor is one row a day.
    """
    known = readings.where(F.col("location").isNotNull() & F.col(value).isNotNull())
    daily = known.groupBy("location", "sensor_id", F.to_date("timestamp").alias("date")).agg(F.avg(value).alias("mean"))
    place = Window.partitionBy("location", "date")
    others = F.try_divide(F.sum("mean").over(place) - F.col("mean"), F.count("*").over(place) - 1)
    apart = daily.withColumn("deviation", F.col("mean") - others)
    slope = F.regr_slope("deviation", F.unix_date("date").cast("double"))
    return apart.groupBy("location", "sensor_id").agg(F.count("deviation").alias("days"), round_half_away(F.avg("deviation"), 6).alias("mean_deviation"),
                                                      round_half_away(slope, 6).alias("drift_per_day"))


def sensor_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return drift(readings_clean(spark, data_dir))


SENSOR_DRIFT_SQL = with_clean("""
, daily AS (SELECT location, sensor_id, CAST(timestamp AS DATE) AS date, avg(temperature_celsius) AS mean FROM clean
            WHERE location IS NOT NULL AND temperature_celsius IS NOT NULL GROUP BY ALL),
apart AS (SELECT a.location, a.sensor_id, a.date, any_value(a.mean) - avg(b.mean) AS deviation
          FROM daily a LEFT JOIN daily b ON a.location = b.location AND a.date = b.date AND a.sensor_id IS DISTINCT FROM b.sensor_id
          GROUP BY ALL)
SELECT location, sensor_id, count(deviation) AS days, round(avg(deviation), 6) AS mean_deviation,
       round(CASE WHEN count(deviation) > 1 THEN regr_slope(deviation, date - DATE '2024-01-01') END, 6) AS drift_per_day
FROM apart GROUP BY location, sensor_id""")


def calendar_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weeks and months of each sensor, with a function of its own for every measure."""
    clean = readings_clean(spark, data_dir)
    measures = {name: function(name) for name, function in CALENDAR_MEASURES.items()}
    parts = [calendar_resample(clean, measures, period).select(F.lit(period).alias("frequency"), "*") for period in ("week", "month")]
    return parts[0].unionByName(parts[1]).fillna(0.0, ["air_quality_aqi"])


CALENDAR_SUMMARY_SQL = with_clean(", " + ", ".join(f"""
{period}s AS (SELECT sensor_id, unnest(range(min(date_trunc('{period}', timestamp)), max(timestamp) + INTERVAL 1 MICROSECOND, INTERVAL 1 {period})) AS start
              FROM clean GROUP BY sensor_id)""" for period in ("week", "month")) + " UNION ALL ".join(f"""
SELECT '{period}' AS frequency, p.sensor_id, CAST(p.start + INTERVAL 1 {period} - INTERVAL 1 DAY AS DATE) AS period_end,
       avg(temperature_celsius) AS temperature_celsius, max(humidity_percent) AS humidity_percent, min(pressure_hpa) AS pressure_hpa,
       coalesce(sum(air_quality_aqi), 0) AS air_quality_aqi
FROM {period}s p LEFT JOIN clean c ON c.sensor_id IS NOT DISTINCT FROM p.sensor_id AND date_trunc('{period}', c.timestamp) = p.start
GROUP BY p.sensor_id, p.start""" for period in ("week", "month")))
