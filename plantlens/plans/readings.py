"""Queries over the wide sensor readings: cleaning, derived features, filters, rollups,
distribution statistics, outliers and per-sensor ordered computations.

Almost every query starts from ``readings_clean``; Spark re-plans the cleaning inside
each query, so filters and projections written after it still reach the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantlens.functions.numeric import round_half_away
from plantlens.functions.sensor import VALID_RANGES, aqi_short_class, in_range
from plantlens.operators import features as feat
from plantlens.operators import filters as flt
from plantlens.operators import rollups as ru
from plantlens.operators import stats as st
from plantlens.operators import timeseries as ts
from plantlens.operators.cleaning import READING_COLUMNS, clean_readings
from plantlens.operators.impute import fill_group_mean, impute_cascade
from plantlens.operators.isolation import isolation_scores
from plantlens.operators.outliers import iqr_bounds, outlier_comparison, outliers_iqr, outliers_zscore
from plantlens.plans.sql import MEASURES_SQL, mean_sql, micros_sql, rounded_sum_mean_sql, with_clean
from plantlens.operators.totals import with_totals
from plantlens.sources.schemas import MEASURES
from plantlens.sources.snapshots import new_snapshot, written_small
from plantlens.sources.tables import load_table

KEY = ["sensor_id", "timestamp"]


def raw_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "sensor_readings")


def readings_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed wide readings, NaN as null, normalised location and status, exact repeats removed."""
    return clean_readings(raw_readings(spark, data_dir))


def stored_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned readings, written for computations that read them several times."""
    return new_snapshot(spark, readings_clean(spark, data_dir), "readings_clean")


READINGS_CLEAN_SQL = with_clean("SELECT * FROM clean")


# --- derived features -------------------------------------------------------------

def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    out = feat.calendar_features(readings_clean(spark, data_dir))
    return out.select(*KEY, "year", "month", "day", "hour", "day_of_week", "day_name", "is_weekend", "time_period")


CALENDAR_FEATURES_SQL = with_clean("""
SELECT sensor_id, timestamp, CAST(year(timestamp) AS INT) AS year, CAST(month(timestamp) AS INT) AS month,
       CAST(day(timestamp) AS INT) AS day, CAST(hour(timestamp) AS INT) AS hour,
       CAST(isodow(timestamp) - 1 AS INT) AS day_of_week, dayname(timestamp) AS day_name,
       isodow(timestamp) >= 6 AS is_weekend,
       CASE WHEN hour(timestamp) <= 6 THEN 'Night' WHEN hour(timestamp) <= 12 THEN 'Morning'
            WHEN hour(timestamp) <= 18 THEN 'Afternoon' ELSE 'Evening' END AS time_period
FROM clean""")


def temperature_units(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.temperature_units(readings_clean(spark, data_dir)).select(
        *KEY, "temperature_fahrenheit", "temperature_kelvin")


TEMPERATURE_UNITS_SQL = with_clean("""
SELECT sensor_id, timestamp, temperature_celsius * 9 / 5 + 32 AS temperature_fahrenheit,
       temperature_celsius + 273.15 AS temperature_kelvin FROM clean""")


def heat_index(spark: SparkSession, data_dir: str, formula: str = "full") -> DataFrame:
    return feat.heat_index(readings_clean(spark, data_dir), formula=formula).select(*KEY, "heat_index_f", "heat_index_c")


HEAT_INDEX_SQL = with_clean("""
SELECT sensor_id, timestamp, hi AS heat_index_f, (hi - 32) * 5 / 9 AS heat_index_c FROM (
  SELECT sensor_id, timestamp,
    CASE WHEN t < 80 THEN t WHEN t >= 80 THEN
      -42.379 + 2.04901523 * t + 10.14333127 * r - 0.22475541 * t * r - 0.00683783 * t * t
      - 0.05481717 * r * r + 0.00122874 * t * t * r + 0.00085282 * t * r * r - 0.00000199 * t * t * r * r
    END AS hi
  FROM (SELECT sensor_id, timestamp, temperature_celsius * 9 / 5 + 32 AS t, humidity_percent AS r FROM clean))""")


def aqi_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.aqi_category(readings_clean(spark, data_dir)).select(*KEY, "aqi_category")


AQI_CATEGORY_SQL = with_clean("""
SELECT sensor_id, timestamp,
  CASE WHEN air_quality_aqi IS NULL THEN 'Unknown' WHEN air_quality_aqi <= 50 THEN 'Good'
       WHEN air_quality_aqi <= 100 THEN 'Moderate' WHEN air_quality_aqi <= 150 THEN 'Unhealthy for Sensitive Groups'
       WHEN air_quality_aqi <= 200 THEN 'Unhealthy' WHEN air_quality_aqi <= 300 THEN 'Very Unhealthy'
       ELSE 'Hazardous' END AS aqi_category
FROM clean""")


def comfort_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.comfort_index(readings_clean(spark, data_dir)).select(*KEY, "comfort_index")


COMFORT_INDEX_SQL = with_clean("""
SELECT sensor_id, timestamp,
  CASE WHEN temperature_celsius IS NOT NULL AND humidity_percent IS NOT NULL THEN
    greatest(0.0, least(100.0, ((100 - 5 * abs(temperature_celsius - 22)) + (100 - 2 * abs(humidity_percent - 50))) / 2))
  END AS comfort_index
FROM clean""")


def minmax_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    out = feat.minmax_normalize(readings_clean(spark, data_dir), MEASURES)
    return out.select(*KEY, *[f"{m}_normalized" for m in MEASURES])


MINMAX_NORMALIZE_SQL = with_clean(
    "SELECT sensor_id, timestamp, "
    + ", ".join(f"CASE WHEN b.mx_{m} <> b.mn_{m} THEN ({m} - b.mn_{m}) / (b.mx_{m} - b.mn_{m}) END AS {m}_normalized"
                for m in MEASURES_SQL)
    + " FROM clean, (SELECT " + ", ".join(f"min({m}) AS mn_{m}, max({m}) AS mx_{m}" for m in MEASURES_SQL)
    + " FROM clean) b")


def daily_weather_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rainy, Hot, Cold or Normal per location-day from its temperature range and humidity."""
    clean = readings_clean(spark, data_dir).where(F.col("location").isNotNull())
    daily = clean.groupBy("location", F.to_date("timestamp").alias("date")).agg(
        F.max("temperature_celsius").alias("high"), F.min("temperature_celsius").alias("low"),
        F.avg("humidity_percent").alias("humidity"))
    return daily.withColumn("condition", feat.weather_condition(F.col("high"), F.col("low"), F.col("humidity")))


DAILY_WEATHER_LABEL_SQL = with_clean("""
SELECT location, date, high, low, humidity,
  CASE WHEN high - low > 8 AND humidity > 70 THEN 'Rainy' WHEN high > 30 THEN 'Hot' WHEN low < 15 THEN 'Cold'
       ELSE 'Normal' END AS condition
FROM (SELECT location, CAST(timestamp AS DATE) AS date, max(temperature_celsius) AS high,
             min(temperature_celsius) AS low, avg(humidity_percent) AS humidity
      FROM clean WHERE location IS NOT NULL GROUP BY location, CAST(timestamp AS DATE))""")


# --- filters ----------------------------------------------------------------------

def hot_humid_readings(spark: SparkSession, data_dir: str, temp_above: float = 25.0,
                       humidity_above: float = 70.0) -> DataFrame:
    return flt.hot_and_humid(readings_clean(spark, data_dir), temp_above, humidity_above)


HOT_HUMID_READINGS_SQL = with_clean("SELECT * FROM clean WHERE temperature_celsius > 25 AND humidity_percent > 70")


def status_location_filter(spark: SparkSession, data_dir: str, location: str = "Central Plant",
                           status: str = "maintenance") -> DataFrame:
    return flt.filter_category(readings_clean(spark, data_dir), status=status, location=location)


STATUS_LOCATION_FILTER_SQL = with_clean("SELECT * FROM clean WHERE status = 'maintenance' AND location = 'Central Plant'")


def business_hours_readings(spark: SparkSession, data_dir: str, first_hour: int = 9, last_hour: int = 17) -> DataFrame:
    return flt.filter_calendar(readings_clean(spark, data_dir), hours=(first_hour, last_hour))


BUSINESS_HOURS_READINGS_SQL = with_clean("SELECT * FROM clean WHERE hour(timestamp) BETWEEN 9 AND 17")


def weekend_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar filter: cleaned readings taken on a Saturday or Sunday."""
    return flt.filter_calendar(readings_clean(spark, data_dir), weekend=True)


WEEKEND_READINGS_SQL = with_clean("SELECT * FROM clean WHERE isodow(timestamp) IN (6, 7)")


def month_readings(spark: SparkSession, data_dir: str, month: int = 2) -> DataFrame:
    """Calendar filter: cleaned readings of one calendar month (February by default), any year."""
    return flt.filter_calendar(readings_clean(spark, data_dir), month=month)


MONTH_READINGS_SQL = with_clean("SELECT * FROM clean WHERE month(timestamp) = 2")


def recent_readings(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    return flt.filter_recent(readings_clean(spark, data_dir), "timestamp", dt.timedelta(days=days))


RECENT_READINGS_SQL = with_clean(
    "SELECT * FROM clean WHERE timestamp >= (SELECT max(timestamp) FROM clean) - INTERVAL 7 DAY")


# --- rollups ----------------------------------------------------------------------

def _stat_sql(col: str, fn: str) -> str:
    return {"mean": mean_sql(col), "min": f"round(min({col}), 2)", "max": f"round(max({col}), 2)",
            "std": f"round(stddev_samp({col}), 2)", "count": f"count({col})"}[fn] + f" AS {col}_{fn}"


def hourly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return ru.hourly_rollup(readings_clean(spark, data_dir))


HOURLY_ROLLUP_SQL = with_clean(
    "SELECT date_trunc('hour', timestamp) AS timestamp, "
    + ", ".join(_stat_sql(c, f) for c, f in ru.HOURLY_SPEC) + " FROM clean GROUP BY 1")


def daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return ru.daily_rollup(readings_clean(spark, data_dir))


DAILY_ROLLUP_SQL = with_clean(
    "SELECT CAST(timestamp AS DATE) AS date, "
    + ", ".join(_stat_sql(c, f) for c, f in ru.DAILY_SPEC)
    + ", count(DISTINCT sensor_id) AS sensor_count FROM clean GROUP BY 1")


def location_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return ru.location_rollup(readings_clean(spark, data_dir))


LOCATION_ROLLUP_SQL = with_clean(
    "SELECT location, " + ", ".join(_stat_sql(c, f) for c, f in ru.LOCATION_SPEC)
    + " FROM clean WHERE location IS NOT NULL GROUP BY location")


def sensor_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return ru.sensor_performance(readings_clean(spark, data_dir))


SENSOR_PERFORMANCE_SQL = with_clean(f"""
SELECT sensor_id, count(temperature_celsius) AS reading_count, {mean_sql('temperature_celsius', 3)} AS avg_temp,
       round(stddev_samp(temperature_celsius), 3) AS temp_variability,
       {mean_sql('humidity_percent', 3)} AS avg_humidity, round(stddev_samp(humidity_percent), 3) AS humidity_variability,
       round(avg(CASE WHEN status = 'active' THEN 1 ELSE 0 END), 3) AS uptime_percentage,
       round(epoch_us(max(timestamp)) / 1e6 - epoch_us(min(timestamp)) / 1e6, 3) AS collection_span_seconds
FROM clean GROUP BY sensor_id""")


def period_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    df = feat.comfort_index(readings_clean(spark, data_dir))
    return ru.period_rollup(df, ["temperature_celsius", "humidity_percent", "air_quality_aqi", "comfort_index"])


def location_period_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return ru.location_period_rollup(readings_clean(spark, data_dir),
                                     ["temperature_celsius", "humidity_percent", "air_quality_aqi"])


_PERIOD_SQL = ("CASE WHEN hour(timestamp) <= 6 THEN 'Night' WHEN hour(timestamp) <= 12 THEN 'Morning' "
               "WHEN hour(timestamp) <= 18 THEN 'Afternoon' ELSE 'Evening' END")

LOCATION_PERIOD_ROLLUP_SQL = with_clean(f"""
, periods AS (SELECT * FROM (VALUES ('Night'), ('Morning'), ('Afternoon'), ('Evening')) p(time_period)),
agg AS (SELECT location, {_PERIOD_SQL} AS time_period, {mean_sql('temperature_celsius')} AS temperature_celsius,
               {mean_sql('humidity_percent')} AS humidity_percent, {mean_sql('air_quality_aqi')} AS air_quality_aqi
        FROM clean WHERE location IS NOT NULL GROUP BY 1, 2)
SELECT l.location, p.time_period, a.temperature_celsius, a.humidity_percent, a.air_quality_aqi
FROM (SELECT DISTINCT location FROM clean WHERE location IS NOT NULL) l CROSS JOIN periods p
LEFT JOIN agg a ON a.location = l.location AND a.time_period = p.time_period""")


def status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ru.value_counts(readings_clean(spark, data_dir), "status")


STATUS_COUNTS_SQL = with_clean("SELECT status, count(*) AS count FROM clean WHERE status IS NOT NULL GROUP BY status")


def sensor_stats_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reading with its sensor's reading count and uptime ratio (2 decimals)."""
    clean = readings_clean(spark, data_dir)
    per_sensor = clean.groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("reading_count"), round_half_away(ru.uptime_ratio(F.col("status"))).alias("uptime_ratio"))
    return clean.select(*KEY).join(written_small(per_sensor, "sensor_stats"), "sensor_id")


SENSOR_STATS_JOIN_SQL = with_clean("""
SELECT c.sensor_id, c.timestamp, s.reading_count, s.uptime_ratio FROM clean c JOIN (
  SELECT sensor_id, count(*) AS reading_count, round(avg(CASE WHEN status = 'active' THEN 1 ELSE 0 END), 2) AS uptime_ratio
  FROM clean GROUP BY sensor_id) s ON c.sensor_id = s.sensor_id""")


# --- distribution statistics ---------------------------------------------------------

def describe_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.describe(readings_clean(spark, data_dir), MEASURES)


DESCRIBE_MEASURES_SQL = with_clean(" UNION ALL ".join(
    f"SELECT '{m}' AS column_name, count({m}) AS count, avg({m}) AS mean, stddev_samp({m}) AS std, min({m}) AS min, "
    f"quantile_cont({m}, 0.25) AS q25, quantile_cont({m}, 0.5) AS median, quantile_cont({m}, 0.75) AS q75, "
    f"max({m}) AS max FROM clean" for m in MEASURES_SQL))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.correlation_matrix(readings_clean(spark, data_dir), MEASURES)


def histogram(spark: SparkSession, data_dir: str, bins: int = 50) -> DataFrame:
    return st.histogram(readings_clean(spark, data_dir), "temperature_celsius", bins)


def kernel_density(spark: SparkSession, data_dir: str, points: int = 1000) -> DataFrame:
    return st.kernel_density(readings_clean(spark, data_dir), "temperature_celsius", points)


def box_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.box_statistics(readings_clean(spark, data_dir), "temperature_celsius", "location")


BOX_STATISTICS_SQL = with_clean("""
, q AS (SELECT location, count(*) AS n, quantile_cont(temperature_celsius, 0.25) AS q1,
               quantile_cont(temperature_celsius, 0.5) AS median, quantile_cont(temperature_celsius, 0.75) AS q3
        FROM clean WHERE location IS NOT NULL AND temperature_celsius IS NOT NULL GROUP BY location)
SELECT q.location, q.n, q.q1, q.median, q.q3, q.q3 - q.q1 AS iqr,
  min(CASE WHEN c.temperature_celsius >= q.q1 - 1.5 * (q.q3 - q.q1) THEN c.temperature_celsius END) AS whisker_low,
  max(CASE WHEN c.temperature_celsius <= q.q3 + 1.5 * (q.q3 - q.q1) THEN c.temperature_celsius END) AS whisker_high,
  count(*) FILTER (WHERE c.temperature_celsius < q.q1 - 1.5 * (q.q3 - q.q1)
                      OR c.temperature_celsius > q.q3 + 1.5 * (q.q3 - q.q1)) AS outlier_count
FROM q JOIN clean c ON c.location = q.location AND c.temperature_celsius IS NOT NULL
GROUP BY q.location, q.n, q.q1, q.median, q.q3""")


def approx_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.approx_quartiles(readings_clean(spark, data_dir), "sensor_id", MEASURES)


def approx_profile_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.approx_distinct_profile(raw_readings(spark, data_dir))


# --- outliers ---------------------------------------------------------------------

def outliers_iqr_query(spark: SparkSession, data_dir: str, k: float = 1.5) -> DataFrame:
    out = outliers_iqr(readings_clean(spark, data_dir), "temperature_celsius", k)
    return out.select(*KEY, "temperature_celsius", "lower_bound", "upper_bound")


OUTLIERS_IQR_SQL = with_clean("""
, b AS (SELECT q1 - 1.5 * (q3 - q1) AS lower_bound, q3 + 1.5 * (q3 - q1) AS upper_bound FROM (
  SELECT quantile_cont(temperature_celsius, 0.25) AS q1, quantile_cont(temperature_celsius, 0.75) AS q3 FROM clean))
SELECT sensor_id, timestamp, temperature_celsius, lower_bound, upper_bound FROM clean, b
WHERE temperature_celsius < lower_bound OR temperature_celsius > upper_bound""")


def outliers_zscore_query(spark: SparkSession, data_dir: str, threshold: float = 3.0) -> DataFrame:
    out = outliers_zscore(readings_clean(spark, data_dir), "temperature_celsius", threshold, ddof=0)
    return out.select(*KEY, "temperature_celsius", "z")


OUTLIERS_ZSCORE_SQL = with_clean("""
SELECT sensor_id, timestamp, temperature_celsius, z FROM (
  SELECT sensor_id, timestamp, temperature_celsius, (temperature_celsius - m) / s AS z
  FROM clean, (SELECT avg(temperature_celsius) AS m, stddev_pop(temperature_celsius) AS s FROM clean) st
  WHERE temperature_celsius IS NOT NULL AND s > 0) WHERE abs(z) > 3""")


def outliers_isolation(spark: SparkSession, data_dir: str, contamination: float = 0.1, seed: int = 42) -> DataFrame:
    return isolation_scores(readings_clean(spark, data_dir), "temperature_celsius", KEY,
                            contamination=contamination, seed=seed)


def outlier_comparison_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return outlier_comparison(readings_clean(spark, data_dir), "temperature_celsius")


# --- ordered, per sensor ----------------------------------------------------------

def rolling_mean(spark: SparkSession, data_dir: str, n: int = 24) -> DataFrame:
    out = ts.rolling_mean(stored_clean(spark, data_dir),
                          {"temperature_celsius": "temperature_rolling_24", "humidity_percent": "humidity_rolling_24"}, n)
    return out.select(*KEY, "temperature_rolling_24", "humidity_rolling_24")


ROLLING_MEAN_SQL = with_clean("""
SELECT sensor_id, timestamp,
  avg(temperature_celsius) OVER w AS temperature_rolling_24, avg(humidity_percent) OVER w AS humidity_rolling_24
FROM clean WINDOW w AS (PARTITION BY sensor_id ORDER BY timestamp ROWS BETWEEN 23 PRECEDING AND CURRENT ROW)""")


def centered_trend(spark: SparkSession, data_dir: str, n: int = 24) -> DataFrame:
    out = ts.centered_trend(stored_clean(spark, data_dir), "temperature_celsius", "temperature_trend", n)
    return out.select(*KEY, "temperature_trend")


CENTERED_TREND_SQL = with_clean("""
SELECT sensor_id, timestamp, CASE WHEN count(temperature_celsius) OVER w = 24 THEN avg(temperature_celsius) OVER w END
  AS temperature_trend
FROM clean WINDOW w AS (PARTITION BY sensor_id ORDER BY timestamp ROWS BETWEEN 12 PRECEDING AND 11 FOLLOWING)""")


def flatline_flags(spark: SparkSession, data_dir: str, min_repeats: int = 6) -> DataFrame:
    out = ts.flag_flatlines(stored_clean(spark, data_dir), "temperature_celsius", min_repeats)
    return out.select(*KEY, "maintenance_flag")


FLATLINE_FLAGS_SQL = with_clean("""
, r AS (SELECT sensor_id, timestamp, coalesce(temperature_celsius = lag(temperature_celsius) OVER w, false) AS rep
        FROM clean WINDOW w AS (PARTITION BY sensor_id ORDER BY timestamp)),
g AS (SELECT *, sum(CASE WHEN rep THEN 0 ELSE 1 END) OVER (PARTITION BY sensor_id ORDER BY timestamp) AS grp FROM r)
SELECT sensor_id, timestamp, rep AND (count(*) FILTER (WHERE rep) OVER (PARTITION BY sensor_id, grp)) >= 6
  AS maintenance_flag FROM g""")


def replay_monitor(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    out = ts.replay_monitor(stored_clean(spark, data_dir), n)
    return out.select(*KEY, "avg_temperature", "avg_humidity", "avg_pressure", "window_size", "alerts")


REPLAY_MONITOR_SQL = with_clean(f"""
, sums AS (
SELECT sensor_id, timestamp,
  sum({micros_sql('temperature_celsius')}) OVER w AS st, count(temperature_celsius) OVER w AS nt,
  sum({micros_sql('humidity_percent')}) OVER w AS sh, count(humidity_percent) OVER w AS nh,
  sum({micros_sql('pressure_hpa')}) OVER w AS sp, count(pressure_hpa) OVER w AS np,
  count(*) OVER w AS window_size
FROM clean WINDOW w AS (PARTITION BY sensor_id ORDER BY timestamp ROWS BETWEEN 4 PRECEDING AND CURRENT ROW))
SELECT sensor_id, timestamp, {rounded_sum_mean_sql('st', 'nt')} AS avg_temperature,
  {rounded_sum_mean_sql('sh', 'nh')} AS avg_humidity, {rounded_sum_mean_sql('sp', 'np')} AS avg_pressure,
  CAST(window_size AS INTEGER) AS window_size,
  list_filter([CASE WHEN nt > 0 AND st > 30000000 * nt THEN 'high_temperature' END,
               CASE WHEN nh > 0 AND sh > 75000000 * nh THEN 'high_humidity' END,
               CASE WHEN nt > 0 AND st < 20000000 * nt THEN 'low_temperature' END], lambda x: x IS NOT NULL) AS alerts
FROM sums""")


def forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    return ts.forward_fill(stored_clean(spark, data_dir), MEASURES).select(*KEY, *MEASURES)


FORWARD_FILL_SQL = with_clean(
    "SELECT sensor_id, timestamp, "
    + ", ".join(f"last_value({m} IGNORE NULLS) OVER w AS {m}" for m in MEASURES_SQL)
    + " FROM clean WINDOW w AS (PARTITION BY sensor_id ORDER BY timestamp ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)")


def interpolate(spark: SparkSession, data_dir: str) -> DataFrame:
    return ts.interpolate(stored_clean(spark, data_dir), MEASURES).select(*KEY, *MEASURES)


def fill_group_mean_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return fill_group_mean(readings_clean(spark, data_dir), MEASURES, "location").select(*KEY, *MEASURES)


FILL_GROUP_MEAN_SQL = with_clean(
    "SELECT sensor_id, timestamp, "
    + ", ".join(f"coalesce({m}, CASE WHEN location IS NOT NULL THEN avg({m}) OVER (PARTITION BY location) END) AS {m}"
                for m in MEASURES_SQL)
    + " FROM clean")


def fill_domain_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = readings_clean(spark, data_dir)
    return clean.select(*KEY, F.coalesce("status", F.lit("active")).alias("status"),
                        aqi_short_class(F.col("air_quality_aqi")).alias("aqi_class"))


FILL_DOMAIN_DEFAULTS_SQL = with_clean("""
SELECT sensor_id, timestamp, coalesce(status, 'active') AS status,
  CASE WHEN air_quality_aqi <= 50 THEN 'Good' WHEN air_quality_aqi <= 100 THEN 'Moderate'
       WHEN air_quality_aqi > 100 THEN 'Unhealthy' END AS aqi_class FROM clean""")


def impute_cascade_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return impute_cascade(stored_clean(spark, data_dir), MEASURES).select(*READING_COLUMNS)


def resample_readings(spark: SparkSession, data_dir: str, every_seconds: int = 3600) -> DataFrame:
    return ts.resample(readings_clean(spark, data_dir), MEASURES, every_seconds=every_seconds)


RESAMPLE_READINGS_SQL = with_clean("""
, cells AS (SELECT sensor_id, time_bucket(INTERVAL 1 HOUR, timestamp) AS bin_start,
                   avg(temperature_celsius) AS temperature_celsius, avg(humidity_percent) AS humidity_percent,
                   avg(pressure_hpa) AS pressure_hpa, avg(air_quality_aqi) AS air_quality_aqi, count(*) AS reading_count
            FROM clean GROUP BY 1, 2),
spine AS (SELECT sensor_id, unnest(range(min(bin_start), max(bin_start) + INTERVAL 1 HOUR, INTERVAL 1 HOUR)) AS bin_start
          FROM cells GROUP BY sensor_id)
SELECT s.sensor_id, s.bin_start, c.temperature_celsius, c.humidity_percent, c.pressure_hpa, c.air_quality_aqi,
       coalesce(c.reading_count, 0) AS reading_count
FROM spine s LEFT JOIN cells c ON c.sensor_id = s.sensor_id AND c.bin_start = s.bin_start""")


def sensor_health_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor: rows, uptime, flatline rows, IQR outlier rows, missing temperatures, out-of-range rows."""
    clean = stored_clean(spark, data_dir)
    flagged = ts.flag_flatlines(clean, "temperature_celsius")
    bounds = iqr_bounds(clean, "temperature_celsius").select("lower_bound", "upper_bound")
    t = F.col("temperature_celsius")
    outside = F.lit(False)
    for c, bnd in VALID_RANGES.items():
        outside = outside | (F.col(c).isNotNull() & ~in_range(F.col(c), bnd))
    rows = with_totals(flagged, bounds)
    return rows.groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("rows"),
        ru.uptime_ratio(F.col("status")).alias("uptime_ratio"),
        F.count_if(F.col("maintenance_flag")).alias("flatline_rows"),
        F.count_if(t.isNotNull() & ((t < F.col("lower_bound")) | (t > F.col("upper_bound")))).alias("outlier_rows"),
        F.count_if(t.isNull()).alias("missing_temperature"),
        F.count_if(outside).alias("out_of_range"),
    )

