"""Rollups of readings by time, location, sensor and period.

Every rollup is a single hash aggregate: Spark combines partial aggregates on the map
side before the shuffle, so a dominant sensor or location costs one partial row per
task, not a hot reducer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plantlens.functions.calendar import PERIODS, hour_start_ntz, sunday_week, time_period
from plantlens.functions.numeric import round_half_away, rounded_cents_mean, rounded_mean

_STAT = {
    "mean": lambda c: rounded_mean(F.col(c)),
    "min": lambda c: round_half_away(F.min(c)),
    "max": lambda c: round_half_away(F.max(c)),
    "std": lambda c: round_half_away(F.stddev_samp(c)),
    "count": lambda c: F.count(c),
}


def _stats(spec: list[tuple[str, str]]) -> list[Column]:
    return [_STAT[fn](col).alias(f"{col}_{fn}") for col, fn in spec]


HOURLY_SPEC = [
    ("temperature_celsius", "mean"), ("temperature_celsius", "min"), ("temperature_celsius", "max"),
    ("temperature_celsius", "std"), ("humidity_percent", "mean"), ("humidity_percent", "min"),
    ("humidity_percent", "max"), ("pressure_hpa", "mean"), ("air_quality_aqi", "mean"),
]

DAILY_SPEC = [
    ("temperature_celsius", "mean"), ("temperature_celsius", "min"), ("temperature_celsius", "max"),
    ("humidity_percent", "mean"), ("humidity_percent", "min"), ("humidity_percent", "max"),
    ("air_quality_aqi", "mean"), ("air_quality_aqi", "max"), ("pressure_hpa", "mean"), ("pressure_hpa", "std"),
]

LOCATION_SPEC = [
    ("temperature_celsius", "count"), ("temperature_celsius", "mean"), ("temperature_celsius", "std"),
    ("temperature_celsius", "min"), ("temperature_celsius", "max"), ("humidity_percent", "mean"),
    ("humidity_percent", "std"), ("air_quality_aqi", "mean"), ("air_quality_aqi", "max"),
]


def hourly_rollup(df: DataFrame, ts: str = "timestamp") -> DataFrame:
    return df.groupBy(hour_start_ntz(F.col(ts)).alias("timestamp")).agg(*_stats(HOURLY_SPEC))


def daily_rollup(df: DataFrame, ts: str = "timestamp") -> DataFrame:
    return df.groupBy(F.to_date(ts).alias("date")).agg(
        *_stats(DAILY_SPEC), F.count_distinct("sensor_id").alias("sensor_count")
    )


def location_rollup(df: DataFrame) -> DataFrame:
    return df.where(F.col("location").isNotNull()).groupBy("location").agg(*_stats(LOCATION_SPEC))


def uptime_ratio(status: Column) -> Column:
    """Share of rows whose status is 'active'; a null status counts as not active."""
    return F.avg(F.coalesce((status == "active").cast("int"), F.lit(0)))


def sensor_performance(df: DataFrame) -> DataFrame:
    span = (F.unix_micros(F.max("timestamp").cast(T.TimestampType()))
            - F.unix_micros(F.min("timestamp").cast(T.TimestampType())))
    return df.groupBy("sensor_id").agg(
        F.count("temperature_celsius").alias("reading_count"),
        rounded_mean(F.col("temperature_celsius"), 3).alias("avg_temp"),
        round_half_away(F.stddev_samp("temperature_celsius"), 3).alias("temp_variability"),
        rounded_mean(F.col("humidity_percent"), 3).alias("avg_humidity"),
        round_half_away(F.stddev_samp("humidity_percent"), 3).alias("humidity_variability"),
        round_half_away(uptime_ratio(F.col("status")), 3).alias("uptime_percentage"),
        round_half_away(span / 1_000_000, 3).alias("collection_span_seconds"),
    )


def _period_spine(df: DataFrame) -> DataFrame:
    spark = df.sparkSession
    return spark.createDataFrame([(p, i) for i, p in enumerate(PERIODS)], "time_period string, period_order int")


def period_rollup(df: DataFrame, measures: list[str]) -> DataFrame:
    """Mean of each measure per time-of-day period; all four periods appear, empty ones as null."""
    agg = (df.withColumn("time_period", time_period(F.hour("timestamp")))
           .groupBy("time_period").agg(*[rounded_mean(F.col(m)).alias(m) for m in measures]))
    return _period_spine(df).join(agg, "time_period", "left").orderBy("period_order").drop("period_order")


def location_period_rollup(df: DataFrame, measures: list[str]) -> DataFrame:
    """Means per (location, period) for every location present crossed with the four periods."""
    with_period = df.where(F.col("location").isNotNull()).withColumn("time_period", time_period(F.hour("timestamp")))
    agg = with_period.groupBy("location", "time_period").agg(*[rounded_mean(F.col(m)).alias(m) for m in measures])
    # The spine is every distinct location with each of the four periods generated beside it.
    periods = F.array(*[F.struct(F.lit(p).alias("time_period"), F.lit(i).alias("period_order"))
                        for i, p in enumerate(PERIODS)])
    spine = with_period.select("location").distinct().select("location", F.inline(periods))
    return spine.join(agg, ["location", "time_period"], "left").drop("period_order")


def value_counts(df: DataFrame, col: str | list[str], where: Column | None = None, name: str = "count") -> DataFrame:
    """Rows per non-null value, most frequent first."""
    cols = [col] if isinstance(col, str) else col
    src = df.where(where) if where is not None else df
    for c in cols:
        src = src.where(F.col(c).isNotNull())
    return src.groupBy(*cols).agg(F.count(F.lit(1)).alias(name)).orderBy(F.desc(name), *cols)


def sensor_statistics(df: DataFrame, key: str = "sensor_id",
                      temp: str = "temperature", humidity: str = "humidity", pressure: str = "pressure") -> DataFrame:
    """Per-sensor running statistics; the same plan runs on a batch or on a stream."""
    return df.groupBy(key).agg(
        F.avg(temp).alias("temperature_mean"), F.min(temp).alias("temperature_min"),
        F.max(temp).alias("temperature_max"), F.stddev_samp(temp).alias("temperature_std"),
        F.avg(humidity).alias("humidity_mean"), F.min(humidity).alias("humidity_min"),
        F.max(humidity).alias("humidity_max"),
        F.avg(pressure).alias("pressure_mean"), F.min(pressure).alias("pressure_min"),
        F.max(pressure).alias("pressure_max"),
    )


def daily_location_summary(readings: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Per (location, date): mean, min and max temperature to 2 decimals and the reading count.

    ``readings`` carries location, recorded_at and a DECIMAL temperature. The mean is
    computed from integer hundredths, so it is exact at any scale. Location-days with
    no temperature are dropped unless ``keep_empty``.
    """
    cents = (F.col("temperature") * 100).cast(T.LongType())
    out = readings.groupBy("location", F.to_date("recorded_at").alias("date")).agg(
        F.sum(cents).alias("__cents"),
        F.count("temperature").alias("reading_count"),
        F.min("temperature").alias("min_temp"),
        F.max("temperature").alias("max_temp"),
    )
    if not keep_empty:
        out = out.where(F.col("reading_count") > 0)
    return out.select(
        "location", "date",
        rounded_cents_mean(F.col("__cents"), F.col("reading_count")).cast(T.DecimalType(5, 2)).alias("avg_temp"),
        F.col("min_temp").cast(T.DecimalType(5, 2)).alias("min_temp"),
        F.col("max_temp").cast(T.DecimalType(5, 2)).alias("max_temp"),
        "reading_count",
        "__cents",
    )


def summary_metrics(summary: DataFrame) -> DataFrame:
    """One row of health metrics of a daily summary table."""
    return summary.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("location").alias("distinct_locations"),
        F.count_distinct("date").alias("distinct_dates"),
        F.avg(F.col("avg_temp").cast("double")).alias("mean_daily_avg"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


def weekly_location_trend(readings: DataFrame) -> DataFrame:
    """Mean temperature per (location, year, Sunday-start week), hottest first."""
    cents = (F.col("temperature") * 100).cast(T.LongType())
    d = F.to_date("recorded_at")
    agg = readings.groupBy("location", F.year(d).alias("year"), sunday_week(d).alias("week")).agg(
        F.sum(cents).alias("__cents"), F.count("temperature").alias("__n"))
    return (agg.where(F.col("__n") > 0)
            .select("location", "year", "week",
                    rounded_cents_mean(F.col("__cents"), F.col("__n")).cast(T.DecimalType(5, 2)).alias("avg_temp"))
            .orderBy(F.desc("avg_temp"), "location", "year", "week"))
