"""Warehouse building blocks: located readings, weather attachment, anomaly flags, gates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class LoadGateError(RuntimeError):
    """A load gate failed; nothing was published. ``checks`` holds the rows of the checks made."""

    def __init__(self, message: str, checks: DataFrame | None = None):
        super().__init__(message)
        self.checks = checks


def locate_readings(readings: DataFrame, stations: DataFrame, sites: DataFrame) -> DataFrame:
    """One row per reading_id, located at its station's site name; unmatched readings drop out.

    Copies of a reading share every value, so deduplicating on the id alone is enough.
    The inventory sides are small dimensions: Spark broadcasts them when their measured
    size is under the broadcast threshold and falls back to a sort-merge join otherwise.
    """
    once = readings.dropDuplicates(["reading_id"])
    station_site = (stations.where(F.col("site_id").isNotNull()).select("sensor_id", "site_id")
                    .join(sites.select("site_id", F.col("site_name").alias("location")), "site_id"))
    return once.join(station_site, "sensor_id").select(
        "reading_id", "sensor_id", "temperature", "recorded_at", "location")


def attach_weather(daily: DataFrame, weather: DataFrame) -> DataFrame:
    """Left join of daily rows to weather on (location, date)."""
    w = weather.select("location", "date", F.col("condition").alias("weather_condition"),
                       F.col("avg_temp").alias("weather_avg_temp"))
    return daily.join(w, ["location", "date"], "left")


def quality_flag(max_temp, limit: float = 25.0):
    """ABNORMAL when the rounded daily maximum exceeds the limit, else NORMAL (null included)."""
    return F.when(max_temp > F.lit(limit), "ABNORMAL").otherwise("NORMAL")
