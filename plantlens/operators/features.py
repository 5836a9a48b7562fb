"""Derived features of wide readings: calendar, units, heat index, AQI class, comfort, scaling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantlens.functions import calendar as cal
from plantlens.functions import sensor as sn
from plantlens.operators.totals import with_totals


def calendar_features(df: DataFrame, ts: str = "timestamp") -> DataFrame:
    t = F.col(ts)
    return df.select(
        "*",
        F.year(t).alias("year"),
        F.month(t).alias("month"),
        F.dayofmonth(t).alias("day"),
        F.hour(t).alias("hour"),
        cal.day_of_week_monday0(t).alias("day_of_week"),
        cal.day_name(t).alias("day_name"),
        (cal.day_of_week_monday0(t) >= 5).alias("is_weekend"),
        cal.time_period(F.hour(t)).alias("time_period"),
    )


def temperature_units(df: DataFrame, col: str = "temperature_celsius") -> DataFrame:
    c = F.col(col)
    return df.select("*", sn.fahrenheit(c).alias("temperature_fahrenheit"), sn.kelvin(c).alias("temperature_kelvin"))


def heat_index(df: DataFrame, temp: str = "temperature_celsius", humidity: str = "humidity_percent",
               formula: str = "full") -> DataFrame:
    hi_f = sn.heat_index_f(sn.fahrenheit(F.col(temp)), F.col(humidity), truncated=(formula == "truncated"))
    return df.withColumn("heat_index_f", hi_f).withColumn("heat_index_c", sn.f_to_c(F.col("heat_index_f")))


def aqi_category(df: DataFrame, aqi: str = "air_quality_aqi", hazardous: bool = True) -> DataFrame:
    return df.withColumn("aqi_category", sn.aqi_category(F.col(aqi), hazardous))


def comfort_index(df: DataFrame, temp: str = "temperature_celsius", humidity: str = "humidity_percent") -> DataFrame:
    return df.withColumn("comfort_index", sn.comfort_index(F.col(temp), F.col(humidity)))


def minmax_normalize(df: DataFrame, cols: list[str], bounds_from: DataFrame | None = None) -> DataFrame:
    """Add ``<col>_normalized`` = (x - min) / (max - min) over the whole table.

    The bounds come from one global aggregate (a one-row result) crossed onto every row,
    which Spark broadcasts; a constant column gives null instead of a division error.
    ``bounds_from`` takes the bounds from another table with the same extremes.
    """
    bounds = (bounds_from if bounds_from is not None else df).agg(*[e for c in cols for e in (F.min(c).alias(f"__min_{c}"), F.max(c).alias(f"__max_{c}"))])
    joined = with_totals(df, bounds)
    for c in cols:
        lo, hi = F.col(f"__min_{c}"), F.col(f"__max_{c}")
        joined = joined.withColumn(f"{c}_normalized", F.when(hi != lo, F.try_divide(F.col(c) - lo, hi - lo)))
    return joined.drop(*[f"__{k}_{c}" for c in cols for k in ("min", "max")])


def weather_condition(high, low, humidity):
    """Label a day from its temperature range and humidity; first match wins."""
    return (
        F.when(((high - low) > 8) & (humidity > 70), "Rainy")
        .when(high > 30, "Hot")
        .when(low < 15, "Cold")
        .otherwise("Normal")
    )


def derive_features(df: DataFrame, formula: str = "full", hazardous: bool = True) -> DataFrame:
    """All derived features of the batch job in one projection."""
    return measure_features(calendar_features(df), formula, hazardous)


def measure_features(df: DataFrame, formula: str = "full", hazardous: bool = True) -> DataFrame:
    """The derived features that depend on measures, and so on whether gaps were filled before."""
    out = temperature_units(df)
    out = heat_index(out, formula=formula)
    out = aqi_category(out, hazardous=hazardous)
    return comfort_index(out)
