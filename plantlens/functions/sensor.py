"""Derived sensor measures: unit conversions, heat index, air-quality class, comfort."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Air-quality classes by upper AQI bound (inclusive), the US EPA breakpoints.
AQI_CLASSES = [
    (50, "Good"),
    (100, "Moderate"),
    (150, "Unhealthy for Sensitive Groups"),
    (200, "Unhealthy"),
    (300, "Very Unhealthy"),
]
AQI_TOP_CLASS = "Hazardous"

# Heat-index regression coefficients (Rothfusz), in the order of its nine terms:
# c1 + c2 T + c3 R + c4 T R + c5 T^2 + c6 R^2 + c7 T^2 R + c8 T R^2 + c9 T^2 R^2
HEAT_INDEX_COEFFICIENTS = [
    -42.379, 2.04901523, 10.14333127, -0.22475541, -0.00683783,
    -0.05481717, 0.00122874, 0.00085282, -0.00000199,
]
HEAT_INDEX_THRESHOLD_F = 80.0

# Validity ranges of the four measures, inclusive.
VALID_RANGES = {
    "temperature_celsius": (-50.0, 60.0),
    "humidity_percent": (0.0, 100.0),
    "pressure_hpa": (900.0, 1100.0),
    "air_quality_aqi": (0.0, 500.0),
}


def fahrenheit(celsius: Column) -> Column:
    return celsius * 9 / 5 + 32


def kelvin(celsius: Column) -> Column:
    return celsius + 273.15


def heat_index_f(temp_f: Column, humidity: Column, truncated: bool = False) -> Column:
    """Heat index in Fahrenheit; below the threshold it is the temperature itself.

    ``truncated=True`` keeps only the first four regression terms, as an older job did.
    """
    c = HEAT_INDEX_COEFFICIENTS
    t, r = temp_f, humidity
    terms = [F.lit(c[0]), c[1] * t, c[2] * r, c[3] * t * r]
    if not truncated:
        terms += [c[4] * t * t, c[5] * r * r, c[6] * t * t * r, c[7] * t * r * r, c[8] * t * t * r * r]
    poly = terms[0]
    for term in terms[1:]:
        poly = poly + term
    return F.when(t < HEAT_INDEX_THRESHOLD_F, t).when(t >= HEAT_INDEX_THRESHOLD_F, poly)


def f_to_c(temp_f: Column) -> Column:
    return (temp_f - 32) * 5 / 9


def aqi_category(aqi: Column, hazardous: bool = True) -> Column:
    """Six-class AQI label with 'Unknown' for missing values (``hazardous=False`` folds the top class)."""
    expr = F.when(aqi.isNull(), "Unknown")
    classes = AQI_CLASSES if hazardous else AQI_CLASSES[:-1]
    for bound, label in classes:
        expr = expr.when(aqi <= bound, label)
    return expr.otherwise(AQI_TOP_CLASS if hazardous else AQI_CLASSES[-1][1])


def aqi_short_class(aqi: Column) -> Column:
    """Three-class rule used to re-derive a missing class: Good, Moderate, Unhealthy; null stays null."""
    return F.when(aqi <= 50, "Good").when(aqi <= 100, "Moderate").when(aqi > 100, "Unhealthy")


def comfort_index(celsius: Column, humidity: Column) -> Column:
    """Mean of a temperature and a humidity score, clamped to 0-100; null when an input is."""
    raw = ((100 - 5 * F.abs(celsius - 22)) + (100 - 2 * F.abs(humidity - 50))) / 2
    return F.when(celsius.isNotNull() & humidity.isNotNull(), F.greatest(F.lit(0.0), F.least(F.lit(100.0), raw)))


def in_range(col: Column, bounds: tuple[float, float]) -> Column:
    lo, hi = bounds
    return col.between(lo, hi)
