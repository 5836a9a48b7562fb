"""SQL fragments shared by the reference SQL of the queries (DuckDB dialect).

The reference SQL restates a query's result independently of Spark so tests can
compare the two. These helpers keep the repeated parts (reading cleaning, exact
rounded means) in one place.
"""

from __future__ import annotations


def title_case_sql(expr: str) -> str:
    """Upper-case letters at the start or after a non-letter, lower-case the rest."""
    x = f"lower({expr})"
    return (
        f"array_to_string(list_transform(range(1, length({x}) + 1), lambda i: "
        f"CASE WHEN i = 1 OR NOT regexp_matches(substring({x}, i - 1, 1), '^\\p{{L}}$') "
        f"THEN upper(substring({x}, i, 1)) ELSE substring({x}, i, 1) END), '')"
    )


def trim_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '^\\s+|\\s+$', '', 'g')"


def clean_location_sql(expr: str) -> str:
    return f"NULLIF({title_case_sql(trim_sql(expr))}, '')"


def clean_status_sql(expr: str) -> str:
    return f"NULLIF(lower({trim_sql(expr)}), '')"


def nan_null_sql(expr: str) -> str:
    return f"CASE WHEN isnan({expr}) THEN NULL ELSE {expr} END"


def micros_sql(expr: str) -> str:
    """A reading as whole millionths (rounded half away from zero)."""
    return f"CAST(round({expr} * 1000000) AS HUGEINT)"


def rounded_sum_mean_sql(s: str, n: str, digits: int = 2) -> str:
    """Mean of ``n`` values whose sum in millionths is ``s``, rounded half away from zero."""
    scale = 10 ** (6 - digits)
    q = f"((2 * abs({s}) + {n} * {scale}) // (2 * {n} * {scale}))"
    return f"CASE WHEN {n} > 0 THEN CAST(sign({s}) * {q} AS DOUBLE) / {10 ** digits} END"


def mean_sql(expr: str, digits: int = 2) -> str:
    """Exact mean rounded half away from zero, from integer millionths (an aggregate)."""
    return rounded_sum_mean_sql(f"sum({micros_sql(expr)})", f"count({expr})", digits)


MEASURES_SQL = ["temperature_celsius", "humidity_percent", "pressure_hpa", "air_quality_aqi"]

# The cleaned wide readings: NaN as null, normalised location and status, exact repeats removed.
CLEAN_READINGS_SQL = f"""
SELECT DISTINCT timestamp, sensor_id, {clean_location_sql('location')} AS location,
       {nan_null_sql('temperature_celsius')} AS temperature_celsius,
       {nan_null_sql('humidity_percent')} AS humidity_percent,
       {nan_null_sql('pressure_hpa')} AS pressure_hpa,
       {nan_null_sql('air_quality_aqi')} AS air_quality_aqi,
       {clean_status_sql('status')} AS status
FROM sensor_readings
"""


def with_clean(body: str) -> str:
    """Prefix a query over ``clean`` with the cleaned readings CTE."""
    return f"WITH clean AS ({CLEAN_READINGS_SQL})\n{body}"
