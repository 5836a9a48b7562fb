"""Row filters: thresholds, categories, calendar windows, recency and nested payload fields."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantlens.operators.totals import with_totals


def filter_threshold(df: DataFrame, condition: Column) -> DataFrame:
    """Keep rows meeting a predicate; a comparison with null never matches."""
    return df.where(condition)


def hot_and_humid(df: DataFrame, temp_above: float = 25.0, humidity_above: float = 70.0) -> DataFrame:
    return df.where((F.col("temperature_celsius") > temp_above) & (F.col("humidity_percent") > humidity_above))


def filter_category(df: DataFrame, **equals) -> DataFrame:
    """Equality on one or more category columns; a list value means membership."""
    cond = F.lit(True)
    for col, value in equals.items():
        cond = cond & (F.col(col).isin(value) if isinstance(value, (list, tuple, set)) else (F.col(col) == value))
    return df.where(cond)


def filter_calendar(df: DataFrame, ts: str = "timestamp", hours: tuple[int, int] | None = None,
                    weekend: bool | None = None, month: int | None = None) -> DataFrame:
    """Business hours (inclusive hour bounds), weekend or weekday, or one month of any year."""
    cond = F.lit(True)
    t = F.col(ts)
    if hours is not None:
        cond = cond & F.hour(t).between(hours[0], hours[1])
    if weekend is not None:
        is_weekend = F.weekday(F.to_date(t)) >= 5
        cond = cond & (is_weekend if weekend else ~is_weekend)
    if month is not None:
        cond = cond & (F.month(t) == month)
    return df.where(cond)


def filter_recent(df: DataFrame, ts: str, interval: dt.timedelta, as_of: dt.datetime | None = None) -> DataFrame:
    """Keep rows with ``ts >= anchor - interval``.

    With ``as_of`` the bound is a literal and reaches the Parquet scan. Without it the
    anchor is the newest timestamp, found by one global aggregate that is broadcast back.
    """
    if as_of is not None:
        return df.where(F.col(ts) >= F.lit(as_of - interval))
    anchor = df.agg(F.max(ts).alias("__anchor"))
    micros = int(interval.total_seconds() * 1_000_000)
    bound = F.col("__anchor") - F.make_dt_interval(secs=F.lit(micros / 1_000_000))
    return with_totals(df, anchor).where(F.col(ts) >= bound).drop("__anchor")


def filter_array_any(df: DataFrame, col: str, values: list) -> DataFrame:
    """Rows whose array column shares at least one element with ``values``."""
    return df.where(F.arrays_overlap(F.col(col), F.array(*[F.lit(v) for v in values])))


def rows_matching(df: DataFrame, values: DataFrame, col: str, values_col: str | None = None) -> DataFrame:
    """Rows of ``df`` whose ``col`` occurs in ``values`` (a left semi join: each row at most
    once, however often its value repeats on the other side)."""
    other = values.select(F.col(values_col or col).alias("__match")).where(F.col("__match").isNotNull())
    return df.join(other, F.col(col) == F.col("__match"), "left_semi")


def top_k(df: DataFrame, k: int, *order: Column) -> DataFrame:
    """The first ``k`` rows in ``order``; Spark keeps a k-row heap per task, never sorting the table."""
    return df.orderBy(*order).limit(k)
