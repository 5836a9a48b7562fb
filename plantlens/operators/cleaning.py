"""Cleaning of wide sensor readings and generic table hygiene."""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plantlens.functions.numeric import nan_to_null
from plantlens.functions.text import normalize_location, normalize_status

READING_COLUMNS = [
    "timestamp", "sensor_id", "location", "temperature_celsius",
    "humidity_percent", "pressure_hpa", "air_quality_aqi", "status",
]


def standardize_columns(df: DataFrame) -> DataFrame:
    """Lower-case column names; spaces and hyphens become underscores. Raises on a collision."""
    names = [re.sub(r"[ \-]", "_", c.strip().lower()) for c in df.columns]
    if len(set(names)) != len(names):
        raise ValueError(f"column names collide after standardising: {names}")
    return df.toDF(*names)


def parse_timestamps(df: DataFrame, col: str, strict: bool = True) -> DataFrame:
    """Text to a wall-clock timestamp; bad text raises, or becomes null with ``strict=False``."""
    target = T.TimestampNTZType()
    parsed = F.col(col).cast(target) if strict else F.col(col).try_cast(target)
    return df.withColumn(col, parsed)


def nan_as_null(df: DataFrame) -> DataFrame:
    """Turn NaN into null in every floating column."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            cols.append(nan_to_null(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def normalize_categories(df: DataFrame, location: str | None = "location", status: str | None = "status") -> DataFrame:
    """Title-case locations and lower-case statuses, trimming white space; empty becomes null."""
    out = df
    if location and location in df.columns:
        out = out.withColumn(location, normalize_location(F.col(location)))
    if status and status in df.columns:
        out = out.withColumn(status, normalize_status(F.col(status)))
    return out


def drop_exact_duplicates(df: DataFrame) -> DataFrame:
    """Whole-row distinct, with null equal to null.

    Rows are shuffled before they are compared: a task then holds the distinct rows of one
    shuffle partition, not those of a whole file split, which may be many millions.
    """
    return df.repartition(*df.columns).dropDuplicates()


def clean_readings(raw: DataFrame) -> DataFrame:
    """Clean stage of the batch job.

    NaN becomes null in every measure, locations are trimmed and title-cased, statuses
    trimmed and lower-cased, and rows equal in all eight columns then appear once. The
    distinct hashes all eight columns, so a sensor that dominates the table does not
    concentrate the shuffle on one task. Idempotent and independent of file order.
    """
    typed = raw.select(*READING_COLUMNS)
    return drop_exact_duplicates(normalize_categories(nan_as_null(typed)))


def union_by_name(dfs: list[DataFrame], source_col: str | None = None, labels: list[str] | None = None) -> DataFrame:
    """Append sources by column name, keeping duplicates and padding absent columns with null."""
    if not dfs:
        raise ValueError("no source was loaded")
    if source_col:
        labels = labels or [str(i) for i in range(len(dfs))]
        dfs = [d.withColumn(source_col, F.lit(lbl)) for d, lbl in zip(dfs, labels)]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def null_count_exprs(df: DataFrame, cols: list[str] | None = None) -> list[Column]:
    cols = cols or df.columns
    return [F.count_if(F.col(c).isNull()).alias(c) for c in cols]
