"""Readings against the ranges that each sensor's own specification allows."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantlens.functions.payload import NUMBER, computed_once, parse_objects
from plantlens.plans.readings import readings_clean
from plantlens.session import run_folder
from plantlens.sources.snapshots import publish_snapshot, written_small
from plantlens.sources.tables import load_table

log = logging.getLogger(__name__)

RANGES = {"temperature": "temperature_celsius", "humidity": "humidity_percent", "pressure": "pressure_hpa"}


def text_at(value: Column, path: str) -> Column:
    """A text field of a JSON value, null if it is of another type."""
    return F.when(F.schema_of_variant(F.try_variant_get(value, path, "variant")) == "STRING", F.try_variant_get(value, path, "string"))


def range_at(value: Column, path: str) -> Column:
    """A range [low, high], null unless it is an array of just two numbers."""
    bounds = F.try_variant_get(value, path, "array<variant>")
    numbers = F.filter(bounds, lambda x: F.schema_of_variant(x).rlike(NUMBER))
    return F.when((F.size(bounds) == 2) & (F.size(numbers) == 2), F.transform(numbers, lambda x: F.try_variant_get(x, "$", "double")))


def specifications(parsed: DataFrame) -> DataFrame:
    """The newest specification of each sensor in ``parsed`` (file_id, specs): bounds in the readings' units.

    Newest is the latest calibration; a missing or unreadable date comes first. Of equal
    dates the later file counts, then the later entry.
    """
    entries = parsed.where("specs is not null").select("file_id", F.posexplode(F.try_variant_get("specs", "$", "array<variant>")).alias("entry", "spec"))
    spec, date = F.col("spec"), text_at(F.col("spec"), "$.calibration_date")
    found = computed_once(entries, {
        "sensor_id": text_at(spec, "$.sensor_id"),
        "calibration_date": F.when(date.rlike(r"^\d{4}-\d{2}-\d{2}$"), date.try_cast("date")),
        "fahrenheit": F.coalesce(text_at(spec, "$.specifications.units.temperature") == "F", F.lit(False)),
        **{name: range_at(spec, f"$.specifications.{name}_range") for name in RANGES}}).where("sensor_id is not null")
    celsius = F.transform("temperature", lambda f: (f - 32) * 5 / 9)
    found = found.withColumn("temperature", F.when(F.col("fahrenheit"), celsius).otherwise(F.col("temperature")))
    newest = F.max_by(F.struct("calibration_date", *RANGES), F.struct("calibration_date", "file_id", "entry")).alias("s")
    return found.groupBy("sensor_id").agg(newest).select("sensor_id", "s.*")


def spec_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor: its readings, and for each measure how many lie outside the specified range.

    A count is null without such a range. Files that hold no whole JSON array are skipped and
    listed in the run's folder.
    """
    folder = run_folder(spark, "spec_compliance")
    parsed = parse_objects(load_table(spark, data_dir, "sensor_specs"), "content", "specs", "ARRAY")
    unreadable = publish_snapshot(parsed.where("specs is null").select("file_id"), f"{folder}/unreadable_files").count()
    if unreadable:
        log.warning("%d specification files can't be read, see %s/unreadable_files", unreadable, folder)
    specs = written_small(specifications(parsed), "specifications")
    readings = readings_clean(spark, data_dir).select("sensor_id", *RANGES.values())

    def outside(name: str) -> Column:
        value, bounds = F.col(RANGES[name]), F.col(name)
        count = F.count_if((value < bounds[0]) | (value > bounds[1]))
        return F.when(F.max(bounds.isNotNull()), count).alias(f"{name}_out")

    return (readings.join(specs, "sensor_id", "left").groupBy("sensor_id")
            .agg(F.max("calibration_date").alias("calibration_date"), F.count("*").alias("readings"), *[outside(name) for name in RANGES]))
