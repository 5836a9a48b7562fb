"""CSV exports with odd headers and texts, missing sources and colliding names."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import types as T

from plantlens.sources.exports import extract_exports

SCHEMA = T.StructType([T.StructField("sensor_id", T.StringType()), T.StructField("timestamp", T.TimestampNTZType()), T.StructField("air_quality", T.DoubleType())])


def write(folder, name, text):
    path = f"{folder}/{name}.csv"
    with open(path, "w", encoding="utf-8", newline="") as file:
        file.write(text)
    return path


def test_sources_are_matched_by_name_and_copies_counted(spark, scratch_dir):
    a = write(scratch_dir, "a", 'sensor_id,timestamp,air_quality,extra\n"a;\nb",2024-01-01T00:00:00.5,NaN,1\n"",\\N,\\N,1\n')
    b = write(scratch_dir, "b", 'Air-Quality;Sensor ID\nNaN;x\n\\N;\\N\n\\N;\\N\n')
    c = write(scratch_dir, "c", 'AIR QUALITY;Timestamp;sensor_id\nNaN;2024-01-01 00:00:00.500000;"a;\nb"\n')
    found = extract_exports(spark, {a: ",", b: ";", f"{scratch_dir}/missing.csv": ",", c: ";"}, SCHEMA).collect()
    rows = {(r["sensor_id"], str(r["timestamp"]), r["air_quality"] is not None and math.isnan(r["air_quality"])): r["source_rows"] for r in found}
    assert rows == {("a;\nb", "2024-01-01 00:00:00.500000", True): 2, ("", "None", False): 1, ("x", "None", True): 1, (None, "None", False): 2}


def test_no_source_or_equal_names_fail(spark, scratch_dir):
    with pytest.raises(FileNotFoundError):
        extract_exports(spark, {f"{scratch_dir}/missing.csv": ","}, SCHEMA)
    for header in ("Sensor ID,sensor-id", "sensor_id,Sensor_ID", "sensor_id,sensor_id"):
        with pytest.raises(ValueError, match="collide"):
            extract_exports(spark, {write(scratch_dir, "names", f"{header}\na,b\n"): ","}, SCHEMA)
