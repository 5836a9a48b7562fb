"""The configured batch run and sensor specifications against plain loops over made-up and given rows."""

from __future__ import annotations

import datetime as dt
import json
import os
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from plantlens.operators import timeseries as ts
from plantlens.plans import specs
from plantlens.sources.schemas import SENSOR_READINGS, SENSOR_SPECS


def filled(values, limit):
    """Hold for ``limit`` rows, then interpolate; leading gaps stay."""
    held, since = list(values), 0
    for i in range(1, len(held)):
        since = 0 if values[i] is not None else since + 1
        if values[i] is None and since <= limit:
            held[i] = held[i - 1]
    known = [i for i, v in enumerate(held) if v is not None]
    return [None if not known or i < known[0] else float(np.interp(i, known, [held[k] for k in known])) for i in range(len(held))]


@pytest.mark.parametrize("block", [1_000_000, 5])
@pytest.mark.parametrize("limit", [0, 2, 6])
def test_values_are_held_then_interpolated(spark, limit, block):
    values = [None, 1.0, *[None] * 9, 4.0, None, 6.0, *[None] * 8]
    rows = [(s, i, v if s == "a" else None) for s in "ab" for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "sensor_id string, timestamp long, x double").repartition(3)
    found = ts.interpolate(df, ["x"], hold=limit, block_rows=block).where("sensor_id = 'a'").orderBy("timestamp").collect()
    assert [r["x"] for r in found] == pytest.approx(filled(values, limit))


def test_newest_specification_decides(spark, scratch_dir):
    def spec(sensor, date, **more):
        return {"sensor_id": sensor, "calibration_date": date, "specifications": more}

    # Made-up files: recalibrated sensors, Fahrenheit, broken ranges and a truncated file.
    files = [
        [spec("a", "2024-01-01", temperature_range=[0, 1]), spec("a", "2024-02-01", temperature_range=[0, 20], humidity_range=[5], pressure_range=["1", 2])],
        [spec("b", "soon", temperature_range=[0, 1]), spec("b", None, temperature_range=[32, 50], units={"temperature": "F"}), 5, spec(7, "2024-01-01")],
        [spec("a", "2024-01-15", temperature_range=[0, 1]), spec("c", "2024-13-01", humidity_range=[10.5, 20])],
    ]
    contents = [*map(json.dumps, files), json.dumps(files[0])[:-4], "{}", None]
    spark.createDataFrame(list(enumerate(contents)), SENSOR_SPECS).write.parquet(os.path.join(scratch_dir, "sensor_specs.parquet"))
    time = dt.datetime(2024, 3, 1)
    readings = [(time + dt.timedelta(hours=i), s, "Hall", t, h, 1000.0, 50.0, "active")
                for s in "abcd" for i, (t, h) in enumerate([(0.0, 10.5), (10.0, 20.0), (10.01, 20.5), (20.5, None), (None, 3.0)])]
    spark.createDataFrame(readings, SENSOR_READINGS).write.parquet(os.path.join(scratch_dir, "sensor_readings.parquet"))
    found = sorted(map(tuple, specs.spec_compliance(spark, scratch_dir).collect()))
    assert found == [("a", dt.date(2024, 2, 1), 5, 1, None, None), ("b", None, 5, 2, None, None), ("c", None, 5, None, 2, None), ("d", None, 5, None, None, None)]
