"""Per-sensor ordered operators: hand-derived values, and the blocked layout agreeing
with plain per-sensor windows whatever the block size."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from plantlens.operators import timeseries as ts
from plantlens.plans.readings import readings_clean

T0 = dt.datetime(2024, 1, 1)


def gap_series(spark):
    """Ten hourly rows of one sensor; temperature missing at 2 and 5, humidity at 4."""
    rows = []
    for i in range(10):
        temp = None if i in (2, 5) else 20.0 + i
        hum = None if i == 4 else 50.0 + 5 * i
        rows.append((T0 + dt.timedelta(hours=i), "s1", "Hall", temp, hum, 1000.0, 40.0, "active"))
    schema = ("timestamp timestamp_ntz, sensor_id string, location string, temperature_celsius double, "
              "humidity_percent double, pressure_hpa double, air_quality_aqi double, status string")
    return spark.createDataFrame(rows, schema)


def by_time(df, col):
    return [r[col] for r in df.orderBy("timestamp").collect()]


def test_interpolation_keeps_leading_and_extends_trailing_gaps(spark):
    rows = [(T0 + dt.timedelta(hours=i), "s", v) for i, v in enumerate([None, 1.0, None, 3.0, None, None])]
    df = spark.createDataFrame(rows, "timestamp timestamp_ntz, sensor_id string, v double")
    for blocked in (False, True):
        out = by_time(ts.interpolate(df, ["v"], block_rows=2, blocked=blocked), "v")
        assert out == [None, 1.0, 2.0, 3.0, 3.0, 3.0]


@pytest.mark.parametrize("blocked", [False, True])
def test_flatline_needs_seven_equal_readings(spark, blocked):
    values = [1.0] * 6 + [2.0] + [3.0] * 7 + [None, 3.0]
    rows = [(T0 + dt.timedelta(hours=i), "s", v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "timestamp timestamp_ntz, sensor_id string, temperature_celsius double")
    flags = by_time(ts.flag_flatlines(df, block_rows=4, blocked=blocked), "maintenance_flag")
    assert flags == [False] * 6 + [False] + [False] + [True] * 6 + [False, False]


def test_blocked_layout_equals_plain_windows(spark, tiny):
    clean = readings_clean(spark, tiny).cache()
    w = Window.partitionBy("sensor_id").orderBy("timestamp")
    expected = clean.select(
        "sensor_id", "timestamp",
        F.avg("temperature_celsius").over(w.rowsBetween(-23, 0)).alias("r"),
        F.last("humidity_percent", True).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("f"))
    for block_rows in (24, 37, 1000):
        r = ts.rolling_mean(clean, {"temperature_celsius": "r"}, 24, block_rows=block_rows, blocked=True)
        f = ts.forward_fill(clean, ["humidity_percent"], block_rows=block_rows, blocked=True)
        got = r.select("sensor_id", "timestamp", "r").join(
            f.select("sensor_id", "timestamp", F.col("humidity_percent").alias("f")), ["sensor_id", "timestamp"])
        assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    plain = ts.flag_flatlines(clean, blocked=False).select("sensor_id", "timestamp", "maintenance_flag")
    blocked = ts.flag_flatlines(clean, block_rows=25, blocked=True).select("sensor_id", "timestamp", "maintenance_flag")
    assert plain.exceptAll(blocked).count() == 0
    centred_plain = ts.centered_trend(clean, "temperature_celsius", "c", blocked=False).select("sensor_id", "timestamp", "c")
    centred_block = ts.centered_trend(clean, "temperature_celsius", "c", block_rows=24, blocked=True).select(
        "sensor_id", "timestamp", "c")
    assert centred_plain.exceptAll(centred_block).count() == 0


def test_replay_monitor_windows_and_alerts(spark):
    temps = [29.0, 31.0, 33.0, 20.0]
    rows = [(T0 + dt.timedelta(minutes=i), "s", t, 50.0, 1000.0) for i, t in enumerate(temps)]
    df = spark.createDataFrame(rows, "timestamp timestamp_ntz, sensor_id string, temperature_celsius double, "
                                     "humidity_percent double, pressure_hpa double")
    out = ts.replay_monitor(df, n=3).orderBy("timestamp").collect()
    assert [r["avg_temperature"] for r in out] == [29.0, 30.0, 31.0, 28.0]
    assert [list(r["alerts"]) for r in out] == [[], [], ["high_temperature"], []]
    assert [r["window_size"] for r in out] == [1, 2, 3, 3]


def test_resample_emits_empty_bins(spark):
    rows = [(T0 + dt.timedelta(minutes=10), "s", 1.0), (T0 + dt.timedelta(minutes=20), "s", 3.0),
            (T0 + dt.timedelta(hours=3, minutes=5), "s", None)]
    df = spark.createDataFrame(rows, "timestamp timestamp_ntz, sensor_id string, v double")
    out = ts.resample(df, ["v"]).orderBy("bin_start").collect()
    assert [(r["v"], r["reading_count"]) for r in out] == [(2.0, 2), (None, 0), (None, 0), (None, 1)]


@pytest.mark.parametrize("blocked", [False, True])
def test_rows_without_sensor_or_time_are_kept(spark, blocked):
    hours = [None, 0, 1, 1, 2]
    rows = [(None if h is None else T0 + dt.timedelta(hours=h), sensor, v)
            for sensor in ("s", None) for h, v in zip(hours, [5.0, None, 1.0, 1.0, None])]
    df = spark.createDataFrame(rows, "timestamp timestamp_ntz, sensor_id string, v double")
    out = ts.forward_fill(df, ["v"], block_rows=2, blocked=blocked).collect()
    assert sorted((r["v"] for r in out)) == [1.0] * 6 + [5.0] * 4


def test_burst_in_a_sparse_series_is_numbered_in_order(spark):
    seconds = [*range(50), 1_000_000]
    rows = [(T0 + dt.timedelta(seconds=s), "s", float(i) if i % 10 == 0 else None) for i, s in enumerate(seconds)]
    df = spark.createDataFrame(rows, "timestamp timestamp_ntz, sensor_id string, v double")
    assert by_time(ts.forward_fill(df, ["v"], block_rows=4), "v") == [float(i // 10 * 10) for i in range(51)]


@pytest.mark.parametrize("block_rows", [4, 1_000_000])
def test_filling_gaps_shuffles_the_rows_once(spark, scratch_dir, block_rows):
    """With one long series beside short ones, and with short ones only."""
    rows = [(T0 + dt.timedelta(hours=i), s, float(i) if i % 7 == 3 else None) for s, n in (("long", 40), ("a", 1), ("b", 1)) for i in range(n)]
    spark.createDataFrame(rows, "timestamp timestamp_ntz, sensor_id string, v double").write.parquet(f"{scratch_dir}/rows")
    df = spark.read.parquet(f"{scratch_dir}/rows")
    for fill in (ts.forward_fill, ts.interpolate):
        out = fill(df, ["v"], block_rows=block_rows)
        assert out._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
        assert sorted(map(repr, out.collect())) == sorted(map(repr, fill(df, ["v"], blocked=False).collect()))


@pytest.mark.parametrize("fill, sorts", [(ts.forward_fill, 1), (ts.interpolate, 2)])
def test_filling_gaps_sorts_the_rows_once_for_each_direction(spark, scratch_dir, fill, sorts):
    """A sort that does not fit in memory is written to disk, so each one counts."""
    rows = [(T0 + dt.timedelta(hours=i), s, float(i) if i % 3 == 1 else None) for s in ("a", "b") for i in range(6)]
    spark.createDataFrame(rows, "timestamp timestamp_ntz, sensor_id string, v double").write.parquet(f"{scratch_dir}/rows")
    out = fill(spark.read.parquet(f"{scratch_dir}/rows"), ["v"])
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Sort [") == sorts
