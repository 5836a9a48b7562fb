"""Drift and calendar summaries against SQL and by hand; exports that give back what was written."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from plantlens.operators.timeseries import calendar_resample
from plantlens.plans import trends
from tests.sqlcheck import assert_matches_sql


@pytest.mark.parametrize("tables", ["tiny", "odd"])
@pytest.mark.parametrize(("query", "sql"), [(trends.sensor_drift, trends.SENSOR_DRIFT_SQL), (trends.calendar_summary, trends.CALENDAR_SUMMARY_SQL)])
def test_trends_match_sql(spark, request, query, sql, tables):
    folder = request.getfixturevalue(tables)
    assert_matches_sql(query(spark, folder), folder, sql)


def test_drift_leaves_out_the_sensor_itself(spark):
    day = lambda n: dt.datetime(2024, 1, n, 5)
    rows = [("Hall", s, day(n), t) for n in (1, 2, 4) for s, t in (("a", 10.0 + 2 * n), ("b", 10.0), ("c", 20.0))]
    rows += [("Hall", "b", day(1), 10.0), ("Attic", "d", day(1), 1.0), (None, "e", day(1), 1.0), ("Hall", "a", day(3), 7.0)]
    found = trends.drift(spark.createDataFrame(rows, "location string, sensor_id string, timestamp timestamp_ntz, temperature_celsius double"))
    own = {r["sensor_id"]: tuple(r)[2:] for r in found.collect()}
    assert set(own) == {"a", "b", "c", "d"} and own["a"] == (3, -0.333333, 2.0) and own["d"] == (0, None, None)


def test_calendar_periods_without_rows(spark):
    rows = [("a", dt.datetime(2024, 1, 31), 1.0), ("a", dt.datetime(2024, 3, 1), 3.0), ("b", None, 1.0)]
    df = spark.createDataFrame(rows, "sensor_id string, timestamp timestamp_ntz, x double")
    found = calendar_resample(df, {"x": F.sum("x")}, "month").orderBy("period_end").collect()
    assert list(map(tuple, found)) == [("a", dt.date(2024, 1, 31), 1.0), ("a", dt.date(2024, 2, 29), None), ("a", dt.date(2024, 3, 31), 3.0)]
    weeks = calendar_resample(df, {"x": F.sum("x")}, "week").orderBy("period_end").collect()
    assert weeks[0]["period_end"] == dt.date(2024, 2, 4) and len(weeks) == 5
