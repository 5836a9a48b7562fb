"""Column expressions on small hand-made rows, including boundary and missing values."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from plantlens.functions import email as em
from plantlens.functions import sensor as sn
from plantlens.functions.numeric import rounded_cents_mean
from plantlens.functions.text import normalize_location, normalize_status


def one_col(spark, values, dtype):
    return spark.createDataFrame([(v,) for v in values], f"x {dtype}")


def test_heat_index_full_and_truncated(spark):
    df = spark.createDataFrame([(90.0, 60.0), (79.9, 60.0), (85.0, None), (None, 50.0)], "t double, r double")
    full = [r[0] for r in df.select(sn.heat_index_f(F.col("t"), F.col("r"))).collect()]
    short = [r[0] for r in df.select(sn.heat_index_f(F.col("t"), F.col("r"), truncated=True)).collect()]
    assert round(full[0], 2) == 99.68 and round(short[0], 2) == -463.05
    assert full[1] == 79.9 and full[2] is None and full[3] is None


def test_aqi_classes(spark):
    df = one_col(spark, [50.0, 50.1, 300.0, 301.0, None], "double")
    assert [r[0] for r in df.select(sn.aqi_category(F.col("x"))).collect()] == [
        "Good", "Moderate", "Very Unhealthy", "Hazardous", "Unknown"]
    assert [r[0] for r in df.select(sn.aqi_short_class(F.col("x"))).collect()] == [
        "Good", "Moderate", "Unhealthy", "Unhealthy", None]


def test_comfort_index_is_clamped_and_null_safe(spark):
    df = spark.createDataFrame([(22.0, 50.0), (30.0, 70.0), (None, 50.0), (60.0, 0.0)], "c double, r double")
    got = [r[0] for r in df.select(sn.comfort_index(F.col("c"), F.col("r"))).collect()]
    assert got == [100.0, 60.0, None, 0.0]


@pytest.mark.parametrize("email,reason", [
    ("ab.com", "Missing @"), ("a@@b.com", "Multiple @"), ("a@", "Missing TLD"), ("a@.com", "Missing domain"),
    ("@a.com", "Other"),
])
def test_invalid_email_reasons(spark, email, reason):
    df = one_col(spark, [email], "string")
    assert df.select(em.invalid_reason(F.col("x"))).first()[0] == reason
    assert df.select(em.basic_valid(F.col("x"))).first()[0] is False


def test_email_patterns(spark):
    # Addresses below are made up for the test.
    values = ["a.b@plant.test", " A@B.COM", "x@y.abcdefg", "1a@b2.io", "-a@b.io", "a@b.io\n", None]
    df = one_col(spark, values, "string")
    basic = [r[0] for r in df.select(em.basic_valid(F.col("x"))).collect()]
    strict = [r[0] for r in df.select(em.strict_valid(F.col("x"))).collect()]
    assert basic == [True, False, True, True, True, False, None]
    assert strict == [True, False, False, True, False, False, None]


def test_location_and_status_normalisation(spark):
    # Site names below are made up for the test.
    df = one_col(spark, [" étage nord ", "zone_b", "EAST  tower", "3rd floor", "", "  ", None, "O'NEIL-yard"], "string")
    got = [r[0] for r in df.select(normalize_location(F.col("x"))).collect()]
    assert got == ["Étage Nord", "Zone_B", "East  Tower", "3Rd Floor", None, None, None, "O'Neil-Yard"]
    st = one_col(spark, [" ACTIVE ", "Maintenance", "", None], "string")
    assert [r[0] for r in st.select(normalize_status(F.col("x"))).collect()] == ["active", "maintenance", None, None]


def test_cents_mean_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([(5, 2), (-5, 2), (1, 3), (2, 3), (0, 0)], "s long, n long")
    got = [r[0] for r in df.select(rounded_cents_mean(F.col("s"), F.col("n"))).collect()]
    assert [None if g is None else float(g) for g in got] == [0.03, -0.03, 0.0, 0.01, None]
