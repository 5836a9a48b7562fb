"""Quality, outlier and imputation operators on small frames with hand-derived results."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from plantlens.operators import quality as q
from plantlens.operators import stats as st
from plantlens.operators.cleaning import clean_readings

VALIDATION_SCHEMA = ("timestamp timestamp_ntz, sensor_id string, location string, temperature_celsius double, "
                     "humidity_percent double, pressure_hpa double, air_quality_aqi double, status string")


def validation_frame(spark):
    """Five readings: temperatures 20, 25, 30, 100, 35 and in-range other measures."""
    temps = [20.0, 25.0, 30.0, 100.0, 35.0]
    rows = [(dt.datetime(2024, 1, 1, i), f"s{i}", "Hall", t, 50.0 + 10 * i, 1010.0 + 5 * i, 45.0 + 10 * i, "active")
            for i, t in enumerate(temps)]
    return spark.createDataFrame(rows, VALIDATION_SCHEMA)


def test_range_validation(spark):
    out = {r["column_name"]: r for r in q.validate_ranges(validation_frame(spark)).collect()}
    assert out["temperature_celsius"]["valid_percent"] == 80.0
    assert out["temperature_celsius"]["out_of_range"] == 1
    assert all(out[c]["valid_percent"] == 100.0 for c in ("humidity_percent", "pressure_hpa", "air_quality_aqi"))


def test_quality_score(spark):
    s = q.quality_scores(validation_frame(spark)).first()
    assert (s["completeness"], s["uniqueness"], s["validity"], s["consistency"]) == (100.0, 100.0, 95.0, 100.0)
    assert abs(s["overall"] - 98.0) < 1e-9


def test_quality_score_counts_nan_as_missing(spark):
    rows = [(dt.datetime(2024, 1, 1), "a", "X", float("nan"), 50.0, 1000.0, 10.0, "active")] * 2
    s = q.quality_scores(spark.createDataFrame(rows, VALIDATION_SCHEMA)).first()
    assert s["completeness"] == 100.0 * 7 / 8 and s["uniqueness"] == 50.0 and s["validity"] == 75.0


def users_frame(spark):
    """Made-up users: a repeated row, a shared email, a missing name, odd ages and dates."""
    rows = [(1, "Ana", "ana@x.io", "admin", 30, "2020-01-01"),
            (1, "Ana", "ana@x.io", "admin", 30, "2020-01-01"),
            (2, None, "ana@x.io", None, -1, "2030-05-05"),
            (3, "Bo", None, "viewer", None, "n/a"),
            (4, "Cy", "cy@@x.io", "viewer", 200, None)]
    return spark.createDataFrame(rows, "user_id bigint, full_name string, email string, role string, age bigint, "
                                       "signup_date string")


def test_duplicate_report(spark):
    out = {r["metric"]: (r["value"], r["percent"]) for r in
           q.duplicate_report(users_frame(spark), "user_id",
                              {"name_duplicates": "full_name", "email_duplicates": "email"}).collect()}
    assert out == {"exact_duplicate_rows": (1, 20.0), "key_duplicates": (1, 20.0),
                   "name_duplicates": (2, 40.0), "email_duplicates": (3, 60.0)}


def test_rule_violations(spark):
    got = sorted(tuple(r) for r in q.rule_violations(users_frame(spark), "user_id", dt.date(2024, 4, 1)).collect())
    assert got == [(2, "future_signup"), (2, "invalid_age"), (3, "invalid_age"), (4, "invalid_age")]


def test_histogram_includes_maximum_in_last_bin(spark):
    df = spark.createDataFrame([(float(v),) for v in [0, 1, 2, 3, 4, 10]], "x double")
    h = st.histogram(df, "x", bins=5).collect()
    assert [r["count"] for r in h] == [2, 2, 1, 0, 1]
    assert abs(sum(r["density"] * (r["bin_end"] - r["bin_start"]) for r in h) - 1.0) < 1e-9
    const = st.histogram(spark.createDataFrame([(3.0,), (3.0,)], "x double"), "x", bins=50).collect()
    assert sum(r["count"] for r in const) == 2 and const[0]["bin_start"] == 2.5


def test_correlation_matrix(spark):
    rows = [(1.0, 2.0, 5.0), (2.0, 4.0, 5.0), (3.0, 6.0, 5.0), (None, 1.0, 5.0)]
    df = spark.createDataFrame(rows, "a double, b double, c double")
    out = {(r["col_a"], r["col_b"]): (r["correlation"], r["n_pairs"]) for r in st.correlation_matrix(df, ["a", "b", "c"]).collect()}
    assert out[("a", "b")][1] == 3 and abs(out[("a", "b")][0] - 1.0) < 1e-12 and out[("b", "a")] == out[("a", "b")]
    assert out[("a", "a")] == (1.0, 3) and out[("c", "c")][0] is None and out[("a", "c")][0] is None


def test_kernel_density_integrates_to_one(spark):
    df = spark.createDataFrame([(float(v),) for v in [1, 2, 2, 3, 7]], "x double")
    pts = st.kernel_density(df, "x", points=1000).collect()
    step = pts[1]["x"] - pts[0]["x"]
    assert len(pts) == 1000 and abs(sum(p["density"] for p in pts) * step - 1.0) < 0.02


def brute_force_density(values, points):
    """Every value against every grid point, as the textbook estimator states it."""
    import numpy as np
    x = np.asarray(values, dtype=float)
    n, h = len(x), np.std(x, ddof=1) * len(x) ** -0.2
    lo, hi = x.min() - (x.max() - x.min()) / 2, x.max() + (x.max() - x.min()) / 2
    grid = lo + np.arange(points) * (hi - lo) / (points - 1)
    dens = np.exp(-((grid[:, None] - x[None, :]) ** 2) / (2 * h * h)).sum(axis=1) / (n * h * np.sqrt(2 * np.pi))
    return grid, dens


def test_kernel_density_equals_all_pairs(spark):
    # Two tight clusters far apart, so most value and grid point pairs lie out of reach.
    import random
    rng = random.Random(7)
    values = [rng.gauss(0, 0.01) for _ in range(400)] + [rng.gauss(1000, 0.01) for _ in range(400)] + [500.0, 500.0]
    df = spark.createDataFrame([(v,) for v in values] + [(None,)], "x double")
    pts = st.kernel_density(df, "x", points=1000).collect()
    grid, dens = brute_force_density(values, 1000)
    assert [p["point_index"] for p in pts] == list(range(1000))
    for p, gx, d in zip(pts, grid, dens):
        assert abs(p["x"] - gx) <= 1e-9 * max(1.0, abs(gx))
        assert abs(p["density"] - d) <= 1e-12 + 1e-9 * d


def test_kernel_density_of_a_constant_is_null(spark):
    df = spark.createDataFrame([(4.0,), (4.0,), (4.0,)], "x double")
    pts = st.kernel_density(df, "x", points=10).collect()
    assert len(pts) == 10 and all(p["density"] is None for p in pts)


def test_missing_patterns(spark):
    rows = [(1, None, 3.0), (1, None, None), (None, None, float("nan")), (1, 2, 3.0)]
    df = spark.createDataFrame(rows, "a int, b int, c double")
    out = {r["pattern"]: r["count"] for r in q.missing_patterns(df).collect()}
    assert out == {"b": 1, "b,c": 1, "a,b,c": 1, "none": 1}


def test_orphans_include_null_keys(spark):
    child = spark.createDataFrame([(1, 10), (2, None), (3, 99)], "id int, k int")
    parent = spark.createDataFrame([(10,)], "k int")
    assert sorted(r["id"] for r in q.orphan_rows(child, parent, "k").collect()) == [2, 3]
    assert [r["id"] for r in q.orphan_rows(child, parent, "k", include_null=False).collect()] == [3]


def test_duplicate_rows_against_a_plain_count(spark):
    from collections import Counter
    rows = [(1, "a", 1.0), (1, "a", 1.0), (1, "a", 1.0), (1, "b", 2.0), (2, None, None), (2, None, None),
            (3, "c", 3.0), (None, "d", 4.0), (None, "e", 5.0)]
    df = spark.createDataFrame(rows, "k int, s string, v double")
    extra = Counter(rows) - Counter(set(rows))
    assert Counter(map(tuple, q.duplicate_rows(df).collect())) == extra
    by_key = Counter(map(tuple, q.duplicate_rows(df, ["k"], keep="all").collect()))
    assert by_key == Counter([r for r in rows if sum(1 for x in rows if x[0] == r[0]) > 1])
    first_dropped = Counter(map(tuple, q.duplicate_rows(df, ["k"], order=["v"]).collect()))
    assert first_dropped == Counter([(1, "a", 1.0), (1, "a", 1.0), (1, "b", 2.0), (2, None, None), (None, "e", 5.0)])


def test_replicate_spreads_large_counts(spark):
    df = spark.createDataFrame([("x", 7), ("y", 0), ("z", 1)], "name string, n long")
    out = q.replicate(df, "n", chunk=3).drop("n").groupBy("name").count()
    assert sorted(map(tuple, out.collect())) == [("x", 7), ("z", 1)]


def test_distinct_rows_are_counted_after_a_shuffle(spark):
    """No task gathers the distinct rows of a whole file split."""
    plan = q.quality_scores(validation_frame(spark)).select("uniqueness")._jdf.queryExecution().executedPlan().toString()
    assert "REPARTITION_BY_COL" in plan


def test_repeated_readings_are_dropped_after_a_shuffle(spark):
    """Repeats go once cleaned, null equal to null, and no task gathers the readings of a whole file split."""
    once = validation_frame(spark).withColumn("status", F.lit(None).cast("string"))
    clean = clean_readings(once.unionByName(once.withColumn("location", F.lit(" hall "))))
    plan = clean._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "REPARTITION_BY_COL" in plan
    assert sorted(row["sensor_id"] for row in clean.collect()) == ["s0", "s1", "s2", "s3", "s4"]
