"""The incremental warehouse load: values by hand, any order of days, gates before publishing."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from plantlens.operators.warehouse import LoadGateError
from plantlens.plans import daily_load as dl


START, END = dt.date(2024, 1, 1), dt.date(2024, 1, 11)


def rows_of(summary):
    return sorted(tuple(r) for r in summary.drop("created_at").collect())


@pytest.fixture
def warehouse(spark, scratch_dir):
    return dl.Warehouse.create(spark, os.path.join(scratch_dir, "warehouse"))


def expected(spark, folder, start, end):
    """Day summaries, moving averages and weather with plain loops over the tables."""
    read = lambda name: spark.read.parquet(f"{folder}/{name}.parquet").collect()
    sites = {r["site_id"]: r["site_name"] for r in read("sites")}
    place = {r["sensor_id"]: sites.get(r["site_id"]) for r in read("stations")}
    weather = {(r["location"], r["date"]): (r["condition"], r["avg_temp"]) for r in read("weather_daily")}
    days = defaultdict(list)
    for r in {r["reading_id"]: r for r in read("temp_readings")}.values():
        if r["recorded_at"] and start <= r["recorded_at"].date() < end and place.get(r["sensor_id"]):
            days[place[r["sensor_id"]], r["recorded_at"].date()].append(r["temperature"])
    cent = lambda x: None if x is None else x.quantize(Decimal("0.01"), ROUND_HALF_UP)
    means, out = defaultdict(list), []
    for (location, date), values in sorted(days.items()):
        values = [v for v in values if v is not None]
        means[location].append(sum(values) / len(values) if values else None)
        near = [m for m in means[location][-3:] if m is not None]
        high = max(values, default=None)
        out.append((location, date, cent(means[location][-1]), min(values, default=None), high, cent(sum(near) / len(near) if near else None), len(values),
                    *weather.get((location, date), (None, None)), "ABNORMAL" if high is not None and high > 25 else "NORMAL"))
    return sorted(out)


@pytest.mark.parametrize("tables", ["tiny", "small"])
def test_backfill_equals_plain_loops(spark, request, tables):
    folder = request.getfixturevalue(tables)
    w, outcomes = dl.backfill(spark, folder)
    found = expected(spark, folder, dl.FIRST_DAY, dl.END_DAY)
    assert rows_of(w.summary()) == found
    for day in outcomes.collect():
        own = [r for r in found if r[1] == day["date"]]
        failed = not own or any(r[7] is None for r in own)
        assert day["path"] == ("failed" if failed else "alert" if any(r[9] == "ABNORMAL" for r in own) else "normal")


def test_days_in_any_order_and_reloads_give_the_same_target(spark, tiny, warehouse):
    sources = dl.source_tables(spark, tiny)
    for day in (4, 2, 3, 1, 2, *range(5, 11), 9):
        dl.load_days(warehouse, sources, dt.date(2024, 1, day), dt.date(2024, 1, day + 1))
    assert rows_of(warehouse.summary()) == expected(spark, tiny, START, END)


def made_up(spark, temperature, weather=True):
    """Made-up sources: one sensor that reports once a day, on three days."""
    days = [dt.date(2024, 1, day) for day in (1, 2, 4)]
    readings = [(i, 1, Decimal(temperature), dt.datetime.combine(day, dt.time(8))) for i, day in enumerate(days)]
    return {"sensors": spark.createDataFrame([(1, "Hall")], "sensor_id long, location string"),
            "readings": spark.createDataFrame(readings, "reading_id long, sensor_id long, temperature decimal(5,2), recorded_at timestamp_ntz"),
            "weather": spark.createDataFrame([(day, "Hall", "Hot", Decimal("20.00")) for day in days if weather or day.day != 4],
                                             "date date, location string, condition string, avg_temp decimal(5,2)")}


def test_a_day_fails_or_takes_its_path(spark, warehouse):
    assert dl.run_day(warehouse, made_up(spark, "25.00"), START) == "normal"
    assert dl.run_day(warehouse, made_up(spark, "25.01"), dt.date(2024, 1, 2)) == "alert"
    with pytest.raises(LoadGateError, match="0 rows"):
        dl.run_day(warehouse, made_up(spark, "20"), dt.date(2024, 1, 3))
    with pytest.raises(LoadGateError, match="1 without weather"):
        dl.run_day(warehouse, made_up(spark, "20", weather=False), dt.date(2024, 1, 4))
    assert warehouse.summary().count() == 3


def test_failed_gates_leave_the_published_target_alone(spark, warehouse):
    checks = dl.load_and_publish(warehouse, made_up(spark, "20.00"), START, END)
    assert checks.count() == 5 and checks.where("not passed").count() == 0
    before = rows_of(warehouse.published())
    with pytest.raises(LoadGateError) as failure:
        dl.load_and_publish(warehouse, made_up(spark, "30.00", weather=False), START, END)
    found = {row["check_name"]: (row["observed"], row["passed"]) for row in failure.value.checks.collect()}
    assert found == {"sensors_not_empty": (1, True), "readings_not_empty": (3, True), "weather_not_empty": (2, True),
                     "summary_not_empty": (3, True), "summary_rows_without_weather": (1, False)}
    assert rows_of(warehouse.published()) == before != rows_of(warehouse.summary())
    dl.load_and_publish(warehouse, made_up(spark, "30.00"), START, END)
    assert rows_of(warehouse.published()) == rows_of(warehouse.summary())


def test_abnormal_days_from_target_and_sources(spark, tiny):
    w, _ = dl.backfill(spark, tiny)
    direct = sorted(map(tuple, dl.abnormal_days(spark, tiny).collect()))
    assert direct == sorted(map(tuple, dl.abnormal_days(spark, tiny, w).collect()))
    by_day = defaultdict(list)
    for row in expected(spark, tiny, dl.FIRST_DAY, dl.END_DAY):
        by_day[row[1]].append(row[9] == "ABNORMAL")
    assert direct == sorted((day, len(x), sum(x), any(x)) for day, x in by_day.items())
