"""The temperature forecast: its error, and that it never looks ahead."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from plantlens.plans.forecast import SPLIT, forecast
from plantlens.plans.warehouse import daily_summary

SCHEMA = "location string, date date, avg_temp decimal(5,2)"


def test_error_is_well_below_repeating_the_last_value(spark, small, scratch_dir):
    summary = daily_summary(spark, small).select("location", "date", "avg_temp")
    found = forecast(summary, scratch_dir)
    assert found.count() == summary.where(F.col("date") >= F.lit(SPLIT)).count() and found.where("predicted_temp is null").count() == 0
    errors = spark.read.parquet(f"{scratch_dir}/errors").first()
    assert errors["rows"] >= 100 and errors["model_error"] <= 0.9 * errors["repeat_error"]
    assert PipelineModel.load(os.path.join(scratch_dir, "model")).stages


def test_later_values_change_no_earlier_forecast(spark, tiny, scratch_dir):
    summary = daily_summary(spark, tiny).select("location", "date", "avg_temp")
    day = SPLIT + dt.timedelta(days=4)
    changed = summary.withColumn("avg_temp", F.when(F.col("date") >= F.lit(day), F.col("avg_temp") + 30).otherwise(F.col("avg_temp")).cast("decimal(5,2)"))
    one, other = ({(r["location"], r["date"]): r["predicted_temp"] for r in forecast(rows, f"{scratch_dir}/{i}").collect() if r["date"] <= day}
                  for i, rows in enumerate([summary, changed]))
    assert one == other and one


def test_without_a_past(spark, scratch_dir):
    rows = [("a", SPLIT, 1), ("b", SPLIT + dt.timedelta(days=1), 5), ("a", SPLIT + dt.timedelta(days=1), 3)]
    df = spark.createDataFrame(rows, "location string, date date, t int").select("location", "date", F.col("t").cast("decimal(5,2)").alias("avg_temp"))
    found = {(r["location"], r["date"].day): r["predicted_temp"] for r in forecast(df, f"{scratch_dir}/a").collect()}
    assert found == {("a", 18): None, ("b", 19): 1.0, ("a", 19): 1.0}
    assert forecast(df.limit(0), f"{scratch_dir}/b").count() == 0
