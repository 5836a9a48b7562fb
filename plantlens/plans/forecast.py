"""A forecast of each site's next daily temperature by a linear model over its own and all sites' past."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantlens.plans.warehouse import daily_summary
from plantlens.session import run_folder
from plantlens.sources.snapshots import publish_snapshot, written_small

log = logging.getLogger(__name__)

#: Rows before this day train the model; rows from it on are forecast.
SPLIT = dt.date(2024, 3, 18)
FEATURES = ["last", "recent", "usual", "elsewhere"]
#: Keeps the model stable where inputs move together or hardly at all.
PENALTY = 0.01


def with_past(summary: DataFrame) -> DataFrame:
    """Add what was known before each row's day: the site's last value, its last week and its
    whole past, and the last week of all sites. A site without a past takes that of all sites.
    """
    value = F.col("avg_temp").cast("double")
    days = summary.groupBy("date").agg(F.sum(value).alias("sum"), F.count("*").alias("n"))
    # One row a day, so that a single ordered window is small however many sites there are.
    def before(start: int):
        window = Window.orderBy("date").rowsBetween(start, -1)
        return F.sum("sum").over(window) / F.sum("n").over(window)
    everywhere = written_small(days.select("date", before(-7).alias("elsewhere")), "forecast_days")
    site = Window.partitionBy("location").orderBy("date")
    past = {"last": F.lag(value).over(site), "recent": F.avg(value).over(site.rowsBetween(-7, -1)),
            "usual": F.avg(value).over(site.rowsBetween(Window.unboundedPreceding, -1))}
    rows = summary.withColumns({**past, "actual": value}).join(everywhere, "date")
    return rows.withColumn("repeated", F.col("last")).withColumns({name: F.coalesce(name, "elsewhere") for name in past})


def fit(rows: DataFrame, folder: str) -> PipelineModel | None:
    """Fit and store the model; None if no day has a past."""
    train = rows.where(F.col("elsewhere").isNotNull())
    if train.isEmpty():
        return None
    inputs = VectorAssembler(inputCols=FEATURES, outputCol="inputs")
    line = LinearRegression(featuresCol="inputs", labelCol="actual", predictionCol="forecast", regParam=PENALTY, solver="normal")
    model = PipelineModel([inputs, line.fit(inputs.transform(train))])
    model.write().save(f"{folder}/model")
    return model


def forecast(summary: DataFrame, folder: str, split: dt.date = SPLIT) -> DataFrame:
    """Forecast ``avg_temp`` of all rows from ``split`` on, each from earlier days only.

    Writes the model, the forecasts and their mean absolute error beside that of repeating
    the site's last value. A row before which there is no day at all has no forecast.
    Without anything to learn from, the last value is the forecast.
    """
    rows = publish_snapshot(with_past(summary), f"{folder}/past")
    model = fit(rows.where(F.col("date") < F.lit(split)), folder)
    later = rows.where(F.col("date") >= F.lit(split))
    known = later.where(F.col("elsewhere").isNotNull())
    known = model.transform(known) if model else known.withColumn("forecast", F.col("last"))
    # The sums behind a fit differ in their last digits from run to run; forecasts don't.
    columns = ["location", "date", "avg_temp", F.round("forecast", 4).alias("predicted_temp"), "actual", "repeated"]
    none = later.where(F.col("elsewhere").isNull()).withColumn("forecast", F.lit(None).cast("double"))
    found = publish_snapshot(known.select(*columns).unionByName(none.select(*columns)), f"{folder}/forecasts")
    error = lambda name: F.avg(F.abs(F.col(name) - F.col("actual")))
    errors = found.where("repeated is not null").agg(F.count("*").alias("rows"), error("predicted_temp").alias("model_error"), error("repeated").alias("repeat_error"))
    log.info("forecast errors: %s", publish_snapshot(errors, f"{folder}/errors").first().asDict())
    return found.select("location", "date", "avg_temp", "predicted_temp")


def temperature_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    summary = daily_summary(spark, data_dir).select("location", "date", "avg_temp")
    return forecast(summary, run_folder(spark, "temperature_forecast"))
