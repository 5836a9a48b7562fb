"""The incremental warehouse load: day partitions, moving averages across loads, gates and publishing.

A load reads the readings of its own days only. What it needs from earlier days, the last
two rows of each location, lies in a small carry table. The load writes the working target;
readers see the published table, to which days are copied once all gates have passed.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plantlens.operators.rollups import daily_location_summary
from plantlens.operators.warehouse import LoadGateError, attach_weather, quality_flag
from plantlens.session import run_folder
from plantlens.sources.snapshots import overwrite_partitions
from plantlens.sources.tables import load_table

log = logging.getLogger(__name__)

FIRST_DAY, END_DAY = dt.date(2024, 1, 1), dt.date(2024, 4, 1)
ONE_DAY = dt.timedelta(days=1)
TARGET_COLUMNS = ["location", "date", "avg_temp", "min_temp", "max_temp", "moving_avg_3day", "reading_count",
                  "weather_condition", "weather_avg_temp", "quality_flag", "created_at"]
#: What a moving average needs of a row: its exact sum of hundredths and the number of readings.
CARRIED = ["location", "date", "temp_cents", "reading_count"]


class Warehouse:
    """A database with staging tables, the working target, the carry table and the published target."""

    def __init__(self, spark: SparkSession, database: str):
        self.spark, self.database = spark, database
        self.target, self.carry, self.published_table = (f"{database}.{name}" for name in ("daily_summary", "carry", "published_summary"))

    @classmethod
    def create(cls, spark: SparkSession, location: str) -> "Warehouse":
        database = f"warehouse_{uuid.uuid4().hex[:12]}"
        spark.sql(f"CREATE DATABASE {database} LOCATION '{location}'")
        return cls(spark, database)

    def has(self, table: str) -> bool:
        return self.spark.catalog.tableExists(table)

    def summary(self) -> DataFrame:
        """The working target, with days whose gates failed."""
        return self.spark.table(self.target).select(*TARGET_COLUMNS)

    def published(self) -> DataFrame:
        """The target that readers see."""
        return self.spark.table(self.published_table).select(*TARGET_COLUMNS)

    def stage(self, tables: dict[str, DataFrame]) -> DataFrame:
        """Replace the staging tables and return (table_name, row_count, passed)."""
        rows = []
        for name, df in tables.items():
            df.write.mode("overwrite").saveAsTable(f"{self.database}.staging_{name}")
            n = self.staged(name).count()
            rows.append((name, n, n > 0))
        return self.spark.createDataFrame(rows, "table_name string, row_count bigint, passed boolean")

    def staged(self, name: str) -> DataFrame:
        return self.spark.table(f"{self.database}.staging_{name}")

    def drop_staging(self, names: Iterable[str]) -> None:
        """Remove the copies that ``stage`` made."""
        for name in names:
            self.spark.sql(f"DROP TABLE {self.database}.staging_{name}")

    def replace_days(self, rows: DataFrame, table: str, days: Iterable[dt.date]) -> None:
        """Make ``rows`` the content of ``table`` on ``days``; days without rows lose their partition."""
        if not self.has(table):
            rows.repartition("date").write.partitionBy("date").saveAsTable(table)
            return
        columns = self.spark.table(table).columns
        overwrite_partitions(rows.select(*columns).repartition("date"), table)
        present = {row[0] for row in rows.select("date").distinct().collect()}
        emptied = ", ".join(f"PARTITION (date='{day.isoformat()}')" for day in days if day not in present)
        if emptied:
            self.spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {emptied}")


def source_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Typed sources of the load: sensors with their site name, readings as is, weather as is."""
    stations, sites = load_table(spark, data_dir, "stations"), load_table(spark, data_dir, "sites")
    sensors = stations.join(sites, "site_id", "left").select(
        F.col("sensor_id").cast(T.LongType()), F.col("site_name").cast(T.StringType()).alias("location"))
    return {"sensors": sensors, "readings": load_table(spark, data_dir, "temp_readings"),
            "weather": load_table(spark, data_dir, "weather_daily")}


def between(column: str, start: dt.date, end: dt.date):
    return (F.col(column) >= F.lit(start)) & (F.col(column) < F.lit(end))


def day_rows(sources: dict[str, DataFrame], start: dt.date, end: dt.date) -> DataFrame:
    """Summary rows of the half-open date interval, without moving averages."""
    in_range = sources["readings"].where(between("recorded_at", *(dt.datetime.combine(day, dt.time()) for day in (start, end))))
    located = in_range.dropDuplicates(["reading_id"]).join(sources["sensors"].where(F.col("location").isNotNull()), "sensor_id")
    daily = attach_weather(daily_location_summary(located, keep_empty=True), sources["weather"])
    return (daily.withColumnRenamed("__cents", "temp_cents").withColumn("reading_count", F.col("reading_count").cast("int"))
            .withColumn("quality_flag", quality_flag(F.col("max_temp"))))


def next_to(rows: DataFrame, latest: bool) -> DataFrame:
    """Each location's last (or first) two rows."""
    order = Window.partitionBy("location").orderBy(F.desc("date") if latest else F.asc("date"))
    return rows.withColumn("__k", F.row_number().over(order)).where("__k <= 2").drop("__k")


def with_moving_average(rows: DataFrame) -> DataFrame:
    """Mean of the exact daily means of each row and the two before it, of those that have one."""
    exact = F.when(F.col("reading_count") > 0, F.col("temp_cents").cast(T.DecimalType(30, 0)) / F.col("reading_count") / F.lit(100))
    window = Window.partitionBy("location").orderBy("date").rowsBetween(-2, 0)
    mean = F.avg(exact.cast(T.DecimalType(30, 10))).over(window)
    return rows.withColumn("moving_avg_3day", F.round(mean, 2).cast(T.DecimalType(5, 2)))


def load_days(w: Warehouse, sources: dict[str, DataFrame], start: dt.date, end: dt.date) -> DataFrame:
    """Load the days [start, end) into the working target; returns their outcomes (see ``day_outcomes``).

    Equal to one run per day, in any order. After the newest day only the carry table is
    read besides the sources. Reloading older days also reads the target's neighbouring rows
    and refreshes the moving averages of each location's next two.
    """
    spark, known = w.spark, w.has(w.target)
    loaded_at = F.lit(dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)).cast("timestamp_ntz")
    fresh = day_rows(sources, start, end).withColumn("created_at", loaded_at)
    parts, reload = [fresh], False
    if known:
        newest = spark.table(w.carry).agg(F.max("date")).first()[0]
        reload = newest is not None and newest >= start
        target = spark.table(w.target)
        before = next_to(target.where(F.col("date") < F.lit(start)).select(*CARRIED), True) if reload else spark.table(w.carry)
        parts.append(before)
        if reload:
            parts.append(next_to(target.where(F.col("date") >= F.lit(end)).drop("moving_avg_3day"), False))
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part, allowMissingColumns=True)
    # The new rows partly come from tables that they replace, so they are written aside first.
    aside = f"{w.database}.load_{uuid.uuid4().hex[:12]}"
    with_moving_average(rows).write.saveAsTable(aside)
    computed = spark.table(aside)
    written, days = computed.where(between("date", start, end)), dates(start, end)
    if reload:
        later = computed.where(F.col("date") >= F.lit(end)).select("location", "date", F.col("moving_avg_3day").alias("__mean"), F.lit(True).alias("__new"))
        whole = target.join(later.select("date").distinct(), "date", "left_semi").join(later, ["location", "date"], "left")
        whole = whole.withColumn("moving_avg_3day", F.when(F.col("__new"), F.col("__mean")).otherwise(F.col("moving_avg_3day")))
        refreshed = f"{aside}_refreshed"
        written.unionByName(whole.drop("__mean", "__new")).write.saveAsTable(refreshed)
        written = spark.table(refreshed)
    w.replace_days(written, w.target, days)
    carried = next_to((spark.table(w.target) if reload else computed).select(*CARRIED), True)
    carried.write.mode("overwrite").saveAsTable(w.carry)
    for table in (aside, *([refreshed] if reload else [])):
        spark.sql(f"DROP TABLE {table}")
    return day_outcomes(w, start, end)


def dates(start: dt.date, end: dt.date) -> list[dt.date]:
    return [start + i * ONE_DAY for i in range((end - start).days)]


def day_outcomes(w: Warehouse, start: dt.date, end: dt.date) -> DataFrame:
    """Per day: what was loaded, whether its gate passed, and the path taken: 'failed', 'alert' or 'normal'.

    A day fails without rows or with a row that lacks weather. The alert path is for days
    with an ABNORMAL location.
    """
    days = w.spark.createDataFrame([(day,) for day in dates(start, end)], "date date")
    counts = ["summary_rows", "locations", "rows_without_weather", "abnormal_rows"]
    rows = (w.spark.table(w.target).where(between("date", start, end)).groupBy("date")
            .agg(F.count("*").alias("summary_rows"), F.count_distinct("location").alias("locations"),
                 F.count_if(F.col("weather_condition").isNull()).alias("rows_without_weather"),
                 F.count_if(F.col("quality_flag") == "ABNORMAL").alias("abnormal_rows"), F.avg("avg_temp").alias("mean_avg_temp")))
    passed = (F.col("summary_rows") > 0) & (F.col("rows_without_weather") == 0)
    path = F.when(~passed, "failed").when(F.col("abnormal_rows") > 0, "alert").otherwise("normal")
    return days.join(rows, "date", "left").fillna(0, counts).select("date", *counts, "mean_avg_temp", passed.alias("passed"), path.alias("path"))


def run_day(w: Warehouse, sources: dict[str, DataFrame], day: dt.date) -> str:
    """The scheduled daily run: load one day, then choose its path; a day whose gate fails raises."""
    outcome = load_days(w, sources, day, day + ONE_DAY)
    row = outcome.first()
    report(row)
    if not row["passed"]:
        raise LoadGateError(f"{day}: {row['summary_rows']} rows, {row['rows_without_weather']} without weather", outcome)
    return row["path"]


def report(day) -> None:
    log.log(logging.INFO if day["passed"] else logging.WARNING, "%s: %s rows, %s locations, mean temperature %s, path %s",
            day["date"], day["summary_rows"], day["locations"], day["mean_avg_temp"], day["path"])


def backfill(spark: SparkSession, data_dir: str, start: dt.date = FIRST_DAY, end: dt.date = END_DAY) -> tuple[Warehouse, DataFrame]:
    """Load all days of an interval at once into a new warehouse, with the outcome of each day as its own run has it."""
    w = Warehouse.create(spark, run_folder(spark, "warehouse"))
    outcomes = load_days(w, source_tables(spark, data_dir), start, end)
    for row in outcomes.collect():
        report(row)
    return w, outcomes


def gate_checks(w: Warehouse, staged: DataFrame) -> DataFrame:
    """Checks before publishing: nothing staged or loaded is empty, and each summary row has weather."""
    tables = staged.select(F.concat("table_name", F.lit("_not_empty")).alias("check_name"), F.col("row_count").alias("observed"), "passed")
    loaded = w.summary().agg(F.count("*").alias("n"), F.count_if(F.col("weather_condition").isNull()).alias("missing"))
    made = {"summary_not_empty": ("n", F.col("n") > 0), "summary_rows_without_weather": ("missing", F.col("missing") == 0)}
    checks = F.array(*[F.struct(F.lit(name).alias("check_name"), F.col(observed).alias("observed"), passed.alias("passed"))
                       for name, (observed, passed) in made.items()])
    return tables.unionByName(loaded.select(F.inline(checks)))


def load_and_publish(w: Warehouse, sources: dict[str, DataFrame], start: dt.date = FIRST_DAY, end: dt.date = END_DAY) -> DataFrame:
    """Stage, load, check, and publish only if every check passes; returns the checks.

    A failed check raises ``LoadGateError``, which carries the check rows too. The target
    published earlier then stays as it was.
    """
    staged = w.stage(sources)
    load_days(w, {name: w.staged(name) for name in sources}, start, end)
    checks = w.spark.createDataFrame(gate_checks(w, staged).collect(), "check_name string, observed bigint, passed boolean")
    w.drop_staging(sources)
    failed = [row["check_name"] for row in checks.where("not passed").collect()]
    if failed:
        raise LoadGateError(f"load gates failed: {', '.join(failed)}", checks)
    # All days, as some may have waited since a load that failed; a row per location and day is little to copy.
    w.replace_days(w.summary(), w.published_table, dates(start, end))
    return checks


# --- queries ----------------------------------------------------------------------

def incremental_daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The working target after loading every day of the first quarter of 2024."""
    w, _ = backfill(spark, data_dir)
    return w.summary()


def abnormal_days(spark: SparkSession, data_dir: str, w: Warehouse | None = None) -> DataFrame:
    """Per loaded day: locations, ABNORMAL locations and whether the alert path is taken.

    Reads the target of a warehouse that is given. Otherwise the days are summed up directly,
    as neither moving averages nor a written target are needed.
    """
    rows = w.summary() if w else day_rows(source_tables(spark, data_dir), FIRST_DAY, END_DAY)
    return (rows.groupBy("date").agg(F.count("*").alias("locations"), F.count_if(F.col("quality_flag") == "ABNORMAL").alias("abnormal_locations"))
            .withColumn("alert", F.col("abnormal_locations") > 0))


def staging_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the three typed staging tables; fails when any of them is empty."""
    w = Warehouse.create(spark, run_folder(spark, "warehouse"))
    result = w.stage(source_tables(spark, data_dir))
    empty = [row["table_name"] for row in result.where(~F.col("passed")).collect()]
    if empty:
        raise LoadGateError(f"empty staging tables: {empty}", result)
    return result


def load_gates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The checks of a whole load, made before publishing, whether or not they let it through."""
    try:
        return load_and_publish(Warehouse.create(spark, run_folder(spark, "warehouse")), source_tables(spark, data_dir))
    except LoadGateError as failure:
        return failure.checks
