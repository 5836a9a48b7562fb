"""Batch jobs over the wide readings: the sensor ETL pipeline, its processing log, the
export bundle, the summary report, source union and publishing readings as messages."""

from __future__ import annotations

import dataclasses
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from plantlens.functions.numeric import nan_to_null
from plantlens.operators import features as feat
from plantlens.operators import quality as q
from plantlens.operators import rollups as ru
from plantlens.operators import stats as st
from plantlens.operators.cleaning import READING_COLUMNS, drop_exact_duplicates, nan_as_null, normalize_categories, union_by_name
from plantlens.operators.impute import impute_cascade
from plantlens.operators.sequence import DEFAULT_BLOCK_ROWS, SLICE, long_series, with_slices
from plantlens.session import run_folder
from plantlens.sources.files import write_table
from plantlens.sources.schemas import MEASURES
from plantlens.sources.tables import load_table


@dataclass(frozen=True)
class EtlConfig:
    """Switches of the sensor ETL job. Unknown keys are rejected rather than ignored."""

    remove_duplicates: bool = True
    normalize_categories: bool = True
    derive_features: bool = True
    fill_missing: bool = True
    scale: bool = True
    heat_index_formula: str = "full"
    rollups: tuple[str, ...] = ("hourly", "daily", "location")
    formats: tuple[str, ...] = ("parquet",)
    include_stream_history: bool = False

    @classmethod
    def from_dict(cls, values: dict) -> "EtlConfig":
        known = {f.name for f in dataclasses.fields(cls)}
        unknown = set(values) - known
        if unknown:
            raise ValueError(f"unknown ETL settings: {sorted(unknown)}")
        coerced = {k: tuple(v) if isinstance(v, list) else v for k, v in values.items()}
        return cls(**coerced)


@dataclass
class EtlResult:
    processed: DataFrame
    outputs: dict[str, str]
    audit: list[dict] = field(default_factory=list)


ROLLUPS = {"hourly": ru.hourly_rollup, "daily": ru.daily_rollup, "location": ru.location_rollup}


def run_sensor_etl(spark: SparkSession, data_dir: str, config: EtlConfig | None = None,
                   output: str | None = None, history: DataFrame | None = None) -> EtlResult:
    """Extract, clean, derive, fill, scale, roll up and export the wide readings.

    Two written stages: the cleaned readings, then the processed readings. Writing the
    cleaned table cuts the lineage, so the per-sensor passes of gap filling start from
    a Parquet scan instead of repeating the de-duplication shuffle in every branch.
    Counters come from ``observe`` on each written DataFrame, so the processing log
    costs no extra pass; the rollups read the processed table.
    """
    cfg = config or EtlConfig()
    out = output or run_folder(spark, "sensor_etl")
    raw = load_table(spark, data_dir, "sensor_readings")
    sources = [raw]
    if cfg.include_stream_history and history is not None:
        sources.append(history)
    extracted = union_by_name(sources).select(*READING_COLUMNS)

    obs_in, obs_clean = Observation("extract"), Observation("clean")
    df = nan_as_null(extracted.observe(obs_in, F.count(F.lit(1)).alias("rows")))
    steps = ["nan_to_null"]
    if cfg.normalize_categories:
        df, steps = normalize_categories(df), steps + ["normalize_categories"]
    if cfg.remove_duplicates:
        df, steps = drop_exact_duplicates(df), steps + ["remove_duplicates"]
    clean_path = f"{out}/clean"
    df.observe(obs_clean, F.count(F.lit(1)).alias("rows")).write.parquet(clean_path)
    clean = spark.read.parquet(clean_path)
    clean_steps = list(steps)

    df = clean
    if cfg.derive_features:
        df = feat.measure_features(df, formula=cfg.heat_index_formula)
        steps.append("derive_features")
    fill_cols = [c for c, t in df.dtypes if t == "double"
                 and any(k in c for k in ("temperature", "humidity", "pressure", "aqi"))]
    obs_out = Observation("processed")
    missing = [F.count_if(F.col(c).isNull()).alias(f"missing_{c}") for c in fill_cols]
    # Forward fill and group means only copy or average existing values, so filling
    # never moves a column's minimum or maximum: scaling bounds come from the
    # unfilled table, which avoids computing the fill twice.
    unfilled = df
    if cfg.fill_missing:
        before = df.agg(*missing).first()
        df = impute_cascade(df, fill_cols)
        steps.append("fill_missing")
    if cfg.derive_features:
        # Filling leaves times as they are, so their features need not be shuffled with the rows.
        df = feat.calendar_features(df).select(*feat.derive_features(clean).columns)
    if cfg.scale:
        df = feat.minmax_normalize(df, MEASURES, bounds_from=unfilled)
        steps.append("scale")

    outputs = {}
    processed_path = f"{out}/processed/parquet"
    df.observe(obs_out, F.count(F.lit(1)).alias("rows"), *missing).write.parquet(processed_path)
    outputs["processed"] = processed_path
    processed = spark.read.parquet(processed_path)
    for fmt in cfg.formats:
        if fmt != "parquet":
            outputs[f"processed_{fmt}"] = f"{out}/processed/{fmt}"
            write_table(processed, outputs[f"processed_{fmt}"], fmt)
    for name in cfg.rollups:
        path = f"{out}/rollups/{name}"
        write_table(ROLLUPS[name](processed), path, "parquet")
        outputs[f"rollup_{name}"] = path

    extract, cleaned, final = obs_in.get, obs_clean.get, obs_out.get
    filled = sum(before[f"missing_{c}"] - final[f"missing_{c}"] for c in fill_cols) if cfg.fill_missing else 0
    audit = [
        {"stage": "extract", "rows_in": extract["rows"], "rows_out": extract["rows"], "repeats_removed": 0,
         "cells_filled": 0, "steps": "read_parquet"},
        {"stage": "clean", "rows_in": extract["rows"], "rows_out": cleaned["rows"],
         "repeats_removed": extract["rows"] - cleaned["rows"], "cells_filled": 0, "steps": ",".join(clean_steps)},
        {"stage": "transform", "rows_in": cleaned["rows"], "rows_out": final["rows"], "repeats_removed": 0,
         "cells_filled": filled, "steps": ",".join(steps[len(clean_steps):])},
    ]
    return EtlResult(processed, outputs, audit)


AUDIT_SCHEMA = "stage string, rows_in bigint, rows_out bigint, repeats_removed bigint, cells_filled bigint, steps string"


def sensor_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole batch job; returns the processed readings as written."""
    return run_sensor_etl(spark, data_dir).processed


def run_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The processing log of one run of the batch job, as rows (also written next to the outputs)."""
    result = run_sensor_etl(spark, data_dir)
    audit = spark.createDataFrame([tuple(r.values()) for r in result.audit], AUDIT_SCHEMA)
    path = result.outputs["processed"].rsplit("/processed/", 1)[0] + "/audit"
    audit.write.parquet(path)
    return spark.read.parquet(path)


def report_bundle(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Statistics, quality scores, dataset info, missing counts and rollups as separate datasets.

    The cleaned readings are written once and every dataset is computed from that
    table. Returns a manifest: dataset name, path and row count.
    """
    out = output or run_folder(spark, "report_bundle")
    raw = load_table(spark, data_dir, "sensor_readings")
    from plantlens.operators.cleaning import clean_readings
    base_path = f"{out}/readings"
    clean_readings(raw).write.parquet(base_path)
    base = spark.read.parquet(base_path)
    datasets = {
        "statistics": st.describe(base, MEASURES),
        "quality_scores": q.quality_scores(nan_as_null(raw)),
        "dataset_info": base.agg(F.count(F.lit(1)).alias("rows"), F.lit(len(base.columns)).alias("columns"),
                                 F.min("timestamp").alias("first_timestamp"), F.max("timestamp").alias("last_timestamp"),
                                 F.count_distinct("sensor_id").alias("sensors")),
        "missing_counts": base.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in base.columns]),
        "location_rollup": ru.location_rollup(base),
        "daily_rollup": ru.daily_rollup(base),
    }
    rows = []
    for name, df in datasets.items():
        path = f"{out}/{name}"
        obs = Observation(name)
        df.observe(obs, F.count(F.lit(1)).alias("rows")).write.parquet(path)
        rows.append((name, path, obs.get["rows"]))
    return spark.createDataFrame(rows, "dataset string, path string, rows bigint")


def summary_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, date range, readings per sensor and location, per-measure statistics, missing
    counts and quality score, as (section, item, metric, value, text) rows."""
    from plantlens.operators.cleaning import clean_readings
    raw = load_table(spark, data_dir, "sensor_readings")
    base = clean_readings(raw)

    def rows(section: str, item, metric: str, value=None, text=None):
        return F.struct(F.lit(section).alias("section"), item.cast("string").alias("item"), F.lit(metric).alias("metric"),
                        (value.cast("double") if value is not None else F.lit(None).cast("double")).alias("value"),
                        (text.cast("string") if text is not None else F.lit(None).cast("string")).alias("text"))

    size = base.agg(F.count(F.lit(1)).alias("n"), F.min("timestamp").alias("lo"), F.max("timestamp").alias("hi"),
                    F.count_distinct("sensor_id").alias("sensors"))
    overview = size.select(F.inline(F.array(
        rows("overview", F.lit("readings"), "rows", F.col("n")),
        rows("overview", F.lit("readings"), "sensors", F.col("sensors")),
        rows("overview", F.lit("timestamp"), "first", text=F.col("lo")),
        rows("overview", F.lit("timestamp"), "last", text=F.col("hi")))))
    per_sensor = base.groupBy("sensor_id").agg(F.count(F.lit(1)).alias("n")).select(
        F.inline(F.array(rows("readings_per_sensor", F.col("sensor_id"), "rows", F.col("n")))))
    per_location = base.where(F.col("location").isNotNull()).groupBy("location").agg(F.count(F.lit(1)).alias("n")).select(
        F.inline(F.array(rows("readings_per_location", F.col("location"), "rows", F.col("n")))))
    desc = st.describe(base, MEASURES).join(
        base.agg(*[F.count_if(F.col(m).isNull()).alias(m) for m in MEASURES]).select(
            F.inline(F.array(*[F.struct(F.lit(m).alias("column_name"), F.col(m).alias("missing")) for m in MEASURES]))),
        "column_name")
    measures = desc.select(F.inline(F.array(*[rows("measures", F.col("column_name"), s, F.col(s))
                                              for s in ("count", "mean", "std", "min", "max", "median", "missing")])))
    scores = q.quality_scores(raw).select(F.inline(F.array(*[rows("quality", F.lit("score"), s, F.col(s))
                                                             for s in ("completeness", "uniqueness", "validity",
                                                                       "consistency", "overall")])))
    return overview.unionByName(per_sensor).unionByName(per_location).unionByName(measures).unionByName(scores)


def union_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch wide readings plus the drained stream history, by column name, padded with nulls."""
    from plantlens.streaming.jobs import stream_history_sink
    batch = load_table(spark, data_dir, "sensor_readings")
    history = stream_history_sink(spark, data_dir).select(
        F.col("event_time").alias("timestamp"), "sensor_id", "location",
        F.col("temperature").alias("temperature_celsius"), F.col("humidity").alias("humidity_percent"),
        F.col("pressure").alias("pressure_hpa"), "status")
    return union_by_name([batch, history], "source", ["batch", "stream"]).select(*READING_COLUMNS, "source")


def iso_text(ts) -> "F.Column":
    """ISO-8601 local date-time, with a six-digit fraction only when it is non-zero."""
    base = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss")
    frac = F.date_format(ts, "SSSSSS")
    return F.when(frac == "000000", base).otherwise(F.concat(base, F.lit("."), frac))


def reading_messages(clean: DataFrame) -> DataFrame:
    """One keyed JSON message per reading: key = sensor id, value = the reading as JSON."""
    payload = F.struct(F.col("sensor_id"), F.col("location"), iso_text(F.col("timestamp")).alias("timestamp"),
                       nan_to_null(F.col("temperature_celsius")).alias("temperature"),
                       F.col("humidity_percent").alias("humidity"), F.col("pressure_hpa").alias("pressure"),
                       F.col("status"))
    return clean.select(F.col("sensor_id").alias("key"), F.to_json(payload, {"ignoreNullFields": "false"}).alias("value"),
                        "timestamp")


def publish_messages(messages: DataFrame, path: str, partitions: int = 8, block_rows: int = DEFAULT_BLOCK_ROWS) -> None:
    """Write keyed messages like a topic: one partition per key hash, each key in timestamp order.

    The tasks that write a partition grow in number with the messages. A key's messages are
    in one file, or, if they are very many, in files whose names follow their order.
    """
    part = F.pmod(F.xxhash64("key"), F.lit(partitions)).cast("int")
    cut = with_slices(messages, long_series(messages, "key", ["timestamp"], block_rows), "key", ["timestamp"])
    (cut.withColumn("topic_partition", part).repartitionByRange("topic_partition", "key", SLICE)
     .sortWithinPartitions("topic_partition", "key", "timestamp").drop(SLICE)
     .write.partitionBy("topic_partition").parquet(path))


def stream_publish(spark: SparkSession, data_dir: str, partitions: int = 8) -> DataFrame:
    from plantlens.plans.readings import stored_clean
    path = run_folder(spark, "stream_publish") + "/topic"
    publish_messages(reading_messages(stored_clean(spark, data_dir)), path, partitions)
    return spark.read.parquet(path).select("key", "value")

