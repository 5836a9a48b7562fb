"""CSV exports of different origin, with their own headers and separators, as one typed table."""

from __future__ import annotations

import logging

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plantlens.operators.cleaning import parse_timestamps, standardize_columns
from plantlens.sources.files import EXACT_CSV, UNMARKED, replace_texts

log = logging.getLogger(__name__)


def read_export(spark: SparkSession, path: str, separator: str, schema: T.StructType) -> DataFrame:
    """One export in the columns and types of ``schema``; a column that it lacks is null.

    Names match in lower case, with spaces and hyphens as underscores; two that become equal
    raise ``ValueError``. Values come back as ``EXACT_CSV`` wrote them; one that has not the
    column's type fails the job.
    """
    options = {**EXACT_CSV, "sep": separator, "multiLine": True}
    header = spark.read.options(**{**options, "header": False}).csv(path)
    names = [name or f"unnamed_{i}" for i, name in enumerate(header.first() or ())]
    # Spark renames repeated names of a header itself, so they are compared as the file has them.
    texts = ", ".join(f"c{i} string" for i in range(len(names)))
    rows = replace_texts(spark.read.schema(texts).options(**options).csv(path), *UNMARKED)
    rows = standardize_columns(rows.toDF(*names))
    for field in schema:
        if field.name not in rows.columns:
            rows = rows.withColumn(field.name, F.lit(None).cast(field.dataType))
        elif isinstance(field.dataType, T.TimestampNTZType):
            rows = parse_timestamps(rows, field.name)
    return rows.select(*[F.col(field.name).cast(field.dataType) for field in schema])


def extract_exports(spark: SparkSession, sources: dict[str, str], schema: T.StructType) -> DataFrame:
    """All distinct rows of ``sources`` (path: separator) and how often each occurs: source_rows.

    A source that can't be read is logged and skipped; if none can be, the job fails.
    """
    read = []
    for path, separator in sources.items():
        try:
            read.append(read_export(spark, path, separator, schema))
        except PySparkException as problem:
            log.warning("skipped %s: %s", path, problem)
    if not read:
        raise FileNotFoundError(f"no source could be read: {list(sources)}")
    rows = read[0]
    for more in read[1:]:
        rows = rows.unionByName(more)
    return rows.groupBy(*schema.names).agg(F.count(F.lit(1)).alias("source_rows"))
