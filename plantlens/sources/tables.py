"""Readers for the project tables, one Parquet dataset per table under a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plantlens.session import use_utc
from plantlens.sources.schemas import TABLES


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one project table with its declared schema.

    The scan is lazy: filters and projections applied later are pushed into the
    Parquet reader, so only the needed columns and row groups are read.
    """
    use_utc(spark)
    schema = TABLES[name]
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


def load_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [load_table(spark, data_dir, n) for n in names]
