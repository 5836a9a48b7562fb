"""Table maintenance without a table format: appends with generated ids, conditional
updates, change logs, retention, archiving and data layout.

Each operator returns the next state of a table; the caller publishes it as a new
snapshot or replaces the affected partitions (see ``plantlens.sources.snapshots``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantlens.operators import sequence as seq
from plantlens.operators.totals import with_totals


def append_with_ids(table: DataFrame, new_rows: DataFrame, id_col: str, order: list[str]) -> DataFrame:
    """Append ``new_rows`` with ids max(id) + 1, + 2, ... in ``order``.

    Positions come from ``sequence.number_rows`` over a single series, which numbers
    rows in balanced blocks instead of one global row_number task.
    """
    top = table.agg(F.coalesce(F.max(id_col), F.lit(0)).alias("__top"))
    keyed = new_rows.withColumn("__one", F.lit(0))
    numbered = seq.number_rows(keyed, "__one", order)
    with_ids = with_totals(numbered, top).withColumn(id_col, (F.col("__top") + F.col(seq.POS)).cast(
        table.schema[id_col].dataType))
    return table.unionByName(with_ids.select(*table.columns))


def update_where(df: DataFrame, predicate: Column, assignments: dict[str, Column]) -> DataFrame:
    """Set columns on rows matching ``predicate``; other rows and columns are unchanged."""
    cols = [F.when(predicate, assignments[c]).otherwise(F.col(c)).alias(c) if c in assignments else F.col(c)
            for c in df.columns]
    return df.select(*cols)


def change_log(before: DataFrame, after: DataFrame, key: str, col: str) -> DataFrame:
    """Keys present in both snapshots whose ``col`` differs (null-safe, exact)."""
    b = before.select(key, F.col(col).alias(f"old_{col}"))
    a = after.select(key, F.col(col).alias(f"new_{col}"))
    return b.join(a, key).where(~F.col(f"old_{col}").eqNullSafe(F.col(f"new_{col}")))


def retain_recent(df: DataFrame, ts: str, as_of: dt.datetime, days: int) -> DataFrame:
    """Rows at or after as_of - days, plus rows without a timestamp."""
    cutoff = as_of - dt.timedelta(days=days)
    return df.where(F.col(ts).isNull() | (F.col(ts) >= F.lit(cutoff)))


def older_than(df: DataFrame, ts: str, cutoff: dt.datetime) -> DataFrame:
    return df.where(F.col(ts) < F.lit(cutoff))


def not_older_than(df: DataFrame, ts: str, cutoff: dt.datetime) -> DataFrame:
    return df.where(F.col(ts).isNull() | (F.col(ts) >= F.lit(cutoff)))


def cluster_layout(df: DataFrame, partition_col: str, sort_cols: list[str], files_per_partition: int = 1) -> DataFrame:
    """Range-partition by (partition, sort keys) and sort within partitions for writing.

    Written with ``partitionBy(partition_col)``, each output file holds a contiguous,
    sorted run of the sort keys, so Parquet min/max statistics prune lookups by device
    and time. Range partitioning also splits a hot day across several files.
    """
    n = max(1, df.sparkSession.sparkContext.defaultParallelism * files_per_partition)
    return df.repartitionByRange(n, partition_col, *sort_cols).sortWithinPartitions(partition_col, *sort_cols)
