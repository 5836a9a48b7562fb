"""Helpers of the text operators: table scans, saved stages and Arrow batches of bounded size."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantlens.session import run_folder
from plantlens.workers import ship_by_value

ship_by_value(__name__)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def saved(df: DataFrame, job: str) -> DataFrame:
    """Write a stage to the shared folder and return a scan of it.

    Later steps then read files that every executor sees instead of recomputing the stage
    when an executor is lost, and numbers given by partition stay as they were written.
    """
    path = f"{run_folder(df.sparkSession, job)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_batches(batches: Iterable[pa.RecordBatch], column: str, limit: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of ``column`` hold about ``limit`` bytes each (one text at least).

    Arrays over the words of a text take many times its memory, and Spark keeps several idle
    Python workers on each executor. So batches are small, and unused memory goes back at the end.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pa.compute.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
        group = (np.cumsum(sizes, dtype=np.int64) - sizes) // limit
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            yield batch.slice(start, end - start)
    pa.default_memory_pool().release_unused()


SIEVE_BITS = 20


def sieve(keys: DataFrame, column: str, bits: int = SIEVE_BITS) -> np.ndarray:
    """Which values of the low ``bits`` bits occur among the 64-bit hashes of ``column``.

    A table of fixed size that tasks use to skip most hashes without a partner before a
    join. However many keys there are, at most 2**bits numbers reach the driver.
    """
    low = F.col(column).bitwiseAND((1 << bits) - 1).cast("int")
    found = np.zeros(1 << bits, bool)
    found[keys.select(low.alias("low")).distinct().toArrow()["low"].to_numpy()] = True
    return found


def passes(found: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    return found[(hashes & np.uint64(len(found) - 1)).astype(np.int64)]


def lists(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """An array of lists of 64-bit integers from flat values and where each list starts."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values.view(np.int64)))


def summed(arrays: DataFrame) -> np.ndarray:
    """Add up arrays of equal length that tasks have written in numbered pieces (part, counts)."""

    def add(rows: pa.Table) -> pa.Table:
        total = np.sum([np.frombuffer(x.as_buffer(), np.float32) for x in rows["counts"]], axis=0, dtype=np.float64)
        return pa.table({"part": rows["part"][:1], "counts": [total.astype(np.float32).tobytes()]})

    rows = arrays.groupBy("part").applyInArrow(add, PIECES).collect()
    pieces = [np.frombuffer(row["counts"], np.float32) for row in sorted(rows, key=lambda row: row["part"])]
    return np.concatenate(pieces) if pieces else np.zeros(0, np.float32)


PIECES = "part long, counts binary"


def in_pieces(array: np.ndarray, parts: int = 16) -> pa.RecordBatch:
    pieces = [x.astype(np.float32).tobytes() for x in np.array_split(array, parts)]
    return pa.RecordBatch.from_pydict({"part": list(range(parts)), "counts": pieces})
