"""Whitening of whole-number vectors, with one fit and one projection per distinct vector.

Quantised embeddings repeat. Equal vectors are grouped, and their number is the weight of
the group in the covariance. Tasks multiply matrices of centred vectors; only sums per pair
of dimensions leave them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantlens.llm.shared import saved
from plantlens.workers import ship_by_value

ship_by_value(__name__)

COMPONENTS = 32
#: Share of all variance below which a direction counts as constant.
LEAST_SHARE = 1e-12
LARGEST = 2 ** 62


def matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def same_length(vectors: DataFrame) -> DataFrame:
    """Vectors without a gap that are as long as most."""
    whole = vectors.select("vec_id", "vector").where(F.col("vector").isNotNull() & ~F.exists("vector", lambda x: x.isNull()))
    sizes = whole.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return whole.where(F.size("vector") == (sizes["size"] if sizes else 0))


def totals(vectors: DataFrame) -> tuple[int, list[int]]:
    """The summed weights and, by dimension, the exact weighted sums."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            weight = batch.column("weight").to_numpy()
            sums = [int(weight.sum()), *(weight @ matrix(batch.column("vector"))).tolist()]
            yield pa.RecordBatch.from_pydict({"place": list(range(len(sums))), "total": sums})

    rows = (vectors.select("vector", "weight").mapInArrow(add, "place long, total long")
            .groupBy("place").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).orderBy("place").collect())
    sums = [int(row["total"]) for row in rows]
    return (sums[0], sums[1:]) if sums else (0, [])


def numerators(vectors: np.ndarray, n: int, sums: list[int]) -> np.ndarray:
    """n * x - S, exactly: ``n`` times the distance of each vector from the mean."""
    near = np.array([x // n for x in sums])
    rest = np.array([x % n for x in sums])
    moved = vectors - near
    if len(moved) and n * (int(np.abs(moved).max()) + 1) >= LARGEST:
        moved = moved.astype(object)
    return moved * n - rest


def covariance(vectors: DataFrame, n: int, sums: list[int] | None = None) -> np.ndarray:
    """Weighted covariance with divisor ``n`` of vectors that are centred here by ``sums``, or are so already."""

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            rows = matrix(batch.column("vector"))
            centred = rows if sums is None else (numerators(rows, n, sums) / n).astype(float)
            total = total + (centred * batch.column("weight").to_numpy()[:, None]).T @ centred
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["cell", "total"])

    cells = (vectors.select("vector", "weight").mapInArrow(multiply, "cell long, total double")
             .groupBy("cell").agg(F.sum("total").alias("total")).orderBy("cell").toArrow())
    side = int(cells.num_rows ** 0.5)
    return cells["total"].to_numpy().reshape(side, side) / max(n, 1)


def whiten(vectors: DataFrame, components: int = COMPONENTS, weighted: bool = True) -> DataFrame:
    """Project ``vectors`` (vec_id, vector: array of long) onto their main components, each scaled to variance one.

    The fit counts a vector as often as it occurs, or once with ``weighted=False``. A vector
    that is null, holds a null or has another length than most is left out. Repeated rows
    each get a row; an empty table gives none.

    Returns vec_id, n (summed fit weights), deviation (squared length of n * x - S for the
    sums S, exact), whitened and explained (arrays, by falling variance) and identity_error
    (largest entry by which the covariance of ``whitened`` misses the identity). A constant
    direction cannot be scaled: there ``whitened`` is null, and identity_error leaves it out.
    """
    rows = saved(same_length(vectors), "whitening-rows")
    distinct = rows.groupBy("vector").agg(F.count("*").alias("weight"))
    distinct = saved(distinct if weighted else distinct.withColumn("weight", F.lit(1).cast("long")), "whitening-distinct")
    n, sums = totals(distinct)
    values, directions = np.linalg.eigh(covariance(distinct, n, sums))
    values, directions = values[::-1], directions[:, ::-1]
    trace = values.sum()
    varying = int((values[:components] > LEAST_SHARE * trace).sum())
    constant = min(components, len(values)) - varying
    scaled = directions[:, :varying] / np.sqrt(values[:varying])

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = numerators(matrix(batch.column("vector")), n, sums)
            if parts.dtype != object and len(parts) and int(np.abs(parts).max()) ** 2 * parts.shape[1] >= LARGEST:
                deviation = (parts.astype(object) ** 2).sum(axis=1)
            else:
                deviation = (parts ** 2).sum(axis=1)
            found = (parts / n).astype(float) @ scaled
            ends = np.arange(len(found) + 1, dtype=np.int32) * varying
            yield pa.RecordBatch.from_arrays(
                [batch.column("vector"), batch.column("weight"), pa.array([str(x) for x in deviation.tolist()], pa.string()),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(found.ravel()))], ["key", "weight", "deviation", "vector"])

    done = saved(distinct.mapInArrow(project, "key array<long>, weight long, deviation string, vector array<double>"), "whitening")
    error = float(np.abs(covariance(done, n) - np.eye(varying)).max()) if varying else None
    explained = [float(x / trace) if trace > 0 else None for x in values[:components]]
    missing = F.array_repeat(F.lit(None).cast("double"), constant)
    return (rows.join(done.withColumnRenamed("vector", "whitened").withColumnRenamed("key", "vector"), "vector")
            .select("vec_id", F.lit(n).cast("long").alias("n"), F.col("deviation").cast("decimal(38,0)").alias("deviation"),
                    F.concat("whitened", missing).alias("whitened"), F.lit(explained).cast("array<double>").alias("explained"),
                    F.lit(error).cast("double").alias("identity_error")))
