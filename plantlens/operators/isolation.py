"""Isolation forest on one numeric column (Liu, Ting and Zhou, ICDM 2008).

Spark ML has no isolation forest, so the model is fitted as a Spark job:

* Sampling: every tree takes the ``sample_size`` rows with the smallest seeded hash of
  the row's identity for that tree, so the sample does not depend on partitioning.
  A seeded hash pre-filter first keeps a few times the rows all trees need.
* Fitting: ``groupBy(tree).applyInPandas`` grows each tree on its own sample. On a
  single feature a tree is a set of sorted split points with a path length per
  interval, so the whole forest is a few thousand numbers; only that reaches the driver.
* Scoring: the score is a function of the value alone, so it is computed once per
  distinct value (Arrow-batched ``pandas_udf``) and joined back to the rows. The cut is
  the exact percentile of scores weighted by how often each value occurs.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plantlens.operators.totals import with_totals
from plantlens.workers import ship_by_value

ship_by_value(__name__)

EULER = 0.5772156649015329


def average_path(n: float) -> float:
    """c(n): the mean path length of an unsuccessful search in a binary search tree of n points."""
    if n <= 1:
        return 0.0
    if n == 2:
        return 1.0
    return 2.0 * (math.log(n - 1.0) + EULER) - 2.0 * (n - 1.0) / n


def grow_tree(values: np.ndarray, rng: np.random.Generator, depth_limit: int) -> tuple[list[float], list[float]]:
    """Grow one isolation tree; returns sorted split points and the path length of each interval."""
    splits: list[float] = []
    leaves: list[float] = []

    def grow(v: np.ndarray, depth: int) -> None:
        lo, hi = (float(v.min()), float(v.max())) if len(v) else (0.0, 0.0)
        if depth >= depth_limit or len(v) <= 1 or lo == hi:
            leaves.append(depth + average_path(len(v)))
            return
        split = float(rng.uniform(lo, hi))
        grow(v[v <= split], depth + 1)  # in-order: left interval, split point, right interval
        splits.append(split)
        grow(v[v > split], depth + 1)

    grow(values, 0)
    return splits, leaves


FOREST_SCHEMA = "tree int, splits array<double>, leaves array<double>"


def _fit_group(depth_limit: int, seed: int):
    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        tree = int(pdf["tree"].iloc[0])
        rng = np.random.default_rng([seed, tree])
        splits, leaves = grow_tree(pdf["x"].to_numpy(dtype=float), rng, depth_limit)
        return pd.DataFrame({"tree": [tree], "splits": [splits], "leaves": [leaves]})
    return fit


def fit_forest(values: DataFrame, row_id: list[str], col: str, trees: int = 100, sample_size: int = 256,
               seed: int = 42, depth_limit: int = 8) -> tuple[list[tuple[list[float], list[float]]], int]:
    """Fit the forest on Spark and return it (tiny) to the driver with the sample size used."""
    n = values.count()
    psi = min(sample_size, n)
    keep = min(1.0, 8.0 * trees * psi / max(n, 1))
    ident = F.xxhash64(F.lit(seed), *[F.col(c) for c in row_id])
    pre = values.where((F.abs(ident) % 1_000_000_007) / 1_000_000_007.0 < keep) if keep < 1.0 else values
    per_tree = pre.select(col, *row_id, F.explode(F.sequence(F.lit(0), F.lit(trees - 1))).alias("tree"))
    rank_key = F.xxhash64(F.lit(seed), F.col("tree"), *[F.col(c) for c in row_id])
    ranked = per_tree.withColumn("__r", F.row_number().over(Window.partitionBy("tree").orderBy(rank_key, *row_id)))
    sample = ranked.where(F.col("__r") <= psi).select("tree", F.col(col).cast("double").alias("x"))
    model = sample.groupBy("tree").applyInPandas(_fit_group(depth_limit, seed), FOREST_SCHEMA).collect()
    return [(list(r["splits"]), list(r["leaves"])) for r in sorted(model, key=lambda r: r["tree"])], psi


def score_values(forest, psi: int, x: np.ndarray) -> np.ndarray:
    depth = np.zeros(len(x), dtype=float)
    for splits, leaves in forest:
        idx = np.searchsorted(np.asarray(splits, dtype=float), x, side="left")
        depth += np.asarray(leaves, dtype=float)[idx]
    mean_depth = depth / max(len(forest), 1)
    return np.power(2.0, -mean_depth / average_path(psi))


def isolation_scores(df: DataFrame, col: str, row_id: list[str], contamination: float = 0.1, trees: int = 100,
                     sample_size: int = 256, seed: int = 42, depth_limit: int = 8, min_rows: int = 10) -> DataFrame:
    """Rows with a non-null value, their anomaly score and ``is_outlier`` (score at or
    above the (1 - contamination) quantile of scores). Empty with ``min_rows`` or fewer rows."""
    values = df.where(F.col(col).isNotNull())
    if values.limit(min_rows + 1).count() <= min_rows:
        return values.select(*row_id, F.lit(None).cast("double").alias("score"),
                             F.lit(None).cast("boolean").alias("is_outlier")).limit(0)
    forest, psi = fit_forest(values, row_id, col, trees, sample_size, seed, depth_limit)

    @F.pandas_udf(T.DoubleType())
    def score(x: pd.Series) -> pd.Series:
        return pd.Series(score_values(forest, psi, x.to_numpy(dtype=float)))

    distinct = values.groupBy(F.col(col).cast("double").alias("__x")).agg(F.count(F.lit(1)).alias("__k"))
    scored = distinct.withColumn("score", score(F.col("__x")))
    cut = scored.agg(F.percentile("score", F.lit(1.0 - contamination), F.col("__k")).alias("__cut"))
    flagged = with_totals(scored, cut).select("__x", "score", (F.col("score") >= F.col("__cut")).alias("is_outlier"))
    return values.join(flagged, F.col(col).cast("double") == F.col("__x")).select(*row_id, "score", "is_outlier")
