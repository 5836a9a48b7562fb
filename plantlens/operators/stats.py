"""Distribution statistics: describe, correlation, histogram, kernel density, box plots,
approximate quartiles and approximate distinct counts.

Everything is one or two aggregates. Exact percentiles use Spark's ``percentile``,
which keeps one counter per distinct value: readings have fixed precision, so the
number of distinct values stays small however many rows there are. Kernel density
works on (value, count) pairs for the same reason.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plantlens.operators.totals import with_totals
from plantlens.sources.snapshots import written_small

# Bandwidths beyond which a Gaussian kernel term is exactly 0.0 in double precision
# (exp(-40^2 / 2) = exp(-800) underflows below the smallest subnormal, about exp(-745)).
KDE_REACH = 40


def unpivot(df: DataFrame, ids: list[str], cols: list[str], name: str = "column_name",
            value: str = "value") -> DataFrame:
    """Long form (ids..., column_name, value) of the listed columns, cast to double."""
    pairs = F.array(*[F.struct(F.lit(c).alias(name), F.col(c).cast("double").alias(value)) for c in cols])
    return df.select(*ids, F.inline(pairs))


def describe(df: DataFrame, cols: list[str]) -> DataFrame:
    """count, mean, sample std, min, exact quartiles and max of each column, one row each."""
    long = unpivot(df, [], cols)
    q = F.percentile("value", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    stats = long.groupBy("column_name").agg(
        F.count("value").alias("count"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"), q.alias("__q"), F.max("value").alias("max"))
    order = F.array_position(F.array(*[F.lit(c) for c in cols]), F.col("column_name"))
    return stats.select("column_name", "count", "mean", "std", "min",
                        F.col("__q")[0].alias("q25"), F.col("__q")[1].alias("median"), F.col("__q")[2].alias("q75"),
                        "max").orderBy(order)


def correlation_matrix(df: DataFrame, cols: list[str]) -> DataFrame:
    """Pearson correlation of every ordered pair on pairwise-complete rows, in long form.

    All pairs are computed in one aggregate from co-moments; a pair with fewer than two
    rows or a zero variance gives null, and the diagonal is exactly 1 where defined.
    """
    exprs = []
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i:]]
    for k, (a, b) in enumerate(pairs):
        exprs += [F.regr_sxy(b, a).alias(f"sxy{k}"), F.regr_sxx(b, a).alias(f"sxx{k}"),
                  F.regr_syy(b, a).alias(f"syy{k}"), F.regr_count(b, a).alias(f"n{k}")]
    one = df.agg(*exprs)
    rows = []
    for k, (a, b) in enumerate(pairs):
        sxy, sxx, syy, n = (F.col(f"{p}{k}") for p in ("sxy", "sxx", "syy", "n"))
        defined = (n >= 2) & (sxx > 0) & (syy > 0)
        corr = F.when(defined, F.lit(1.0) if a == b else F.try_divide(sxy, F.sqrt(sxx * syy)))
        rows.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), corr.alias("correlation"), n.alias("n_pairs")))
        if a != b:
            rows.append(F.struct(F.lit(b).alias("col_a"), F.lit(a).alias("col_b"), corr.alias("correlation"), n.alias("n_pairs")))
    return one.select(F.inline(F.array(*rows)))


def histogram(df: DataFrame, col: str, bins: int = 50) -> DataFrame:
    """Equal-width bins from min to max (last bin closed), empty bins included.

    A constant column uses the range value - 0.5 .. value + 0.5. density = count / (n * width).
    """
    values = df.select(F.col(col).cast("double").alias("x")).where(F.col("x").isNotNull())
    stats = values.agg(F.count("x").alias("n"), F.min("x").alias("mn"), F.max("x").alias("mx"))
    stats = stats.select(
        "n",
        F.when(F.col("mn") == F.col("mx"), F.col("mn") - 0.5).otherwise(F.col("mn")).alias("lo"),
        F.when(F.col("mn") == F.col("mx"), F.col("mx") + 0.5).otherwise(F.col("mx")).alias("hi"),
    ).select("n", "lo", ((F.col("hi") - F.col("lo")) / bins).alias("w"))
    idx = F.least(F.floor((F.col("x") - F.col("lo")) / F.col("w")), F.lit(bins - 1)).cast("int")
    counts = with_totals(values, stats).groupBy(idx.alias("bin_index")).agg(F.count(F.lit(1)).alias("count"))
    spark = df.sparkSession
    spine = with_totals(spark.range(bins).select(F.col("id").cast("int").alias("bin_index")), stats)
    out = spine.join(counts, "bin_index", "left").where(F.col("n") > 0)
    return out.select(
        "bin_index",
        (F.col("lo") + F.col("bin_index") * F.col("w")).alias("bin_start"),
        (F.col("lo") + (F.col("bin_index") + 1) * F.col("w")).alias("bin_end"),
        F.coalesce("count", F.lit(0)).cast("long").alias("count"),
        (F.coalesce("count", F.lit(0)) / (F.col("n") * F.col("w"))).alias("density"),
    ).orderBy("bin_index")


def kernel_density(df: DataFrame, col: str, points: int = 1000) -> DataFrame:
    """Gaussian KDE with Scott's bandwidth s * n^(-1/5) on a grid extended by half the range.

    Values are first reduced to (value, count). Each distinct value then contributes
    only to the grid points within ``KDE_REACH`` bandwidths of it: further out the
    Gaussian term exp(-d^2 / 2h^2) underflows to exactly 0.0 in double precision, so
    the sums are the same as over the whole grid. The reach is generated per value
    (a bounded ``sequence``), so the work is distinct values times the points in reach,
    which shrinks as the bandwidth narrows with more rows.
    """
    values = df.select(F.col(col).cast("double").alias("x")).where(F.col("x").isNotNull())
    weighted = values.groupBy("x").agg(F.count(F.lit(1)).alias("k"))
    stats = values.agg(F.count("x").alias("n"), F.stddev_samp("x").alias("s"), F.min("x").alias("mn"), F.max("x").alias("mx"))
    stats = stats.select("n", (F.col("s") * F.pow(F.col("n").cast("double"), -0.2)).alias("h"),
                         (F.col("mn") - (F.col("mx") - F.col("mn")) / 2).alias("lo"),
                         (F.col("mx") + (F.col("mx") - F.col("mn")) / 2).alias("hi"))
    step = (F.col("hi") - F.col("lo")) / (points - 1)

    def grid_x(index: Column) -> Column:
        return F.col("lo") + index * (F.col("hi") - F.col("lo")) / (points - 1)

    spark = df.sparkSession
    grid = with_totals(spark.range(points).select(F.col("id").cast("int").alias("point_index")), stats)
    grid = grid.select("point_index", "n", "h", grid_x(F.col("point_index")).alias("gx"))
    # One grid point of slack on each side keeps rounding in the index bounds harmless.
    reach = F.lit(KDE_REACH) * F.col("h")
    first = F.greatest(F.ceil((F.col("x") - reach - F.col("lo")) / step) - 1, F.lit(0)).cast("int")
    last = F.least(F.floor((F.col("x") + reach - F.col("lo")) / step) + 1, F.lit(points - 1)).cast("int")
    near = (with_totals(weighted, stats).where(F.col("h") > 0)
            .select("x", "k", "lo", "hi", "h", first.alias("__a"), last.alias("__b"))
            .where(F.col("__a") <= F.col("__b"))
            .select("x", "k", "lo", "hi", "h", F.explode(F.sequence("__a", "__b")).alias("point_index")))
    terms = near.select("point_index", (F.col("k") * F.exp(
        -F.pow(grid_x(F.col("point_index")) - F.col("x"), 2) / (2 * F.col("h") * F.col("h")))).alias("term"))
    sums = terms.groupBy("point_index").agg(F.sum("term").alias("total"))
    norm = F.col("n") * F.col("h") * math.sqrt(2 * math.pi)
    dens = grid.join(sums, "point_index", "left")
    return dens.select("point_index", F.col("gx").alias("x"),
                       F.try_divide(F.coalesce(F.col("total"), F.lit(0.0)), norm).alias("density")).orderBy("point_index")


def box_statistics(df: DataFrame, col: str, by: str, k: float = 1.5) -> DataFrame:
    """Quartiles, whiskers at the furthest values inside the fences, and outlier count per group."""
    values = df.select(by, F.col(col).cast("double").alias("x")).where(F.col(by).isNotNull() & F.col("x").isNotNull())
    q = values.groupBy(by).agg(F.percentile("x", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("q"),
                               F.count("x").alias("n"))
    q = q.select(by, "n", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q3"))
    q = q.withColumn("iqr", F.col("q3") - F.col("q1"))
    q = written_small(q, "box_quartiles")
    lo, hi = F.col("q1") - k * F.col("iqr"), F.col("q3") + k * F.col("iqr")
    fenced = values.join(q.select(by, lo.alias("lo"), hi.alias("hi")), by)
    whiskers = fenced.groupBy(by).agg(
        F.min(F.when(F.col("x") >= F.col("lo"), F.col("x"))).alias("whisker_low"),
        F.max(F.when(F.col("x") <= F.col("hi"), F.col("x"))).alias("whisker_high"),
        F.count_if((F.col("x") < F.col("lo")) | (F.col("x") > F.col("hi"))).alias("outlier_count"))
    return q.join(whiskers, by).select(by, "n", "q1", "median", "q3", "iqr", "whisker_low", "whisker_high", "outlier_count")


def approx_quartiles(df: DataFrame, key: str, cols: list[str], accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles of each column per key from mergeable sketches.

    ``percentile_approx`` returns values present in the data with a rank error of at
    most n / accuracy, and its partial sketches combine before the shuffle.
    """
    long = unpivot(df, [key], cols).where(F.col("value").isNotNull())
    q = F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy)
    return long.groupBy(key, "column_name").agg(F.count("value").alias("count"), q.alias("__q")).select(
        key, "column_name", "count", F.col("__q")[0].alias("q25"), F.col("__q")[1].alias("median"),
        F.col("__q")[2].alias("q75"))


def approx_distinct_profile(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact non-null count and HyperLogLog++ distinct estimate of every column, one pass."""
    exprs = []
    for c in df.columns:
        exprs += [F.count(c).alias(f"nn_{c}"), F.approx_count_distinct(c, rsd).alias(f"ad_{c}")]
    one = df.agg(*exprs)
    rows = [F.struct(F.lit(c).alias("column_name"), F.col(f"nn_{c}").alias("non_null"),
                     F.col(f"ad_{c}").alias("approx_distinct")) for c in df.columns]
    return one.select(F.inline(F.array(*rows)))
