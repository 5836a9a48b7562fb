"""Ordered per-series computations that stay balanced when one series dominates.

A window partitioned by sensor puts every row of a sensor in one task. When a single
sensor holds a large share of the table, that task is the whole job. This module
instead numbers each series' rows and cuts the series into blocks of a fixed number of
consecutive rows, so the work spreads over many tasks whatever the key distribution:

1. ``number_rows``: a per-key aggregate (count, first and last time) splits each long series
   into equal-width time slices of about ``block_rows / SLICES_PER_BLOCK`` rows; slice
   sizes give each slice's offset, and a row number inside the slice gives the global
   1-based position ``__pos``. Shorter series stay whole. The
   block is then ``(__pos - 1) // block_rows``: exactly ``block_rows`` rows per block.
2. ``with_neighbours``: for a frame reaching ``back`` rows behind and ``ahead`` rows in
   front, the first and last rows of each block are copied into the adjacent blocks.
   A window over (key, block) then sees every row it needs; only home rows are kept.
3. ``carry_forward`` / ``carry_backward``: unbounded look-back or look-ahead (last known
   value, next known value) is computed inside each block and completed with a carry
   from a small per-block summary table, instead of an unbounded frame over the series.

The small tables (per key, per block) are joined back without forcing a broadcast:
Spark broadcasts them when their measured size allows and uses a shuffle join beyond.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plantlens.sources.snapshots import written_small

POS = "__pos"
BLK = "__blk"
SLICE = "__slice"
HOME = "__home"

# Rows per block. Large enough that block edges are rare, small enough for one task.
DEFAULT_BLOCK_ROWS = 1_000_000

# Time slices per block's worth of rows when numbering. Slices have equal time width, so
# a burst of readings makes some denser than average; slicing finer keeps even a slice
# several times denser than average within one block's worth of rows.
SLICES_PER_BLOCK = 8


def _order_value(df: DataFrame, col: str) -> Column:
    dtype = df.schema[col].dataType
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.unix_micros(F.col(col).cast(T.TimestampType()))
    if isinstance(dtype, T.DateType):
        return F.unix_date(F.col(col)).cast("long")
    return F.col(col).cast("long")


def join_series(left: DataFrame, right: DataFrame, on: list[str], how: str = "inner") -> DataFrame:
    """Join per-series values to rows; a null key or slice is a series or slice like any other."""
    renamed = right.withColumnsRenamed({c: f"__on_{c}" for c in on})
    same = [left[c].eqNullSafe(renamed[f"__on_{c}"]) for c in on]
    return left.join(renamed, same, how).drop(*[f"__on_{c}" for c in on])


def long_series(df: DataFrame, key: str, order: list[str], block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Series of more rows than a time slice holds: key, first time ``__t0`` and slice width ``__w``.

    There is at most one for every slice's worth of rows. They are written, so that Spark
    sees their real size and need not shuffle all rows by a key of which one value may hold most.
    """
    times = df.select(key, _order_value(df, order[0]).alias("__t"))
    stats = times.groupBy(key).agg(F.count(F.lit(1)).alias("__n"), F.min("__t").alias("__t0"), F.max("__t").alias("__t1"))
    slices = F.ceil(F.col("__n") * F.lit(SLICES_PER_BLOCK) / F.lit(block_rows))
    width = F.floor((F.col("__t1") - F.col("__t0")) / slices) + 1
    return written_small(stats.where(slices > 1).select(key, "__t0", width.alias("__w")), "long_series")


def with_slices(df: DataFrame, long: DataFrame, key: str, order: list[str], how: str = "left") -> DataFrame:
    """Add ``__slice``, rising with time, to the rows of ``long`` series; it is null for all others."""
    in_width = F.floor((_order_value(df, order[0]) - F.col("__t0")) / F.col("__w"))
    piece = F.when(F.col("__w").isNotNull(), F.coalesce(in_width, F.lit(-1)))
    return join_series(df, long, [key], how).withColumn(SLICE, piece).drop("__t0", "__w")


def number_rows(df: DataFrame, key: str, order: list[str], block_rows: int = DEFAULT_BLOCK_ROWS,
                long: DataFrame | None = None, by_slice: bool = False) -> DataFrame:
    """Add ``__pos`` (1-based position within the key by ``order``) and ``__blk``.

    Rows without a time come first, as in a window ordered by it. ``by_slice`` makes the time
    slices the blocks, which saves a shuffle; the rows of a short series then have a null block.
    """
    long = long_series(df, key, order, block_rows) if long is None else long

    def sliced(how: str) -> DataFrame:
        return with_slices(df, long, key, order, how)

    sizes = sliced("inner").groupBy(key, SLICE).agg(F.count(F.lit(1)).alias("__size"))
    before = Window.partitionBy(key).orderBy(SLICE).rowsBetween(Window.unboundedPreceding, -1)
    offsets = written_small(sizes.select(key, SLICE, F.coalesce(F.sum("__size").over(before), F.lit(0)).alias("__off")), "slice_offsets")
    in_slice = Window.partitionBy(key, SLICE).orderBy(*order)
    numbered = join_series(sliced("left").withColumn(POS, F.row_number().over(in_slice)), offsets, [key, SLICE], "left")
    numbered = numbered.withColumn(POS, F.col(POS) + F.coalesce("__off", F.lit(0))).drop("__off")
    if by_slice:
        return numbered.withColumnRenamed(SLICE, BLK)
    return numbered.drop(SLICE).withColumn(BLK, F.floor((F.col(POS) - 1) / F.lit(block_rows)))


def with_neighbours(numbered: DataFrame, back: int, ahead: int, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Home rows plus copies of edge rows into the neighbouring blocks (``__home`` false)."""
    if back > block_rows or ahead > block_rows:
        raise ValueError("a frame may not reach further than one block")
    idx = (F.col(POS) - 1) % F.lit(block_rows)
    out = numbered.withColumn(HOME, F.lit(True))
    if back > 0:
        nxt = numbered.where(idx >= block_rows - back).withColumn(BLK, F.col(BLK) + 1).withColumn(HOME, F.lit(False))
        out = out.unionByName(nxt)
    if ahead > 0:
        prev = numbered.where((idx < ahead) & (F.col(BLK) > 0)).withColumn(BLK, F.col(BLK) - 1).withColumn(HOME, F.lit(False))
        out = out.unionByName(prev)
    return out


def block_window(key: str) -> Window:
    return Window.partitionBy(key, BLK).orderBy(POS)


def framed(numbered: DataFrame, key: str, back: int, ahead: int, columns: dict[str, Column],
           block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Evaluate window expressions over frames of ``back`` rows behind to ``ahead`` in front.

    ``columns`` maps output names to expressions built with ``.over(...)`` on the
    window returned by ``frame_window(key, back, ahead)``. Only home rows are returned.
    """
    expanded = with_neighbours(numbered, back, ahead, block_rows)
    return expanded.select("*", *[expr.alias(name) for name, expr in columns.items()]).where(F.col(HOME)).drop(HOME)


def frame_window(key: str, back: int, ahead: int) -> Window:
    return block_window(key).rowsBetween(-back, ahead)


def in_pieces(numbered: DataFrame, by_slice: bool) -> DataFrame:
    """The rows to which other blocks may carry values; a short series numbered by slices is in one piece."""
    return numbered.where(F.col(BLK).isNotNull()) if by_slice else numbered


def carry_forward(numbered: DataFrame, key: str, cols: list[str], suffix: str = "__prev", by_slice: bool = False) -> DataFrame:
    """Add ``<col><suffix>``: the last non-null value at or before each row within the key."""
    inside = Window.partitionBy(key, BLK).orderBy(POS).rowsBetween(Window.unboundedPreceding, 0)
    out = numbered.select("*", *[F.last(c, ignorenulls=True).over(inside).alias(f"__in_{c}") for c in cols])
    summary = in_pieces(numbered, by_slice).groupBy(key, BLK).agg(
        *[F.max(F.when(F.col(c).isNotNull(), F.struct(F.col(POS).alias("p"), F.col(c).alias("v")))).alias(f"__s_{c}")
          for c in cols])
    earlier = Window.partitionBy(key).orderBy(BLK).rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(key, BLK, *[F.last(f"__s_{c}", ignorenulls=True).over(earlier).getField("v").alias(f"__c_{c}")
                                       for c in cols])
    out = join_series(out, written_small(carry, "carried_values") if by_slice else carry, [key, BLK], "left")
    for c in cols:
        out = out.withColumn(f"{c}{suffix}", F.coalesce(F.col(f"__in_{c}"), F.col(f"__c_{c}")))
    return out.drop(*[f"__in_{c}" for c in cols], *[f"__c_{c}" for c in cols])


def carry_backward(numbered: DataFrame, key: str, cols: list[str], suffix: str = "__next", by_slice: bool = False) -> DataFrame:
    """Add ``<col><suffix>``: the first non-null value at or after each row within the key.

    Evaluated as a running ``last`` in descending order rather than a frame ending at
    unbounded following, which Spark would recompute for every row.
    """
    inside = Window.partitionBy(key, BLK).orderBy(F.col(POS).desc()).rowsBetween(Window.unboundedPreceding, 0)
    out = numbered.select("*", *[F.last(c, ignorenulls=True).over(inside).alias(f"__in_{c}") for c in cols])
    summary = in_pieces(numbered, by_slice).groupBy(key, BLK).agg(
        *[F.min(F.when(F.col(c).isNotNull(), F.struct(F.col(POS).alias("p"), F.col(c).alias("v")))).alias(f"__s_{c}")
          for c in cols])
    later = Window.partitionBy(key).orderBy(F.col(BLK).desc()).rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(key, BLK, *[F.last(f"__s_{c}", ignorenulls=True).over(later).getField("v").alias(f"__c_{c}")
                                       for c in cols])
    out = join_series(out, written_small(carry, "carried_values") if by_slice else carry, [key, BLK], "left")
    for c in cols:
        out = out.withColumn(f"{c}{suffix}", F.coalesce(F.col(f"__in_{c}"), F.col(f"__c_{c}")))
    return out.drop(*[f"__in_{c}" for c in cols], *[f"__c_{c}" for c in cols])


def drop_internal(df: DataFrame) -> DataFrame:
    return df.drop(POS, BLK, HOME)


class Layout:
    """How a per-series computation is partitioned.

    Series are cut into blocks once one of them has more rows than a time slice holds. While
    all are short, or if the caller passes ``blocked=False``, a plain window per series gives
    identical results with one shuffle. ``by_slice`` takes the time slices as blocks: enough
    for carried values, but not for frames over neighbouring rows.
    """

    def __init__(self, df: DataFrame, key: str, order: list[str], block_rows: int = DEFAULT_BLOCK_ROWS,
                 blocked: bool = True, by_slice: bool = False):
        self.key, self.order, self.block_rows, self.by_slice = key, list(order), block_rows, by_slice
        long = long_series(df, key, self.order, block_rows) if blocked else None
        self.blocked = blocked and not long.isEmpty()
        if self.blocked:
            self.df = number_rows(df, key, self.order, block_rows, long, by_slice)
        else:
            self.df = df.withColumn(POS, F.row_number().over(Window.partitionBy(key).orderBy(*self.order)))

    def window(self) -> Window:
        return Window.partitionBy(self.key, *[BLK] * self.blocked).orderBy(POS)

    def frame(self, back: int, ahead: int) -> Window:
        return self.window().rowsBetween(-back, ahead)

    def framed(self, back: int, ahead: int, columns: dict[str, Column], df: DataFrame | None = None) -> DataFrame:
        """Evaluate window expressions (built on ``frame``/``window``) over every row."""
        src = self.df if df is None else df
        if not self.blocked:
            return src.select("*", *[e.alias(n) for n, e in columns.items()])
        return framed(src, self.key, back, ahead, columns, self.block_rows)

    def carry_forward(self, df: DataFrame, cols: list[str], suffix: str) -> DataFrame:
        """Add the last known values; to be called before ``carry_backward``, which turns the rows around."""
        if self.blocked:
            return carry_forward(df, self.key, cols, suffix, self.by_slice)
        # Rows were numbered in this order, so they need no second sort; equal times stay as numbered.
        w = Window.partitionBy(self.key).orderBy(*self.order).rowsBetween(Window.unboundedPreceding, 0)
        return df.select("*", *[F.last(c, ignorenulls=True).over(w).alias(f"{c}{suffix}") for c in cols])

    def carry_backward(self, df: DataFrame, cols: list[str], suffix: str) -> DataFrame:
        if self.blocked:
            return carry_backward(df, self.key, cols, suffix, self.by_slice)
        w = Window.partitionBy(self.key).orderBy(F.col(POS).desc()).rowsBetween(Window.unboundedPreceding, 0)
        return df.select("*", *[F.last(c, ignorenulls=True).over(w).alias(f"{c}{suffix}") for c in cols])

    def series_rows(self, df: DataFrame, name: str) -> DataFrame:
        """Add the row count of each row's series."""
        if self.blocked:
            return join_series(df, df.groupBy(self.key).agg(F.count(F.lit(1)).alias(name)), [self.key])
        return df.withColumn(name, F.count(F.lit(1)).over(Window.partitionBy(self.key)))
