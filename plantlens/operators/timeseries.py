"""Per-sensor ordered computations: rolling and centred means, stuck-value runs, gap
filling, replay of the stream rules and fixed-interval resampling.

Each computation runs on a ``sequence.Layout``: a plain window per sensor while all
sensors have few rows, blocks of rows beyond that, with identical results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantlens.functions.numeric import exact_mean
from plantlens.operators import sequence as seq

DEFAULT_KEY = "sensor_id"
DEFAULT_ORDER = ["timestamp"]


def _layout(df: DataFrame, key: str, order: list[str] | None, block_rows: int, blocked: bool,
            by_slice: bool = False) -> seq.Layout:
    return seq.Layout(df, key, order or DEFAULT_ORDER, block_rows, blocked, by_slice)


def rolling_mean(df: DataFrame, cols: dict[str, str], n: int = 24, key: str = DEFAULT_KEY,
                 order: list[str] | None = None, block_rows: int = seq.DEFAULT_BLOCK_ROWS,
                 blocked: bool = True) -> DataFrame:
    """Trailing mean over each row and the ``n - 1`` rows before it in its series.

    ``cols`` maps input columns to output names. Nulls are skipped; an all-null window
    gives null. Windows never mix series.
    """
    lay = _layout(df, key, order, block_rows, blocked)
    w = lay.frame(n - 1, 0)
    return seq.drop_internal(lay.framed(n - 1, 0, {name: F.avg(c).over(w) for c, name in cols.items()}))


def centered_trend(df: DataFrame, col: str, name: str, n: int = 24, key: str = DEFAULT_KEY,
                   order: list[str] | None = None, block_rows: int = seq.DEFAULT_BLOCK_ROWS,
                   blocked: bool = True) -> DataFrame:
    """Centred mean over positions i - n/2 .. i + n/2 - 1; null unless all n values exist."""
    back, ahead = n // 2, n - n // 2 - 1
    lay = _layout(df, key, order, block_rows, blocked)
    w = lay.frame(back, ahead)
    expr = F.when(F.count(col).over(w) == n, F.avg(col).over(w))
    return seq.drop_internal(lay.framed(back, ahead, {name: expr}))


def flag_flatlines(df: DataFrame, col: str = "temperature_celsius", min_repeats: int = 6,
                   key: str = DEFAULT_KEY, order: list[str] | None = None,
                   block_rows: int = seq.DEFAULT_BLOCK_ROWS, flag: str = "maintenance_flag",
                   blocked: bool = True) -> DataFrame:
    """Flag runs of at least ``min_repeats`` rows that equal their predecessor.

    A row repeats when its value and its predecessor's are non-null and equal. A run is
    a maximal stretch of repeating rows; its length is the distance between the
    non-repeating rows around it. The first row of a plateau never repeats, so seven
    equal readings flag the last six.
    """
    lay = _layout(df, key, order, block_rows, blocked)
    prev = F.lag(col, 1).over(lay.window())
    repeats = F.coalesce(F.col(col).isNotNull() & prev.isNotNull() & (F.col(col) == prev), F.lit(False))
    marked = lay.framed(1, 0, {"__repeat": repeats})
    marked = marked.withColumn("__brk", F.when(~F.col("__repeat"), F.col(seq.POS)))
    marked = lay.carry_forward(marked, ["__brk"], "_last")
    marked = lay.carry_backward(marked, ["__brk"], "_next")
    # A run that reaches the end of its series ends one past the last position.
    marked = lay.series_rows(marked, "__rows")
    run_len = F.coalesce(F.col("__brk_next"), F.col("__rows") + 1) - F.col("__brk_last") - 1
    out = marked.withColumn(flag, F.col("__repeat") & (run_len >= min_repeats))
    return seq.drop_internal(out.drop("__repeat", "__brk", "__brk_last", "__brk_next", "__rows"))


def forward_fill(df: DataFrame, cols: list[str], key: str = DEFAULT_KEY, order: list[str] | None = None,
                 block_rows: int = seq.DEFAULT_BLOCK_ROWS, blocked: bool = True) -> DataFrame:
    """Carry each series' last known value forward into gaps; leading gaps stay null."""
    lay = _layout(df, key, order, block_rows, blocked, by_slice=True)
    carried = lay.carry_forward(lay.df, cols, "__ff")
    for c in cols:
        carried = carried.withColumn(c, F.col(f"{c}__ff")).drop(f"{c}__ff")
    return seq.drop_internal(carried)


def interpolate(df: DataFrame, cols: list[str], key: str = DEFAULT_KEY, order: list[str] | None = None,
                block_rows: int = seq.DEFAULT_BLOCK_ROWS, blocked: bool = True, hold: int = 0) -> DataFrame:
    """Linear interpolation by row position inside each series.

    With ``hold``, a known value first fills that many missing rows after it, and the line
    to the next known value starts at the last of them.

    A gap between known values at positions a and b takes v_a + (v_b - v_a)(i - a)/(b - a).
    Leading gaps stay null; trailing gaps take the last known value.
    """
    lay = _layout(df, key, order, block_rows, blocked, by_slice=True)
    places = {c: f"__at_{c}" for c in cols}
    numbered = lay.df.withColumns({at: F.when(F.col(c).isNotNull(), F.col(seq.POS)) for c, at in places.items()})
    # Values and their positions are carried side by side: as pairs they would double the size of the sorted rows.
    known = [*cols, *places.values()]
    out = lay.carry_forward(numbered, known, "__a")
    out = lay.carry_backward(out, known, "__b")
    for c, at in places.items():
        va, pa, vb, pb = (F.col(name) for name in (f"{c}__a", f"{at}__a", f"{c}__b", f"{at}__b"))
        start = pa + F.lit(hold)
        between = va + (vb - va) * (F.col(seq.POS) - start) / (pb - start)
        filled = (F.when(F.col(c).isNotNull(), F.col(c))
                  .when(pa.isNull(), F.lit(None))
                  .when(pb.isNull() | (F.col(seq.POS) <= start), va)
                  .otherwise(between))
        out = out.withColumn(c, filled).drop(at, f"{c}__a", f"{at}__a", f"{c}__b", f"{at}__b")
    return seq.drop_internal(out)


STREAM_RULES = [
    ("high_temperature", lambda t, h: t > 30),
    ("high_humidity", lambda t, h: h > 75),
    ("low_temperature", lambda t, h: t < 20),
]


def alert_list(mean_temp: Column, mean_humidity: Column) -> Column:
    """Names of the monitor rules hit by unrounded means, in rule order; empty if none."""
    hits = [F.when(rule(mean_temp, mean_humidity), F.lit(name)) for name, rule in STREAM_RULES]
    return F.filter(F.array(*hits), lambda x: x.isNotNull())


def replay_monitor(df: DataFrame, n: int = 5, key: str = DEFAULT_KEY, order: list[str] | None = None,
                   temp: str = "temperature_celsius", humidity: str = "humidity_percent",
                   pressure: str = "pressure_hpa", block_rows: int = seq.DEFAULT_BLOCK_ROWS,
                   blocked: bool = True) -> DataFrame:
    """Batch replay of the stream monitor: last-n means per sensor and the rule hits."""
    lay = _layout(df, key, order, block_rows, blocked)
    w = lay.frame(n - 1, 0)
    # Exact decimal means, so a mean on a half cent rounds the same way on any layout.
    out = lay.framed(n - 1, 0, {
        "__t": exact_mean(F.col(temp)).over(w), "__h": exact_mean(F.col(humidity)).over(w),
        "__p": exact_mean(F.col(pressure)).over(w),
        "window_size": F.count(F.lit(1)).over(w).cast("int"),
    })
    out = out.select(
        "*",
        F.round(F.col("__t"), 2).cast("double").alias("avg_temperature"),
        F.round(F.col("__h"), 2).cast("double").alias("avg_humidity"),
        F.round(F.col("__p"), 2).cast("double").alias("avg_pressure"),
        alert_list(F.col("__t"), F.col("__h")).alias("alerts"),
    )
    return seq.drop_internal(out.drop("__t", "__h", "__p"))


def resample(df: DataFrame, measures: list[str], key: str = DEFAULT_KEY, ts: str = "timestamp",
             every_seconds: int = 3600, agg: str = "mean") -> DataFrame:
    """Fixed bins of ``every_seconds`` aligned to midnight, per series, empty bins included.

    Readings are aggregated per (series, bin) with map-side combining; a spine of every
    bin between a series' first and last bin comes from ``sequence`` over per-series
    bounds, so its size is the size of the output.
    """
    micros = F.unix_micros(F.col(ts).cast("timestamp"))
    step = every_seconds * 1_000_000
    binned = df.withColumn("__bin", F.floor(micros / step) * step)
    fn = {"mean": F.avg, "sum": F.sum, "min": F.min, "max": F.max}[agg]
    cells = binned.groupBy(key, "__bin").agg(*[fn(m).alias(m) for m in measures],
                                               F.count(F.lit(1)).alias("reading_count"))
    bounds = cells.groupBy(key).agg(F.min("__bin").alias("__lo"), F.max("__bin").alias("__hi"))
    spine = bounds.select(key, F.explode(F.sequence("__lo", "__hi", F.lit(step).cast("long"))).alias("__bin"))
    out = spine.join(cells, [key, "__bin"], "left")
    if agg == "sum":
        out = out.fillna(0, subset=measures)
    out = out.withColumn("reading_count", F.coalesce("reading_count", F.lit(0)).cast("long"))
    start = F.timestamp_micros(F.col("__bin")).cast("timestamp_ntz")
    return out.select(key, start.alias("bin_start"), *measures, "reading_count")


def calendar_resample(df: DataFrame, measures: dict[str, Column], period: str, key: str = DEFAULT_KEY,
                      ts: str = "timestamp") -> DataFrame:
    """One row per series and calendar period ('week' from Monday, 'month', 'quarter' or 'year').

    ``measures`` maps output columns to aggregates, one for each. Periods without rows
    between a series' first and last are included, with nulls. Rows without a time are left
    out. ``period_end`` is the period's last day.
    """
    step = {"week": "interval 7 days", "month": "interval 1 month", "quarter": "interval 3 months", "year": "interval 1 year"}[period]
    start = F.to_date(F.date_trunc(period, ts)).alias("__start")
    cells = df.where(F.col(ts).isNotNull()).groupBy(key, start).agg(*[value.alias(name) for name, value in measures.items()])
    every = F.sequence(F.min("__start"), F.max("__start"), F.expr(step))
    spine = cells.groupBy(key).agg(every.alias("__every")).select(key, F.explode("__every").alias("__start"))
    # Each period has one row with values at most, so the maximum picks them out of the union.
    out = cells.unionByName(spine, allowMissingColumns=True).groupBy(key, "__start").agg(*[F.max(name).alias(name) for name in measures])
    return out.select(key, F.date_sub((F.col("__start") + F.expr(step)).cast("date"), 1).alias("period_end"), *measures)
