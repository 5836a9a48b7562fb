"""Data-quality measures: profiles, missing-value patterns, duplicates, format and range
rules, orphans, domain rules, quality scores and gates.

Operators are schema-generic where they can be: they read column names and types
from the DataFrame. Whole-table measures are single aggregates returning one row or
one row per column, so nothing but those small results reaches the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plantlens.functions import email as em
from plantlens.functions.numeric import percent
from plantlens.functions.sensor import VALID_RANGES
from plantlens.functions.text import normalize_location
from plantlens.operators.sequence import join_series
from plantlens.operators.totals import with_totals

NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


class QualityGateError(RuntimeError):
    """A quality or load gate failed."""


def is_missing(df: DataFrame, c: str) -> Column:
    """Null, or NaN for floating columns."""
    dtype = df.schema[c].dataType
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return F.col(c).isNull() | F.isnan(c)
    return F.col(c).isNull()


def profile_columns(df: DataFrame, samples: int = 3) -> DataFrame:
    """Per column: type, missing count and percent, non-null and distinct counts, numeric
    range, and the smallest distinct values as text (in the column's own order)."""
    exprs = [F.count(F.lit(1)).alias("__rows")]
    for f in df.schema.fields:
        c = f.name
        exprs += [F.count_if(F.col(c).isNull()).alias(f"m_{c}"), F.count(c).alias(f"nn_{c}"),
                  F.count_distinct(c).alias(f"d_{c}")]
        if isinstance(f.dataType, NUMERIC):
            exprs += [F.min(c).cast("double").alias(f"lo_{c}"), F.max(c).cast("double").alias(f"hi_{c}")]
        else:
            exprs += [F.lit(None).cast("double").alias(f"lo_{c}"), F.lit(None).cast("double").alias(f"hi_{c}")]
    one = df.agg(*exprs)
    rows = [F.struct(
        F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type"),
        F.col(f"m_{f.name}").alias("missing_count"),
        percent(F.col(f"m_{f.name}"), F.col("__rows")).alias("missing_percent"),
        F.col(f"nn_{f.name}").alias("non_null_count"), F.col(f"d_{f.name}").alias("distinct_count"),
        F.col(f"lo_{f.name}").alias("min_value"), F.col(f"hi_{f.name}").alias("max_value"),
    ) for f in df.schema.fields]
    stats = one.select(F.inline(F.array(*rows)))
    # Smallest distinct values per column: a distinct per column, then a top-k.
    sample_parts = []
    for f in df.schema.fields:
        c = f.name
        firsts = (df.where(F.col(c).isNotNull()).select(F.col(c).alias("v")).distinct()
                  .orderBy("v").limit(samples)
                  .agg(F.collect_list(F.struct("v")).alias("vals")))
        sample_parts.append(firsts.select(
            F.lit(c).alias("column_name"),
            F.transform(F.array_sort(F.col("vals")), lambda s: s.getField("v").cast("string")).alias("samples")))
    sample_df = sample_parts[0]
    for p in sample_parts[1:]:
        sample_df = sample_df.unionByName(p)
    return stats.join(sample_df, "column_name", "left")


def missing_patterns(df: DataFrame, k: int = 10) -> DataFrame:
    """The k most frequent combinations of missing columns ('none' when nothing is missing)."""
    names = F.concat_ws(",", *[F.when(is_missing(df, c), F.lit(c)) for c in df.columns])
    pattern = F.when(names == "", "none").otherwise(names)
    counts = df.groupBy(pattern.alias("pattern")).agg(F.count(F.lit(1)).alias("count"))
    total = df.agg(F.count(F.lit(1)).alias("__rows"))
    top = counts.orderBy(F.desc("count"), "pattern").limit(k)
    return with_totals(top, total).select("pattern", "count", percent(F.col("count"), F.col("__rows")).alias("percent"))


def row_completeness(df: DataFrame) -> DataFrame:
    """Distribution of the percent of non-null cells per row."""
    filled = sum((F.col(c).isNotNull().cast("int") for c in df.columns), F.lit(0))
    pct = percent(filled, F.lit(len(df.columns)))
    return df.groupBy(pct.alias("completeness_percent")).agg(F.count(F.lit(1)).alias("rows")).orderBy("completeness_percent")


def critical_nulls(df: DataFrame, cols: list[str]) -> DataFrame:
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return df.where(cond)


def _group_sizes(df: DataFrame, cols: list[str]) -> DataFrame:
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias("__n"))


def duplicate_report(df: DataFrame, key: str, members: dict[str, str]) -> DataFrame:
    """Extra copies of whole rows and keys, and rows sharing a value of each member column.

    Null values group together. Row and key duplicates count the copies beyond the
    first; ``members`` maps a metric name to a column whose duplicates count every row
    of a group of size above one.
    """
    def extra(cols: list[str]) -> Column:
        return F.coalesce(F.sum(F.col("__n") - 1), F.lit(0)).cast("long")

    def grouped(cols: list[str]) -> Column:
        return F.coalesce(F.sum(F.when(F.col("__n") > 1, F.col("__n"))), F.lit(0)).cast("long")

    parts = [
        ("exact_duplicate_rows", _group_sizes(df, df.columns).agg(extra(df.columns).alias("value"))),
        ("key_duplicates", _group_sizes(df, [key]).agg(extra([key]).alias("value"))),
    ] + [(metric, _group_sizes(df, [m]).agg(grouped([m]).alias("value"))) for metric, m in members.items()]
    total = df.agg(F.count(F.lit(1)).alias("__rows"))
    out = None
    for name, part in parts:
        row = part.select(F.lit(name).alias("metric"), "value")
        out = row if out is None else out.unionByName(row)
    return with_totals(out, total).select("metric", "value", percent(F.col("value"), F.col("__rows")).alias("percent"))


def duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    return _group_sizes(df, [key]).where(F.col("__n") > 1).select(key, F.col("__n").alias("occurrences"))


# Copies generated per task when a row is repeated many times.
REPLICATE_CHUNK = 1_000_000


def replicate(df: DataFrame, count_col: str, chunk: int = REPLICATE_CHUNK) -> DataFrame:
    """Each row of ``df`` repeated ``count_col`` times (rows with a count below one vanish).

    Copies are generated in chunks of at most ``chunk`` rows, and the chunks are spread
    over tasks before they are expanded, so a row repeated billions of times never
    lands in one task or one array.
    """
    n = F.col(count_col)
    chunks = (df.where(n >= 1)
              .withColumn("__chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((n - 1) / chunk).cast("long"))))
              .withColumn("__k", F.least(F.lit(chunk).cast("long"), n - F.col("__chunk") * chunk)))
    spread = chunks.repartition(F.xxhash64(*df.columns, "__chunk"))
    return spread.withColumn("__i", F.explode(F.sequence(F.lit(1).cast("long"), F.col("__k")))).drop(
        "__chunk", "__k", "__i")


def duplicate_rows(df: DataFrame, subset: list[str] | None = None, keep: str = "first",
                   order: list[str] | None = None) -> DataFrame:
    """Rows of groups (equal on ``subset``, nulls equal) that have more than one row.

    ``keep='first'`` returns every row but the first of each group by ``order``
    (then by all columns); ``keep='all'`` returns every member. Group sizes come from
    one aggregate that Spark combines map-side, and members are found by a null-safe
    join to the repeated groups, so a group holding a large share of the table is
    never gathered into one task.
    """
    cols = list(subset or df.columns)
    first_key = F.struct(*[F.col(c) for c in (order or cols)], *[F.col(c) for c in df.columns])
    sizes = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("__n"), F.min(first_key).alias("__first"))
    repeated = sizes.where(F.col("__n") > 1).select(*[F.col(c).alias(f"__g_{c}") for c in cols], "__first")
    cond = [F.col(c).eqNullSafe(F.col(f"__g_{c}")) for c in cols]
    members = df.join(repeated, cond, "inner")
    if keep == "all":
        return members.select(*df.columns)
    is_first = first_key.eqNullSafe(F.col("__first"))
    others = members.where(~is_first).select(*df.columns)
    # The rows equal to the first are identical; all but one of them are copies.
    firsts = members.where(is_first).groupBy(*df.columns).agg((F.count(F.lit(1)) - 1).alias("__c"))
    return others.unionByName(replicate(firsts, "__c").drop("__c"))


def validate_ranges(df: DataFrame, ranges: dict[str, tuple[float, float]] | None = None) -> DataFrame:
    """Per column: total rows, valid (non-null, inside the inclusive range), invalid, out-of-range, valid percent."""
    ranges = ranges or VALID_RANGES
    exprs = [F.count(F.lit(1)).alias("__rows")]
    for c, (lo, hi) in ranges.items():
        exprs += [F.count_if(F.col(c).between(lo, hi)).alias(f"v_{c}"),
                  F.count_if(F.col(c).isNotNull() & ~F.col(c).between(lo, hi)).alias(f"o_{c}")]
    one = df.agg(*exprs)
    rows = [F.struct(F.lit(c).alias("column_name"), F.col("__rows").alias("total"), F.col(f"v_{c}").alias("valid"),
                     (F.col("__rows") - F.col(f"v_{c}")).alias("invalid"), F.col(f"o_{c}").alias("out_of_range"),
                     percent(F.col(f"v_{c}"), F.col("__rows")).alias("valid_percent")) for c in ranges]
    return one.select(F.inline(F.array(*rows)))


def email_validation(df: DataFrame, col: str = "email") -> DataFrame:
    e = F.col(col)
    return df.agg(
        F.count(F.lit(1)).alias("rows"), F.count(e).alias("non_null"),
        F.count_if(em.basic_valid(e)).alias("basic_valid"), F.count_if(em.strict_valid(e)).alias("strict_valid"),
    ).select("rows", "non_null", "basic_valid", "strict_valid",
             percent(F.col("basic_valid"), F.col("non_null")).alias("basic_rate"),
             percent(F.col("strict_valid"), F.col("non_null")).alias("strict_rate"))


def invalid_emails(df: DataFrame, col: str = "email") -> DataFrame:
    """Rows whose non-null email fails the basic rule."""
    return df.where(F.col(col).isNotNull() & ~em.basic_valid(F.col(col)))


def invalid_email_reasons(df: DataFrame, col: str = "email") -> DataFrame:
    return (invalid_emails(df, col).groupBy(em.invalid_reason(F.col(col)).alias("reason"))
            .agg(F.count(F.lit(1)).alias("count")).orderBy(F.desc("count"), "reason"))


def orphan_rows(child: DataFrame, parent: DataFrame, key: str, parent_key: str | None = None,
                include_null: bool = True) -> DataFrame:
    """Child rows whose key has no parent row (null keys included when ``include_null``)."""
    pk = parent.select(F.col(parent_key or key).alias("__pk")).where(F.col("__pk").isNotNull()).distinct()
    missing = child.join(pk, child[key] == pk["__pk"], "left_anti")
    return missing if include_null else missing.where(F.col(key).isNotNull())


def rule_violations(df: DataFrame, key: str, as_of: dt.date, age: str = "age", signup: str = "signup_date",
                    max_age: int = 110) -> DataFrame:
    """One row per distinct (key, rule) broken: invalid_age and future_signup."""
    signup_date = F.try_to_date(F.col(signup), "yyyy-MM-dd")
    rules = F.array(
        F.when(F.col(age).isNull() | (F.col(age) <= 0) | (F.col(age) > max_age), F.lit("invalid_age")),
        F.when(signup_date > F.lit(as_of), F.lit("future_signup")),
    )
    return (df.select(key, F.explode(F.array_compact(rules)).alias("rule")).distinct())


def quality_scores(df: DataFrame, ranges: dict[str, tuple[float, float]] | None = None,
                   by: Column | None = None, consistency: Column | None = None,
                   weights: tuple[float, float, float, float] = (0.3, 0.2, 0.4, 0.1)) -> DataFrame:
    """Completeness, uniqueness, validity, consistency and their weighted overall score.

    Cells count as missing when null or NaN. Uniqueness counts distinct rows (null equal
    to null). Validity averages, over the range columns present, the share of rows with
    a value inside the range. ``consistency`` is a 0-100 aggregate, default 100. With
    ``by``, one row per group of that expression.

    Distinct rows are counted apart from the rest, after a shuffle: a task then holds the
    distinct rows of one shuffle partition, not those of a whole file split.
    """
    ranges = {c: r for c, r in (ranges or VALID_RANGES).items() if c in df.columns}
    cols = df.columns
    clean = df.select(*[F.when(~is_missing(df, c), F.col(c)).alias(c) for c in cols])
    if by is not None:
        clean = clean.withColumn("__g", by)
    rows = F.count(F.lit(1))
    filled = sum((F.count(c) for c in cols), F.lit(0))
    completeness = filled * 100.0 / (rows * len(cols))
    if ranges:
        validity = sum((F.count_if(F.col(c).between(lo, hi)) * 100.0 / rows for c, (lo, hi) in ranges.items()),
                       F.lit(0.0)) / len(ranges)
    else:
        validity = F.lit(100.0)
    cons = consistency if consistency is not None else F.lit(100.0)
    aggs = [rows.alias("rows"), completeness.alias("completeness"), validity.alias("validity"), cons.cast("double").alias("consistency")]
    distinct = clean.repartition(*clean.columns).distinct()
    different = F.count(F.lit(1)).alias("__distinct")
    if by is not None:
        scored = join_series(clean.groupBy("__g").agg(*aggs), distinct.groupBy("__g").agg(different), ["__g"])
    else:
        scored = with_totals(clean.agg(*aggs), distinct.agg(different))
    w = weights
    scored = scored.withColumn("uniqueness", F.col("__distinct") * 100.0 / F.col("rows"))
    names = ["__g"] * (by is not None) + ["rows", "completeness", "uniqueness", "validity", "consistency"]
    return scored.select(*names).withColumn("overall", w[0] * F.col("completeness") + w[1] * F.col("uniqueness")
                              + w[2] * F.col("validity") + w[3] * F.col("consistency"))


def location_consistency(location: Column) -> Column:
    """Percent of non-null locations already in normalised form; 100 when there are none."""
    ok = F.count_if(location.isNotNull() & (location == normalize_location(location)))
    return F.coalesce(F.try_divide(ok * 100.0, F.count(location)), F.lit(100.0))


def gate(observed: DataFrame, checks: list[tuple[str, str, float]]) -> DataFrame:
    """(check_name, observed, minimum, passed) rows from a one-row score table."""
    rows = [F.struct(F.lit(name).alias("check_name"), F.col(col).cast("double").alias("observed"),
                     F.lit(float(minimum)).alias("minimum"), (F.col(col) >= minimum).alias("passed"))
            for name, col, minimum in checks]
    return observed.select(F.inline(F.array(*rows)))


def enforce(checks: DataFrame, what: str = "quality gate") -> DataFrame:
    """Raise ``QualityGateError`` if any check row has passed = false; else return the checks."""
    failed = checks.where(~F.col("passed")).select("check_name").collect()
    if failed:
        raise QualityGateError(f"{what} failed: {[r['check_name'] for r in failed]}")
    return checks
