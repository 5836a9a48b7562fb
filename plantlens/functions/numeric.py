"""Rounding and ratio helpers.

Reports round half away from zero. Means that are reported rounded are computed in
decimal arithmetic, so a mean that lands exactly on a half cent rounds the same way
whatever order the partial sums were combined in.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Scale used when doubles are averaged exactly: readings carry at most a few decimals.
EXACT_SCALE = 6


def round_half_away(col: Column, digits: int = 2) -> Column:
    """Round half away from zero on the value's shortest decimal form; stays a double."""
    return F.round(col.cast(T.DoubleType()), digits)


def exact_mean(col: Column) -> Column:
    """Mean of a numeric column in decimal arithmetic (an aggregate expression)."""
    return F.avg(col.cast(T.DecimalType(28, EXACT_SCALE)))


def rounded_mean(col: Column, digits: int = 2) -> Column:
    """Mean rounded half away from zero, returned as a double (an aggregate expression)."""
    return F.round(exact_mean(col), digits).cast(T.DoubleType())


def rounded_cents_mean(cents_sum: Column, count: Column) -> Column:
    """Exact mean of values held as integer hundredths, rounded half away from zero.

    With ``s`` the sum of hundredths and ``n`` the count, the mean in hundredths rounds
    to ``floor((2|s| + n) / (2n))`` with the sign restored. Integer arithmetic only, so
    the result is identical at any scale and in any engine. Null when ``n`` is 0.
    """
    magnitude = F.floor((F.abs(cents_sum) * 2 + count) / (count * 2))
    signed = F.when(cents_sum < 0, -magnitude).otherwise(magnitude)
    return F.when(count > 0, (signed.cast(T.DecimalType(20, 0)) / F.lit(100)).cast(T.DecimalType(18, 2)))


def percent(numerator: Column, denominator: Column, digits: int | None = 2) -> Column:
    """100 * numerator / denominator, null when the denominator is 0."""
    value = F.try_divide(numerator.cast(T.DoubleType()) * 100.0, denominator.cast(T.DoubleType()))
    return round_half_away(value, digits) if digits is not None else value


def nan_to_null(col: Column) -> Column:
    """NaN is not a measurement: turn it into null so comparisons and aggregates skip it."""
    return F.when(F.isnan(col), F.lit(None).cast(T.DoubleType())).otherwise(col)
