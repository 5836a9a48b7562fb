"""Whole-table values (bounds, means, row counts) attached to every row of a table.

A whole-table aggregate has exactly one row. Its columns are attached as scalar
subqueries rather than by joining that row onto the table: Spark merges subqueries
over the same aggregate into one, runs it once, and uses the value like a literal, so
the plan has no join at all and the table is never shuffled for it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def with_totals(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """``df`` with every column of the one-row aggregate ``one_row`` added to each row."""
    return df.withColumns({c: one_row.select(c).scalar() for c in one_row.columns})
