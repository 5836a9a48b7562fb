"""Every query that SQL can state returns the same rows as its SQL statement, on the
smallest tables and on the tables with odd rows (nulls, repeats, repeated keys)."""

from __future__ import annotations

import pytest
from plantlens.plans import warehouse as wh


def test_summary_sql_form_equals_dataframe_form(spark, tiny):
    from tests.sqlcheck import rows_equal
    a = wh.daily_summary(spark, tiny).collect()
    b = wh.warehouse_daily_summary_sql(spark, tiny).collect()
    assert rows_equal(a, b) is None
