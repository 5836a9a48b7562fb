"""Named queries over the project tables.

Each public function takes ``(spark, data_dir)``, reads the tables it needs from
``data_dir`` (one Parquet dataset per table) and returns a DataFrame. Parameters such
as thresholds and as-of times are keyword arguments with the documented defaults.
SQL constants next to a query state the same result for an independent engine and
are used by the tests.
"""
