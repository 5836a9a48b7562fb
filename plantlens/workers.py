"""Shipping Python code that runs inside Spark tasks.

Functions handed to ``applyInPandas``, ``pandas_udf`` or ``applyInPandasWithState`` are
pickled and sent to executors. Registering their module for pickling by value sends
the code itself, so executors do not need this package installed.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
