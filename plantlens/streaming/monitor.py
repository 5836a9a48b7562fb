"""Per-sensor moving averages over the last N valid messages, with threshold alerts.

Spark's row-frame windows do not run on streams, so the last-N buffer is user state:
``groupBy(sensor_id).applyInPandasWithState`` keeps, per sensor, the last N - 1 values
of each measure. Each micro-batch's rows for a sensor are sorted into arrival order,
prefixed with the buffer, and summed window by window in vectorised integer arithmetic, so a busy sensor
costs one pandas pass per batch rather than a Python loop per message. The state is
checkpointed with the offsets, so a restart resumes with the same buffers. Exact sums
and counts leave the Python worker; the decimal means, rounding and alert rules are
native columns.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from plantlens.operators.timeseries import alert_list
from plantlens.streaming.messages import ARRIVAL_ORDER
from plantlens.workers import ship_by_value

ship_by_value(__name__)

MEASURES = ["temperature", "humidity", "pressure"]

STATE_SCHEMA = "temperature array<double>, humidity array<double>, pressure array<double>"
OUTPUT_SCHEMA = (
    "topic_partition int, msg_offset bigint, received_at timestamp, sensor_id string, location string, "
    "timestamp string, temperature double, humidity double, pressure double, "
    "sum_temperature bigint, count_temperature int, sum_humidity bigint, count_humidity int, "
    "sum_pressure bigint, count_pressure int, window_size int")


def _as_array(values) -> np.ndarray:
    return np.array([np.nan if v is None else v for v in values], dtype=float)


def _as_list(values: np.ndarray) -> list:
    return [None if np.isnan(v) else float(v) for v in values]


# Readings are summed as whole millionths: exact integer sums for any value with up to six
# decimals, the same precision the batch queries use for exact means.
MICROS = 1_000_000


def window_sums(values: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Exact sum (in millionths) and count of the non-missing values among each position's last ``n``.

    Every window is summed from its own values in integers, so the result does not
    depend on how much history came before it: a stream resumed from the buffered
    last n - 1 values gives the same sums as one uninterrupted run.
    """
    padded = np.concatenate([np.full(n - 1, np.nan), values])
    windows = np.lib.stride_tricks.sliding_window_view(padded, n)
    present = ~np.isnan(windows)
    micros = np.rint(np.where(present, windows, 0.0) * MICROS).astype(np.int64)
    return micros.sum(axis=1), present.sum(axis=1).astype(np.int32)


def last_n_state(n: int):
    """The stateful function: rolling means over each sensor's last ``n`` messages."""
    def update(key, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        pdf = pd.concat(list(batches), ignore_index=True).sort_values(ARRIVAL_ORDER, kind="stable")
        held = state.get if state.exists else ([], [], [])
        k = len(held[0])
        out = pdf.copy()
        keep = []
        for i, m in enumerate(MEASURES):
            series = np.concatenate([_as_array(held[i]), pdf[m].to_numpy(dtype=float, na_value=np.nan)])
            sums, counts = window_sums(series, n)
            out[f"sum_{m}"], out[f"count_{m}"] = sums[k:], counts[k:]
            keep.append(_as_list(series[-(n - 1):]) if n > 1 else [])
        out["window_size"] = np.minimum(np.arange(k + 1, k + len(pdf) + 1), n).astype("int32")
        state.update(tuple(keep))
        yield out[[c.split(" ")[0] for c in OUTPUT_SCHEMA.split(", ")]]
    return update


def moving_averages(valid: DataFrame, n: int = 10) -> DataFrame:
    """One row per valid message with unrounded last-n means and the buffer length."""
    cols = ["topic_partition", "msg_offset", "received_at", "sensor_id", "location", "timestamp", *MEASURES]
    return valid.select(*cols).groupBy("sensor_id").applyInPandasWithState(
        last_n_state(n), OUTPUT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)


def window_mean(m: str) -> Column:
    """The exact mean of a measure's window, in decimal arithmetic (null when it has no values)."""
    total = F.col(f"sum_{m}").cast(T.DecimalType(28, 0)) / F.lit(MICROS).cast(T.DecimalType(7, 0))
    return F.when(F.col(f"count_{m}") > 0, total / F.col(f"count_{m}").cast(T.DecimalType(10, 0)))


def monitor_rows(averages: DataFrame, *more: str) -> DataFrame:
    """Result rows: current values, means rounded half away from zero, and the alerts
    from the unrounded means; columns named in ``more`` are kept too."""
    means = {m: window_mean(m) for m in MEASURES}
    return averages.select(
        "topic_partition", "msg_offset", "sensor_id", "location", "timestamp",
        F.struct(*[F.col(m).alias(m) for m in MEASURES]).alias("current"),
        F.struct(*[F.round(means[m], 2).cast(T.DoubleType()).alias(m) for m in MEASURES]).alias("moving_avg"),
        "window_size",
        alert_list(means["temperature"], means["humidity"]).alias("alerts"),
        *more,
    )


def alert_feed(results: DataFrame, kinds: list[str]) -> DataFrame:
    """One row per (message, alert) for alerts of the chosen kinds."""
    exploded = results.select("topic_partition", "msg_offset", "sensor_id", "timestamp",
                              F.posexplode("alerts").alias("position", "alert"),
                              F.col("moving_avg.temperature").alias("avg_temperature"))
    return exploded.where(F.col("alert").isin(kinds)).select(
        "topic_partition", "msg_offset", "sensor_id", "timestamp", F.col("position").cast("int"), "alert",
        "avg_temperature")
