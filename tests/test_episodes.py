"""Alert episodes and the repair of quarantined messages, in one run and across restarts."""

from __future__ import annotations

import datetime as dt
import json
import os
import random

import pytest

from plantlens.sources.schemas import SENSOR_MESSAGES
from plantlens.streaming import episodes, repair

START = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def log_rows(seed=1, count=240):
    """Made-up messages of three sensors, warm and humid for a while at a time."""
    rng = random.Random(seed)
    level, out = {}, []
    for i in range(count):
        sensor = rng.choice("aab" if i > 80 else "abc")
        if rng.random() < 0.15 or sensor not in level:
            level[sensor] = (rng.choice([10, 25, 35]), rng.choice([50, 90]))
        payload = json.dumps({"sensor_id": sensor, "timestamp": "2024-01-01T00:00:00", "temperature": level[sensor][0], "humidity": level[sensor][1]})
        out.append((sensor, payload, i % 3, i // 3, START + dt.timedelta(seconds=i // 2)))
    return out


def add_messages(spark, folder, rows):
    spark.createDataFrame(rows, SENSOR_MESSAGES).coalesce(1).write.mode("append").parquet(os.path.join(folder, "sensor_messages.parquet"))


def expected_episodes(results):
    """Walk the monitor's rows in arrival order."""
    held, done = {}, []
    for r in results:
        for kind in ("high_temperature", "high_humidity", "low_temperature"):
            key = (r["sensor_id"], kind)
            if kind in r["alerts"]:
                first = held.setdefault(key, [*key, r["topic_partition"], r["msg_offset"], r["received_at"], None, 0])
                first[5], first[6] = r["received_at"], first[6] + 1
            elif key in held:
                done.append((*held.pop(key), False))
    return sorted([*done, *((*x, True) for x in held.values())])


TIMES = {  # made-up timestamps and what they are repaired to
    "05/02/2024 10:30": dt.datetime(2024, 2, 5, 10, 30), " 29/02/2024 00:00 ": dt.datetime(2024, 2, 29),
    "31/02/2024 10:00": None, "05/02/2024 24:00": None, "5/2/2024 10:30": None, "2024-13-01T00:00:00": None, "05/13/2024 10:00": None,
}


def test_repair_moves_each_message_once(spark, scratch_dir):
    def message(i, time, temperature=20):
        return "k", json.dumps({"sensor_id": "s", "timestamp": time, "temperature": temperature}), 0, i, START

    rows = [message(i, time) for i, time in enumerate([*TIMES, "05/02/2024 10:30", "2024-01-01T00:00:00"])]
    rows += [message(50, "05/02/2024 10:30", 500), ("k", "{", 0, 51, START)]
    add_messages(spark, scratch_dir, rows)
    store = repair.MessageStore(spark, f"{scratch_dir}/store")
    store.load(scratch_dir)
    reasons = {r["msg_offset"]: r["reason"] for r in store.quarantine().collect()}
    for _ in range(2):
        fixed = {r["msg_offset"]: r["event_time"] for r in store.replay().collect()}
        assert fixed == {i: time for i, time in enumerate([*TIMES.values(), TIMES["05/02/2024 10:30"]]) if time}
        history = [r["msg_offset"] for r in store.history().collect()]
        left = {r["msg_offset"]: r["reason"] for r in store.quarantine().collect()}
        assert sorted([*history, *left]) == sorted(r[3] for r in rows)
        assert left == {i: reason for i, reason in reasons.items() if i not in fixed}
    add_messages(spark, scratch_dir, [message(60, "06/02/2024 10:30")])
    store.load(scratch_dir)
    assert store.replay().count() == len(fixed) + 1
