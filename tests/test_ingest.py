"""Landing raw device documents: typed fields, quarantine, and reruns that add nothing."""

from __future__ import annotations

import datetime as dt
import json
import os
import re

import pytest

from plantlens.sources.schemas import DEVICE_DOCS_JSON, DOC_PAYLOAD
from plantlens.streaming import ingest

HEAD = '"device_id": "d1", "timestamp": "2024-01-01T23:30:00.250Z"'
# Lines made up for the test, each with the fields it must land with (None: quarantined).
LINES = [
    ('{%s}' % HEAD, {"data": None, "other": [], "date": dt.date(2024, 1, 1)}),
    (' {%s, "data": {"co2_ppm": 5, "temperature": 20, "rpm": 7, "Rpm": 1.5, "é": 2, "note": "x", "motion_detected": true}}\t' % HEAD,
     {"co2_ppm": 5, "temperature": 20.0, "motion_detected": True, "other": [("Rpm", 1.5), ("rpm", 7.0), ("é", 2.0)]}),
    ('{%s, "data": {"co2_ppm": 5.0, "temperature": "20", "motion_detected": "true"}}' % HEAD,
     {"co2_ppm": None, "temperature": None, "motion_detected": None, "other": []}),
    ('{%s, "data": [1], "battery_level": 3000000000, "location": 5}' % HEAD, {"data": None, "battery_level": None, "location": None}),
    ('{"device_id": "d1", "timestamp": "2024-01-01T01:00:00+07:00", "signal_strength": -7}', {"date": dt.date(2023, 12, 31), "signal_strength": -7}),
    ('{"device_id": "d0", %s}' % HEAD, {"device_id": "d1"}),
    ('{"device_id": "d1", "timestamp": "2024-01-01T01:00:00"}', None),
    ('{"device_id": "d1", "timestamp": "2024-02-31T01:00:00Z"}', None),
    ('{"device_id": 1, "timestamp": "2024-01-01T01:00:00Z"}', None),
    ('{%s} {%s}' % (HEAD, HEAD), None), ('{%s' % HEAD, None), ("", None), (None, None), ("[1]", None),
]


@pytest.fixture
def raw(spark, scratch_dir):
    rows = spark.createDataFrame([(i, line) for i, (line, _) in enumerate(LINES)], DEVICE_DOCS_JSON)
    rows.coalesce(1).write.parquet(os.path.join(scratch_dir, "device_docs_json.parquet"))
    return scratch_dir


def test_fields_and_quarantine(spark, raw):
    found = ingest.land_documents(spark, raw, os.path.join(raw, "store"))
    landed = {row["line_id"]: row.asDict() for row in found["documents"].collect()}
    assert {(i, line) for i, (line, fields) in enumerate(LINES) if fields is None} == set(map(tuple, found["quarantine"].collect()))
    for i, (_, fields) in enumerate(LINES):
        if fields is not None:
            row = landed.pop(i)
            row["other"] = [tuple(x) for x in row["other"]]
            row = {**(row["data"].asDict() if row["data"] else {}), **row}
            assert {name: row[name] for name in fields} == fields, i
    assert not landed


def test_reruns_and_new_files_land_each_line_once(spark, raw):
    store = os.path.join(raw, "store")
    before = ingest.land_documents(spark, raw, store)["documents"].count()
    assert ingest.land_documents(spark, raw, store)["documents"].count() == before
    more = spark.createDataFrame([(100, LINES[0][0]), (101, "x")], DEVICE_DOCS_JSON)
    more.coalesce(1).write.mode("append").parquet(os.path.join(raw, "device_docs_json.parquet"))
    found = ingest.land_documents(spark, raw, store, max_files_per_trigger=1)
    ids = [row["line_id"] for name in found for row in found[name].select("line_id").collect()]
    assert found["documents"].count() == before + 1 and sorted(ids) == [*range(len(LINES)), 100, 101]


def test_replayed_batch_replaces_itself(spark, scratch_dir):
    rows = ingest.parse_documents(spark.createDataFrame([(0, LINES[0][0])], DEVICE_DOCS_JSON)).select(*ingest.DOCUMENT.names)
    for batch_id in (0, 1, 1):
        ingest.replace_batch(rows, f"{scratch_dir}/documents", batch_id, "date")
    assert spark.read.parquet(f"{scratch_dir}/documents").count() == 2


def test_given_lines_equal_plain_parsing(spark, tiny):
    def typed(value, kind):
        wanted = {"string": str, "double": (int, float), "int": int, "boolean": bool}[kind]
        return value if isinstance(value, wanted) and (kind == "boolean" or not isinstance(value, bool)) else None

    expected = {}
    for line_id, line in spark.read.parquet(f"{tiny}/device_docs_json.parquet").collect():
        try:
            x = json.loads(line)
            when = dt.datetime.fromisoformat(x["timestamp"])
            if isinstance(x["device_id"], str) and re.search(r"(Z|:\d\d)$", x["timestamp"]) and when.tzinfo:
                data = x.get("data")
                expected[line_id] = (x["device_id"], when.timestamp(), typed(x.get("battery_level"), "int"), typed(x.get("location"), "string"),
                                     tuple(typed(data.get(f.name), f.dataType.simpleString()) for f in DOC_PAYLOAD) if isinstance(data, dict) else None)
        except (ValueError, KeyError, TypeError):
            pass
    found = ingest.document_ingest(spark, tiny).selectExpr("*", "unix_micros(timestamp) / 1e6 as at").collect()
    assert {r["line_id"]: (r["device_id"], r["at"], r["battery_level"], r["location"], r["data"] and tuple(r["data"])) for r in found} == expected
    assert len(found) == len(expected) > 100
