"""Fingerprints and their groups against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import pytest
import xxhash

from plantlens.llm import simhash

SCHEMA = "doc_id long, text string, bits string, key string"


def fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(x.encode(), 42) for x in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def components(ids, linked):
    low = {x: x for x in ids}
    changed = True
    while changed:
        changed = False
        for a in ids:
            for b in ids:
                if low[b] < low[a] and linked(a, b):
                    low[a], changed = low[b], True
    return low


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: near copies that differ in one word, exact copies, odd characters and texts without words."""
    rng = random.Random(3)
    vocabulary = ["".join(rng.choices("abcdeéß", k=rng.randint(1, 9))) for _ in range(300)]
    base = rng.choices(vocabulary, k=400)
    near = [" ".join(base[:i] + ["Changed"] + base[i + 1:]) for i in range(0, 400, 9)]
    other = [" ".join(rng.choices(vocabulary, k=rng.randint(1, 60))) for _ in range(40)]
    return near + other + other[:5] + [None, "", " \n\t", "x", "X", "a\x0bb  c", "one word", "long " * 70_000]


@pytest.mark.parametrize("crowd", [1000, 4, 2])
def test_groups_equal_all_pairs(spark, texts, crowd):
    docs = spark.createDataFrame([(i, text, "clash", None) for i, text in enumerate(texts)], SCHEMA).repartition(3)
    expected = {i: fingerprint(text) for i, text in enumerate(texts)}
    low = components(list(expected), lambda a, b: (expected[a] ^ expected[b]).bit_count() <= 4)
    found = simhash.fingerprint_groups(docs, crowd=crowd).collect()
    assert sorted(map(tuple, found)) == [(i, f"{bits:016x}", low[i]) for i, bits in expected.items()]
    assert len(set(low.values())) < len(texts) - 40


def test_repeated_rows_null_ids_and_empty_tables(spark):
    rows = [(None, "a b c d e", None, None), (7, "a b c d e", None, None), (7, "a b c d e", None, None), (None, "z", None, None)]
    found = simhash.fingerprint_groups(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(((x["doc_id"], x["component_id"]) for x in found), key=str) == [(7, 7), (7, 7), (None, 7), (None, None)]
    assert simhash.fingerprint_groups(spark.createDataFrame([], SCHEMA)).count() == 0
