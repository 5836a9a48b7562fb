"""The trie of conversation beginnings against one that is walked node by node."""

from __future__ import annotations

import hashlib
import random

import pytest

from plantlens.llm import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, name string, place string"


def expected(rows, members):
    sequences = {c: [] for c in members if c is not None}
    for c, _, role, text in sorted(((c, (t is not None, t or 0), r or "", x or "") for c, t, r, x, *_ in rows if c is not None)):
        sequences[c].append((role, text))
    nodes = {}
    for c, turns in sequences.items():
        for depth in range(len(turns) + 1):
            nodes.setdefault(tuple(turns[:depth]), []).append(c)
    out = []
    for node, convs in nodes.items():
        below = [x for x in nodes if x[:len(node)] == node]
        parents = {x[:-1] for x in nodes if x}
        ends = ",".join(str(c) for c in sorted(convs) if len(sequences[c]) == len(node))
        out.append((min(convs), len(node), min(nodes[node[:-1]]) if node else None, len(convs),
                    sum(len(x) == len(node) + 1 for x in below), sum(x not in parents for x in below),
                    sum((len(nodes[x]) - 1) * len(x[-1][1].encode()) for x in below if x), hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


def made_up(seed, most):
    """Made-up turns that often repeat those of other conversations, with nulls, ties and copies."""
    rng = random.Random(seed)
    rows = []
    for conv in [*range(30), -5, 70_000, 2 ** 40]:
        texts = rng.choice(["aaaaaaaaaaaaaaaaaaaaa", "aaaabbaaaaaaaaaaaaaaa", "ab"])
        for turn in range(rng.randint(0, min(most, len(texts)))):
            rows.append((conv, turn if turn or rng.random() < 0.5 else None, "user", texts[turn] * 3 + "é", "clash", None))
    return rows + [(3, None, None, None, None, None), (4, 1, "user", None, None, None), (4, 1, "user", None, None, None),
                   (5, 1, "u\nser", "x", None, None), (6, 1, "u", "ser\nx", None, None), (None, 1, "user", "x", None, None)]


@pytest.mark.parametrize(("seed", "most"), [(1, 21), (2, 5), (3, 1)])
def test_trie_equals_walked_one(spark, seed, most):
    rows = made_up(seed, most)
    members = [*range(35), -5, 70_000, 2 ** 40, None]
    found = prefix_trie.prefix_trie(spark.createDataFrame(rows, SCHEMA).repartition(3), spark.createDataFrame([(c,) for c in [*members, 1]], "conv_id long"))
    assert sorted(map(tuple, found.collect()), key=str) == expected(rows, members)


def test_no_turns_and_no_members(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert prefix_trie.prefix_trie(none, none).count() == 0
    alone = prefix_trie.prefix_trie(none, spark.createDataFrame([(4,), (2,)], "conv_id long")).collect()
    assert list(map(tuple, alone)) == [(2, 0, None, 2, 0, 1, 0, hashlib.sha256(b"2,4").hexdigest())]
