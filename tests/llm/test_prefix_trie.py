"""The trie of conversation beginnings against a direct construction.

All conversations are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random

from urbanlens.llm import prefix_trie as module
from urbanlens.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string, hi int"
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def direct(rows: list[tuple], silent: list[int]) -> list[tuple]:
    """Every node's row, from all prefixes of all conversations."""
    talks = {c: [] for c in silent}
    for c, turn, role, text, *_ in rows:
        if c is not None:
            talks.setdefault(c, []).append((turn is not None, turn or 0, role or "", text or ""))
    talks = {c: tuple(t[2:] for t in sorted(found)) for c, found in talks.items()}
    members = {}
    for c, turns in talks.items():
        for d in range(len(turns) + 1):
            members.setdefault(turns[:d], []).append(c)
    below = {node: [other for other in members if other[:len(node)] == node] for node in members}
    childless = {node for node in members if len(below[node]) == 1}
    return [(min(found), len(node), min(members[node[:-1]]) if node else None, len(found),
             sum(len(other) == len(node) + 1 for other in below[node]), sum(other in childless for other in below[node]),
             sum((len(members[other]) - 1) * len(other[-1][1].encode()) for other in below[node] if other),
             hashlib.sha256(",".join(str(c) for c in sorted(found) if talks[c] == node).encode()).hexdigest())
            for node, found in members.items()]


def _rows() -> list[tuple]:
    draw = random.Random(5)
    rows = [(c, t, draw.choice(["user", "assistant"]), draw.choice(["ja", "né", "ok then"]), "x", 1)
            for c in range(-3, 40) for t in range(draw.randrange(6))]
    long = [(c, t * 7, "user", f"step {t}", "x", 1) for c in (50, 51, 9000) for t in range(12 + c % 3)]
    odd = [(60, None, None, None, "x", 1), (60, 1, "user", "b", "x", 1), (60, 1, "user", "a", "x", 1), (60, 1, "user", "a", "x", 1),
           (61, 1, "", "", "x", 1), (None, 1, "user", "left out", "x", 1)]
    return rows + long + odd


def test_trie_equals_direct_construction(spark, monkeypatch):
    # low bands, short stretches and small pieces, so that all of them are joined several times
    for name, value in {"BAND": 2, "STRETCH": 5, "IDS_PER_PIECE": 4}.items():
        monkeypatch.setattr(module, name, value)
    monkeypatch.setattr(module.subtree_sums, "__defaults__", (2,))
    rows, silent = _rows(), [7, 100, 101]
    found = prefix_trie(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([(c,) for c in silent], "conv_id long"))
    assert found.columns == COLUMNS
    assert sorted(map(tuple, found.collect()), key=str) == sorted(direct(rows, silent), key=str)


def test_trie_with_default_bands(spark):
    # one conversation of 70 turns crosses two bands
    rows = _rows() + [(c, t, "user", f"turn {t % 9}", "x", 1) for c in (70, 71) for t in range(70 + c % 2)]
    found = prefix_trie(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, found), key=str) == sorted(direct(rows, []), key=str)


def test_trie_without_conversations(spark):
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0
    silent = prefix_trie(spark.createDataFrame([], SCHEMA), spark.createDataFrame([(4,), (12,)], "conv_id long")).collect()
    assert [tuple(r) for r in silent] == direct([], [4, 12])
