"""Repeated passages that many documents share, against a brute-force version. All texts are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from urbanlens.llm import repeated_passages
from urbanlens.llm.repeated_passages import without_repeated_passages

LINE = [f"line{k}" for k in range(25)]


def _texts(n: int) -> list[list[str]]:
    """Texts with one common line, whole, cut or edited, and now and then a passage of an earlier text."""
    draw, out = random.Random(8), []
    for k in range(n):
        line = list(LINE)
        if k % 5 == 1:
            line[draw.randrange(25)] = "other"
        if k % 7 == 2:
            line = line[draw.randrange(12):]
        own = [f"w{draw.randrange(10**6)}" for _ in range(30)]
        taken = draw.choice(out)[10:45] if out and k % 4 == 0 else []
        out.append(own[:draw.randrange(30)] + line + own + taken + (line if k % 11 == 0 else []))
    return out


def _kept(texts: list[list[str]], length: int) -> list[str]:
    seen, out = set(), []
    for words in texts:
        keep = [True] * len(words)
        for i in range(len(words) - length + 1):
            window = tuple(words[i:i + length])
            if window in seen:
                keep[i:i + length] = [False] * length
            seen.add(window)
        out.append(" ".join(w for w, good in zip(words, keep) if good))
    return out


def test_common_lines_equal_brute_force_over_many_tasks(spark):
    texts = _texts(300)
    docs = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(texts)], "doc_id long, text string").repartition(24)
    for length in (20, 7):
        got = {r["doc_id"]: r["kept_text"] for r in without_repeated_passages(docs, length=length).collect()}
        assert [got[k] for k in range(300)] == _kept(texts, length)


def test_a_common_line_fills_no_key():
    def fullest(n: int) -> int:
        texts = pa.array([" ".join(t) for t in _texts(n)])
        batch = pa.RecordBatch.from_arrays([pa.array(range(n), pa.int64()), texts], names=["id", "text"])
        keys = []
        for rows in repeated_passages._file_windows(20, 4)(iter([batch])):
            for kind, found in zip(rows.column("kind").to_pylist(), rows.column("found").to_pylist()):
                if kind == repeated_passages._HALVES:
                    runs = np.frombuffer(found, repeated_passages._RUN, int.from_bytes(found[:8], "little"), 8)
                    keys.append(runs["key"])
        return np.unique(np.concatenate(keys), return_counts=True)[1].max()

    assert fullest(500) == fullest(2000) == 1
