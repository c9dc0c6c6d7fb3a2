"""Exact lexical search against scores of every document. All texts are made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from urbanlens.llm import lexical_search
from urbanlens.llm.lexical_search import BallTree, Queries, Vectors, best_matches, term_counts

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
WORDS = [a + b for a in ("Ba", "co", "di", "fu", "gé") for b in ("la", "mo", "ni", "RU", "st", "ve")]
UPPER = {c: c + 32 for c in range(65, 91)}


def _texts() -> dict[int, str | None]:
    draw = random.Random(3)
    found = {k: " ".join(draw.choices(WORDS, weights=range(1, 31), k=draw.randrange(1, 60))) for k in range(400)}
    return found | {500: None, 501: "", 502: " .,-\n", 503: found[7], 504: found[7] + "!", 505: "É 漢字,漢字 1st", 506: found[8] * 50}


def direct(texts: list[tuple], items: list[tuple], k: int) -> set[tuple]:
    """Scores of every document for every item, in whole numbers."""
    terms = [(d, Counter(TERM.findall((t or "").translate(UPPER)))) for d, t in texts]
    n_docs, total = sum(bool(c) for _, c in terms), sum(sum(c.values()) for _, c in terms)
    held = Counter(t for _, c in terms for t in c)
    found = set()
    for item, text in set(items):
        scores = []
        for d, c in terms:
            m = 10 + 90 * sum(c.values()) * n_docs // total
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                        for t in set(TERM.findall((text or "").translate(UPPER))) if c[t])
            if score > 0 and d is not None:
                scores.append((-score, d))
        found |= {(item, rank, d, -score) for rank, (score, d) in enumerate(sorted(scores)[:k], 1)}
    return found


@pytest.mark.parametrize("query_terms", [1 << 15, 20])
def test_matches_equal_scores_of_all_documents(spark, monkeypatch, query_terms):
    texts = [*_texts().items(), (None, "Bala gést")]
    items = [(k, _texts()[k * 9]) for k in range(20)] + [(30, None), (31, "absent"), (32, "漢字 É"), (0, "dive dive"), (32, "漢字 É"), (None, "cola")]
    docs = spark.createDataFrame([(d, t, 1) for d, t in texts], "doc_id long, text string, rank int")
    asked = spark.createDataFrame(items, "item_id long, text string")
    found = best_matches(docs, asked, query_terms=query_terms)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == direct(texts, items, 10)
    assert best_matches(docs.where("false"), asked).count() == best_matches(docs, asked.where("false")).count() == 0


def test_long_texts_are_cut_between_terms(monkeypatch):
    texts = ["one, two;three", "", "x" * 40 + " y", "é" * 9 + ".z"]
    whole = list(term_counts(pa.array(texts)))
    monkeypatch.setattr(lexical_search, "SLICE_BYTES", 7)
    parts = list(term_counts(pa.array(texts)))
    assert len(parts) > len(whole) == 1
    for k in range(2):
        assert np.concatenate([p[k] for p in parts]).tolist() == whole[0][k].tolist()


def test_search_leaves_out_far_subtrees():
    # groups of near copies in mixed order, and a query that is like one of them
    draw = np.random.default_rng(1)
    n, width, size = 1024, 64, 4
    group = draw.permutation(n) % 16
    terms = (group * size)[:, None] + np.arange(size)
    values = draw.integers(500, 1000, width)[terms] + draw.integers(0, 3, (n, size))
    vectors = Vectors(np.arange(n + 1) * size, terms.ravel(), values.ravel(), width)
    queries = Queries([np.arange(8, 12)], np.ones(width, np.int64), 10)
    looked = queries.search(BallTree(vectors, np.arange(n)))
    want = sorted((-s, d) for d, s in enumerate(values.sum(axis=1).tolist()) if group[d] == 2)[:10]
    assert list(zip(*(x.tolist() for x in queries.best[0]))) == [(-s, d) for s, d in want] and looked < 5
