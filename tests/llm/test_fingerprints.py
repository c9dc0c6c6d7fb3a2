"""Fingerprints against a count of every triplet, and how they follow edits. All texts are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from urbanlens.llm import fingerprints
from urbanlens.llm.fingerprints import BUCKETS, fingerprint, likeness

WORDS = [a + b for a in ("ba", "co", "di", "fu", "ge", "hé") for b in ("la", "mo", "ni", "ru", "st", "ve")]


def _prose(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + draw.choice(WORDS) for _ in range(n))


def _bucket(a: int, b: int, c: int, kind: int) -> int:
    low = (1 << 32) - 1
    h = ((a * 0x9E3779B1 + b) * 0x85EBCA77 + c + kind * 7919) * 0xC2B2AE3D & low
    return ((h ^ h >> 15) * 0x27D4EB2F & low) >> 13 & BUCKETS - 1


def test_counts_equal_a_count_of_every_triplet(monkeypatch):
    data = _prose(1, 40).encode()
    want = [0] * BUCKETS
    for kind, (second, third) in enumerate(fingerprints.TRIPLETS):
        for k in range(len(data) - third):
            want[_bucket(data[k], data[k + second], data[k + third], kind)] += 1
    for piece in (1 << 20, 50, 1):
        monkeypatch.setattr(fingerprints, "PIECE", piece)
        assert fingerprints.bucket_counts(np.frombuffer(data, np.uint8)).tolist() == want


def test_likeness_follows_edits(spark):
    pairs = []
    for seed in range(30):
        text, other = _prose(seed, 300), _prose(seed + 100, 300)
        words = text.split()
        words[seed * 9] = "changed"
        pairs.append((text, text, " ".join(words), text[:len(text) * 2 // 3] + other[:len(text) // 3], other))
    found = spark.createDataFrame(pairs, "text string, same string, touched string, edited string, other string").select(
        *[likeness(fingerprint(F.col("text")), fingerprint(F.col(c))).alias(c) for c in ("same", "touched", "edited", "other")]).collect()
    for r in found:
        assert 1 == r["same"] > r["touched"] > r["edited"] > r["other"] >= 0
    assert min(r["touched"] for r in found) > 0.9 and max(r["other"] for r in found) < min(r["edited"] for r in found)


def test_odd_texts(spark):
    texts = [None, "", "a", "ab", " \n", "漢字 😀", "x" * 3_000_000]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select("text", fingerprint(F.col("text")).alias("f")).collect()
    prints = {r["text"]: r["f"] for r in rows}
    assert prints[None] == prints[""] and len(set(map(len, prints.values()))) == 1
    none = F.lit(None).cast("string")
    alike = spark.createDataFrame([(prints[""], prints["x" * 3_000_000])], "a string, b string").select(
        likeness(F.col("a"), F.col("b")).alias("far"), likeness(F.col("a"), none).alias("unknown")).first()
    assert 0 <= alike["far"] < 1 and alike["unknown"] is None
    assert spark.createDataFrame([], "text string").select(fingerprint(F.col("text"))).count() == 0
