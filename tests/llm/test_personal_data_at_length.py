"""Personal data in texts with very many matches, and columns named like those an operator uses itself.

All texts, addresses and numbers are made up for the tests.
"""

from __future__ import annotations

import corpus_pipeline
import pytest
from pyspark.sql import functions as F

from urbanlens.llm import arrays, personal_data
from urbanlens.llm.arrays import running
from urbanlens.llm.near_duplicates import without_near_duplicates
from urbanlens.llm.personal_data import redacted, strict_spans


@pytest.mark.parametrize("n", [0, 1, 3, 4, 5, 23])
def test_running_results_in_blocks(spark, monkeypatch, n):
    monkeypatch.setattr(arrays, "BLOCK", 4)
    items = spark.range(1).select(F.expr(f"filter(sequence(0, {n}), x -> x > 0)").alias("items"))
    sums = running(F.col("items"), F.lit(0), lambda at, x: (at + x, at + x), "int")
    assert items.select(sums.alias("s")).first()["s"] == [k * (k + 1) // 2 for k in range(1, n + 1)]


def test_many_matches_in_one_text(spark, monkeypatch):
    monkeypatch.setattr(personal_data, "PIECE", 50)
    text = "".join(f"é {k} 10.0.{k % 250}.7 and a{k}@b.example\n" for k in range(3000))
    docs = spark.createDataFrame([(1, text), (2, None), (3, "nothing")], "doc_id long, text string")
    spans = docs.select(*[strict_spans(F.coalesce("text", F.lit("")), kind).alias(kind) for kind in ("ip", "email")]).first()
    for kind in ("ip", "email"):
        assert len(spans[kind]) == 3000 and all(text[s["start"]:s["end"]] == s["value"] for s in spans[kind])
    clean = {r["doc_id"]: r["text"] for r in redacted(docs).collect()}
    assert clean == {1: "".join(f"é {k} <IP> and <EMAIL>\n" for k in range(3000)), 2: None, 3: "nothing"}


def test_columns_with_names_of_helpers_are_kept(spark):
    rows = [(k, f"{k} alone this text stands number {k * k} ask a{k}@b.example", "en", k, "s", True) for k in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, _row long, _spans string, FOUND boolean")
    for result in (redacted(docs), without_near_duplicates(docs), corpus_pipeline.identify_language(spark, docs, "")):
        assert result.columns == docs.columns
        assert sorted(tuple(r)[2:] for r in result.collect()) == sorted(r[2:] for r in rows)
