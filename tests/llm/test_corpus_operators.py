"""The corpus operators against brute-force versions on small tables that hold odd rows.

All texts are made up for the tests, personal data and benchmark items included.
"""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from urbanlens.llm import byte_bpe, decontamination, language, quality, sharding, token_counts
from urbanlens.llm.near_duplicates import near_duplicates, without_near_duplicates
from urbanlens.llm.neighbours import nearest
from urbanlens.llm.personal_data import personal_data, redacted
from urbanlens.llm.repeated_passages import without_repeated_passages

WORDS = [a + b for a in ("ba", "co", "di", "fu", "ge") for b in ("la", "mo", "ni", "ru", "st", "ve")]
WORD = re.compile(r"[^\x20\x09-\x0D]+")
RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
COUNTER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _prose(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> dict[int | None, str | None]:
    base, draw = _prose(1, 120).split(), random.Random(2)
    found = {k: _prose(k + 10, 60) for k in range(12)} | {20: None, 21: "", 22: " \t\n", 23: "one two", 24: "ONE two", 25: "é 漢字 😀"}
    for k in range(30, 50):
        own = list(base)
        for _ in range(k % 7):
            own[draw.randrange(120)] = draw.choice(WORDS)
        found[k] = " ".join(own)
    found |= {60: found[30], 61: found[30].upper(), 62: _prose(70, 3000), None: found[3] + "\n" + found[4]}
    return found


@pytest.fixture(scope="module")
def docs(spark, texts):
    # columns whose names an operator might use for itself
    return spark.createDataFrame([(k, t, 1, "x") for k, t in texts.items()], "doc_id long, text string, n_tokens int, row string")


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.where("false")


def test_near_duplicates_equal_brute_force(docs, texts, nothing):
    sets = {}
    for k, t in texts.items():
        words = WORD.findall((t or "").translate({c: c + 32 for c in range(65, 91)}))
        sets[k] = {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()
    group = {k: {k} for k in sets}
    for a in sets:
        for b in sets:
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and group[a] is not group[b]:
                group[a] |= group[b]
                for k in group[b]:
                    group[k] = group[a]
    for r in near_duplicates(docs).collect():
        assert r["n_shingles"] == len(sets[r["doc_id"]])
        assert r["component_id"] == min((k for k in group[r["doc_id"]] if k is not None), default=None)
    kept = without_near_duplicates(docs.unionAll(docs))
    assert kept.columns == docs.columns and kept.count() == len({id(g) for g in group.values()})
    assert near_duplicates(nothing).count() == 0


def test_large_groups_are_linked_across_blocks(docs):
    whole, split = (near_duplicates(docs, block_shingles=n).select("doc_id", "component_id") for n in (10**6, 1000))
    assert sorted(map(str, whole.collect())) == sorted(map(str, split.collect()))


def test_repeated_passages_equal_brute_force(docs, texts, nothing):
    seen, want = set(), {}
    for k, t in sorted(texts.items(), key=lambda x: (x[0] is not None, x[0])):
        words = WORD.findall(t or "")
        keep = [True] * len(words)
        for i in range(len(words) - 19):
            window = tuple(words[i:i + 20])
            if window in seen:
                keep[i:i + 20] = [False] * 20
            seen.add(window)
        want[k] = (len(words), " ".join(w for w, good in zip(words, keep) if good))
    got = {r["doc_id"]: (r["n_words"], r["kept_text"]) for r in without_repeated_passages(docs).collect()}
    assert got == want
    assert without_repeated_passages(nothing).count() == 0


def test_token_counts_and_their_cache(spark, docs, texts, nothing, tmp_path):
    tokenizer, cache = Tokenizer.from_file(COUNTER), str(tmp_path / "cache")
    docs = docs.unionAll(spark.createDataFrame([(90, "a<|endoftext|> b\x1cc  d", 1, "x")], docs.schema))
    for _ in range(2):
        for r in token_counts.token_counts(docs, COUNTER, cache).collect():
            assert r["n_tokens"] == len(tokenizer.encode(r["text"] or "", add_special_tokens=False).ids)
        assert token_counts.read_cache(spark, cache).count() == len({t or "" for t in texts.values()}) + 1
    assert token_counts.token_counts(nothing, COUNTER, str(tmp_path / "none")).count() == 0


def test_byte_bpe_pieces_and_round_trip(spark, docs):
    ranks, draw = byte_bpe.read_ranks(spark, RANKS), random.Random(4)
    plain = byte_bpe._encoding(ranks, byte_bpe.SPLIT_PATTERN)
    for _ in range(50):
        text = "".join(draw.choice(["a", " ", "\n", "é", "'s", "1.", "　", " " * 5000, "word "]) for _ in range(40))
        assert byte_bpe.encode_text(text, ranks) == plain.encode_ordinary(text)
        assert "".join(p for p, _ in byte_bpe.pieces(text, 10)) == text
    assert byte_bpe.encode_text(" " * 2_000_000 + "a", ranks)
    ids = docs.withColumn("ids", byte_bpe.encode(spark, F.col("text"), RANKS))
    out = ids.select("text", byte_bpe.decode(spark, F.col("ids"), RANKS).alias("back")).collect()
    assert all(bytes(r["back"]).decode() == (r["text"] or "") for r in out)


def test_nearest_vectors_equal_brute_force_at_factor_one(spark):
    draw = np.random.default_rng(3)
    rows = [(k, draw.normal(size=8).round(3).tolist()) for k in range(600)] + [(k, [1.0] * 8) for k in range(600, 630)]
    odd = [(700, None), (701, [0.0] * 8), (702, [float("nan")] * 8), (703, [None] * 8), (None, [1.0] * 8)]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    values = np.array([v for _, v in rows])
    out = nearest(vectors, F.col("vec_id") % 20 == 0, k=20, factor=1.0, shard_rows=200).collect()
    found = {}
    for r in sorted(out, key=lambda r: r["rank"]):
        found.setdefault(r["query_id"], []).append(r["vec_id"])
    assert set(found) == {k for k, _ in rows if k % 20 == 0}
    for q, ids in found.items():
        scores = (values * values[q]).sum(axis=1).round(9)
        assert ids == [k for _, k in sorted((-s, k) for k, s in enumerate(scores) if k != q)[:20]]
    assert nearest(vectors.where("false"), F.col("vec_id") % 20 == 0).count() == 0


def test_nearest_vectors_of_mixed_lengths_by_default(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(3000, 16))
    vectors *= rng.uniform(0.5, 1.5, (3000, 1)) / np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors[7] *= 4
    table = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = {}
    for r in nearest(table, F.col("vec_id") % 50 == 0, k=5).collect():
        found.setdefault(r["query_id"], set()).add(r["vec_id"])
    for q in range(0, 3000, 50):
        scores = vectors @ vectors[q]
        scores[q] = -np.inf
        assert found[q] == set(np.argsort(-scores)[:5].tolist())


def test_languages_of_held_out_texts(spark, docs):
    tongues = {"en": ["the", "thing", "with", "which"], "de": ["der", "schein", "nicht", "zeit"],
               "fr": ["le", "queue", "avec", "eaux"], "es": ["el", "cosa", "ción", "llena"]}
    draw = random.Random(5)
    rows = [(name, " ".join(draw.choices(words, k=12))) for name, words in tongues.items() for _ in range(40)]
    model = language.learn_languages(spark.createDataFrame(rows[::2], "language string, text string"))
    held = spark.createDataFrame(rows[1::2], "language string, text string")
    got = held.select("language", language.identify(held, model).alias("p")).collect()
    assert np.mean([r["p"]["language"] == r["language"] for r in got]) > 0.95
    blank = docs.where("doc_id in (20, 21, 22)")
    assert {r["p"]["language"] for r in blank.select(language.identify(blank, model).alias("p")).collect()} == {"und"}
    none = language.learn_languages(held.where("false"))
    assert held.select(language.identify(held, none).alias("p")).first()["p"]["language"] == "und"


def test_language_fits_use_no_more_tasks_than_their_rows_need(spark, monkeypatch):
    parts = []

    class Watched(language.LinearSVC):
        def fit(self, rows):
            parts.append(rows.rdd.getNumPartitions())
            return super().fit(rows)

    monkeypatch.setattr(language, "LinearSVC", Watched)
    rows = [("en", f"the house number {i} is on the hill") for i in range(30)] + [("de", f"das Haus Nummer {i} steht am Berg") for i in range(30)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        model = language.learn_languages(spark.createDataFrame(rows, "language string, text string"))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert parts == [1] and model.languages == {"Germanic": ["de", "en"]}


def test_language_sample_holds_each_text_once(spark):
    rows = [("en", "again and again")] * 3000 + [("en", _prose(k, 9)) for k in range(500)] + [("de", "nur einer"), ("de", "12"), (None, "x")]
    labelled = spark.createDataFrame(rows, "language string, text string")
    everything = language.sample_texts(labelled, 10_000).collect()
    assert Counter(r["language"] for r in everything) == {"en": 501, "de": 1}
    few = Counter(r["language"] for r in language.sample_texts(labelled, 100).collect())
    assert 60 <= few["en"] <= 140 and few["de"] == 1
    assert language.sample_texts(labelled.where("false"), 10).count() == 0


def test_quality_of_held_out_texts(spark, nothing):
    rows = [(k, _prose(k, 40) if k % 3 else " ".join(f"{w.upper()}!!" for w in _prose(k, 40).split()), int(k % 3 > 0)) for k in range(120)]
    docs = spark.createDataFrame([*rows, (500, None, 1), (501, "", 1)], "doc_id long, text string, quality int")
    scores = {r["doc_id"]: r["score"] for r in quality.quality_scores(docs, docs, (F.col("doc_id") % 2 == 0) & (F.col("doc_id") < 500)).collect()}
    assert all((scores[k] > 0.5) == bool(label) for k, _, label in rows if k % 2)
    assert all(0 <= s <= 1 for s in scores.values())
    assert quality.quality_scores(docs, docs, F.lit(False)).first()["score"] == 0.5
    assert quality.quality_scores(nothing, docs, F.lit(True)).count() == 0


def test_shards_are_even_and_stable(docs):
    names = [f"s{k}" for k in range(10)]
    table, fewer = sharding.fill_table(names, 1009), sharding.fill_table(names[:-1], 1009)
    assert max(Counter(table).values()) - min(Counter(table).values()) <= 1
    assert sum(a != b for a, b in zip(table, fewer) if a != 9) < 0.2 * len(table)
    placed = sharding.place(docs, names, ["doc_id"], 1009)
    assert placed.count() == docs.count() and placed.where("shard is null").count() == 0


def test_personal_data_and_what_contexts_reveal(spark, nothing):
    rows = [(k, f"please call me at +1 (415) 555-01{k:02d} today") for k in range(8)]
    rows += [(20, "you can call me at (415) 555-0199 today"), (21, "invoice number was 4155550199888"), (22, None), (23, ""),
             (24, "é a@b.cc_x@d.org 1.2.3.4.5.6.7.300 4041894974608795"), (25, "4111 1111-1111 1111 +1 (988) 555-2485")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r["doc_id"]: r for r in personal_data(docs).collect()}
    assert [tuple(s) for s in found[20]["spans"]] == [("phone", 19, 33)] and found[20]["strict"] == []
    # the last number before the card is one match with it, and fails as such
    assert [tuple(s) for s in found[24]["strict"]] == [("email", 2, 8), ("email", 8, 16), ("ip", 17, 24)]
    assert [tuple(s) for s in found[25]["strict"]] == [("card", 0, 19), ("phone", 20, 37)]
    clean = {r["doc_id"]: r["text"] for r in redacted(docs).collect()}
    assert clean[20] == "you can call me at <PHONE> today" and clean[22] is None and clean[21] == rows[9][1]
    assert personal_data(nothing).count() == 0


def test_benchmark_passages_with_edits(spark, docs, nothing):
    item = _prose(99, 40)
    edited = item.replace("a", "A", 3).replace("mo", "m", 2)
    leaky = spark.createDataFrame([(1, _prose(5, 50) + "\n" + edited + " " + _prose(6, 9)), (2, _prose(7, 90)), (3, None)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "too short"), (None, _prose(7, 90))], "item_id long, text string")
    row, unnamed = sorted(decontamination.leaks(leaky, benchmark).collect(), key=lambda r: r["doc_id"])
    assert tuple(unnamed) == (2, None, 0, len(_prose(7, 90)), 0)
    assert (row["doc_id"], row["item_id"]) == (1, 7) and leaky.first()["text"][row["start"]:row["end"]] in edited
    assert decontamination.leaks(nothing, benchmark).count() == 0
    assert decontamination.leaks(leaky, benchmark.where("false")).count() == 0
    known = decontamination.index_passages([7], [item])
    assert not len(decontamination.find_passages(pa.array([_prose(8, 500)]), known))


def test_quotations_from_anywhere_in_a_long_item():
    item = _prose(98, 120).replace(" ", "")
    known = decontamination.index_passages([7], [item])
    around = [_prose(k, 30) for k in (3, 4)]
    parts = [item[k:k + 120] for k in range(len(item) - 119)]
    edited = [item[k:k + 20] + "##x" + item[k + 21:k + 90] + item[k + 95:k + 143] for k in range(len(item) - 142)]
    for quotations in (parts, edited):
        found = decontamination.find_passages(pa.array([f"{around[0]} {q} {around[1]}" for q in quotations]), known)
        assert found["row"].tolist() == list(range(len(quotations)))


def test_short_items_are_found_word_for_word():
    items = ["What is 2+2?", "где кот?", "什么是猫", "yes", "  ?! ", "so it goes, and on and on"]
    texts = ["é “what is 2 + 2” he asked. What is 2+2?", "what is 22", "где котик", "Скажи, где кот", "他问什么是猫呢", "eyes, yesterday", "Oh yes",
             None, "", "so it goes", "and on", "so it goes and\non and on", "say ye", "s"]
    known = decontamination.index_passages([1, 2, 3, None, 5, None], items)
    found = decontamination.find_passages(pa.array(texts), known)
    got = [(r.row, known.ids[r.item], texts[r.row][r.start:r.end]) for r in found.itertuples()]
    assert got == [(0, 1, "what is 2 + 2” he asked. What is 2+2"), (3, 2, "где кот"), (4, 3, "什么是猫"), (6, None, "yes"),
                   (11, None, "so it goes and\non and on")]


def test_one_near_duplicate_stays_without_ids(spark):
    text = _prose(41, 200)
    rows = [(None, text), (None, text + " more"), (None, "some " + text), (None, _prose(42, 50)), (None, None)]
    kept = without_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(kept) == 3 and sum(text in (r["text"] or "") for r in kept) == 1


def test_passages_of_odd_length_that_differ_in_the_middle(spark):
    words = _prose(43, 21).split()
    other = [*words[:10], "middle", *words[11:]]
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(other)), (3, " ".join(words))], "doc_id long, text string")
    got = {r["doc_id"]: r["n_removed"] for r in without_repeated_passages(docs, length=21).collect()}
    assert got == {1: 0, 2: 0, 3: 21}


def test_texts_without_letters_are_dropped_if_no_language_is_stated(spark):
    docs = spark.createDataFrame([(None, "один two"), (None, "12 ?"), (None, ""), (None, None)], "lang string, text string")
    assert [tuple(r) for r in corpus_pipeline.identify_language(spark, docs, "").collect()] == [(None, "один two")]


def test_many_blocks_of_queries_find_the_same_neighbours(spark):
    draw = np.random.default_rng(6)
    vectors = spark.createDataFrame([(k, draw.normal(size=4).tolist()) for k in range(500)], "vec_id long, embedding array<double>")
    one, many = (nearest(vectors, F.col("vec_id") % 2 == 0, k=3, shard_rows=150, query_rows=n).collect() for n in (1000, 5))
    assert len(one) == 750 and sorted(one) == sorted(many)


def test_stated_languages_that_the_text_contradicts_are_corrected(spark):
    tongues = {"en": "the thing with which he would have shown that they knew something about weather and whether",
               "fr": "le queue avec eaux nous avons toujours voulu une autre maison pour les oiseaux qui chantent",
               "ru": "это вещь который дом мы всегда хотели другой город для птиц которые поют"}
    draw = random.Random(9)
    rows = [(k, name, " ".join(draw.choices(words.split(), k=40)), "x") for name, words in tongues.items() for k in range(100)]
    # wrong, missing and unknown labels, and texts without letters
    odd = [(100, "fr", "they knew which thing with the thing which the with", "x"), (101, None, "les oiseaux chantent avec nous pour une autre maison", "x"),
           (102, "eo", "the thing with which the thing with which", "x"), (103, "en", "12 ?", "x"), (104, "en", None, "x")]
    docs = spark.createDataFrame(rows + odd, "doc_id long, lang string, text string, found string")
    kept = corpus_pipeline.identify_language(spark, docs, "")
    got = {(r["doc_id"], r["text"]): r["lang"] for r in kept.collect()}
    assert kept.columns == docs.columns and kept.count() == len(rows) + 3
    assert [got[k, t] for k, _, t, _ in odd[:3]] == ["en", "fr", "eo"]
    assert all(got[k, t] == name for k, name, t, _ in rows)
