"""Language of a text in two steps: its family, then the language within the family.

Texts are described by hashed byte trigrams of their lower-cased letters. A
multinomial logistic regression finds the family. Languages of one family are
close, so each pair of them has its own linear support vector machine, and the
language that wins most of its pairs is taken.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import LinearSVC, LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from urbanlens.llm.rows import free_name
from urbanlens.llm.words import slices, text_buffer
from urbanlens.session import checkpointed

# ISO 639-1 codes by language family; a code that is not listed is a family of its own.
FAMILIES = {
    "Germanic": "af da de en fy is lb nb nl nn no sv yi",
    "Romance": "ca es fr gl it la oc pt ro",
    "Slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "Baltic": "lt lv",
    "Celtic": "br cy ga gd",
    "Uralic": "et fi hu",
    "Turkic": "az kk ky tr tt uz",
    "Indo-Aryan": "bn gu hi mr ne pa si ur",
    "Dravidian": "kn ml ta te",
    "Semitic": "am ar he mt",
}
UNKNOWN = "und"
DIMENSIONS = 2048
SAMPLE_PER_LANGUAGE = 800
SURE = 0.8
LEAST_TEXTS = 20
ROWS_PER_TASK = 2000
SLICE_BYTES = 1 << 20
SLICE_TEXTS = 256

_LETTERS = np.full(256, 32, np.uint32)
_LETTERS[97:123] = range(97, 123)
_LETTERS[128:] = range(128, 256)


def family_of(language: str) -> str:
    return next((name for name, codes in FAMILIES.items() if language in codes.split()), language)


def trigrams(texts: pa.Array) -> Iterator[np.ndarray]:
    """Unit-length rows of damped trigram counts, for a few texts at a time. The texts are lower-cased already."""
    data, offsets = text_buffer(texts)
    for start, stop in slices(offsets, SLICE_BYTES):
        for first in range(start, stop, SLICE_TEXTS):
            last = min(first + SLICE_TEXTS, stop)
            bounds = offsets[first:last + 1] - offsets[first]
            letters = _LETTERS[data[offsets[first]:offsets[last]]]
            counts = np.zeros((last - first, DIMENSIONS))
            if len(letters) > 2:
                gram = (letters[:-2] << 16) | (letters[1:-1] << 8) | letters[2:]
                slot = (gram * np.uint32(0x9E3779B1)) >> np.uint32(32 - DIMENSIONS.bit_length() + 1)
                owner = np.repeat(np.arange(last - first), np.diff(bounds))[:-2]
                inside = np.arange(len(gram)) + 2 < bounds[owner + 1]
                cells = owner[inside] * DIMENSIONS + slot[inside]
                counts = np.bincount(cells, minlength=counts.size).reshape(counts.shape).astype(float)
            counts = np.log1p(counts)
            yield counts / np.maximum(np.sqrt(np.square(counts).sum(axis=1, keepdims=True)), 1e-9)


@dataclass
class LanguageModel:
    """Family weights, and for each pair of languages of a family its separating plane."""

    languages: dict[str, list[str]] = field(default_factory=dict)
    family_weights: np.ndarray | None = None
    family_offsets: np.ndarray | None = None
    planes: dict[tuple[str, str], tuple[np.ndarray, float]] = field(default_factory=dict)

    def predict(self, found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """A language and a score from 0 to 1 for each row of trigram counts."""
        names = list(self.languages)
        if not names:
            return np.full(len(found), UNKNOWN, object), np.zeros(len(found))
        if len(names) > 1:
            odds = found @ self.family_weights.T + self.family_offsets
            odds = np.exp(odds - odds.max(axis=1, keepdims=True))
            odds /= odds.sum(axis=1, keepdims=True)
            family, score = odds.argmax(axis=1), odds.max(axis=1)
        else:
            family, score = np.zeros(len(found), int), np.ones(len(found))
        language = np.empty(len(found), object)
        for k, name in enumerate(names):
            own = np.flatnonzero(family == k)
            choices = self.languages[name]
            wins = np.zeros((len(own), len(choices)))
            for a, b in combinations(range(len(choices)), 2):
                plane, offset = self.planes[choices[a], choices[b]]
                chance = 1 / (1 + np.exp(-2 * np.clip(found[own] @ plane + offset, -50, 50)))
                # whole wins decide; the chances behind them break ties
                wins[:, b] += (chance > 0.5) + chance / len(choices) ** 2
                wins[:, a] += (chance <= 0.5) + (1 - chance) / len(choices) ** 2
            best = wins.argmax(axis=1)
            language[own] = np.array(choices, object)[best]
            if len(choices) > 1:
                score[own] *= np.clip(wins.max(axis=1) / (len(choices) - 1 + 1 / len(choices)), 0, 1)
        return language, np.clip(score, 0, 1)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        first = 0
        for found in trigrams(batch.column("text")):
            ends = np.arange(len(found) + 1, dtype=np.int32) * DIMENSIONS
            yield pa.RecordBatch.from_arrays(
                [batch.column("language").slice(first, len(found)), pa.ListArray.from_arrays(ends, pa.array(found.ravel()))],
                names=["language", "found"])
            first += len(found)


def sample_texts(labelled: DataFrame, per_language: int) -> DataFrame:
    """About ``per_language`` distinct texts of each language, drawn by a hash of the text.

    A text counts once however many rows repeat it, so that one with a third of
    all rows neither swells the sample nor crowds others out. Rows with a null
    language, or a text without letters, are left out.
    """
    labelled = labelled.where("language is not null and text is not null")
    distinct = labelled.groupBy("language").agg(F.approx_count_distinct(F.xxhash64("text")).alias("n")).collect()
    if not distinct:
        return labelled
    share = F.coalesce(*[F.when(F.col("language") == r["language"], F.lit(per_language / r["n"])) for r in distinct])
    return (labelled.where(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < share * (1 << 30))
            .where(F.col("text").rlike(r"\p{L}")).dropDuplicates(["language", "text"]))


def learn_languages(labelled: DataFrame, sample_per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """A model from rows of (language, text).

    It is fitted on a sample of about ``sample_per_language`` texts of each
    language (see ``sample_texts``), so the cost of fitting does not grow with the
    corpus. Without a usable row nothing is learned. A fit goes over its rows dozens of times,
    each time with a task for every part of them, so the number of parts follows the number of rows.
    """
    drawn = sample_texts(labelled, sample_per_language)
    rows = checkpointed(drawn.select("language", F.lower("text").alias("text"))
                        .mapInArrow(_describe, "language string, found array<double>")
                        .select("language", array_to_vector("found").alias("features")))
    rows = rows.coalesce(rows.count() // ROWS_PER_TASK + 1)
    model = LanguageModel()
    for language in sorted(r["language"] for r in rows.select("language").distinct().collect()):
        model.languages.setdefault(family_of(language), []).append(language)
    families = list(model.languages)
    number = {x: float(k) for k, name in enumerate(families) for x in model.languages[name]}
    if len(families) > 1:
        label = F.coalesce(*[F.when(F.col("language") == x, F.lit(k)) for x, k in number.items()])
        fitted = LogisticRegression(family="multinomial", regParam=1e-4, maxIter=40).fit(rows.withColumn("label", label))
        model.family_weights, model.family_offsets = fitted.coefficientMatrix.toArray(), fitted.interceptVector.toArray()
    for name in families:
        for a, b in combinations(model.languages[name], 2):
            pair = rows.where(F.col("language").isin(a, b)).withColumn("label", (F.col("language") == b).cast("double"))
            fitted = LinearSVC(regParam=1e-4, maxIter=40, standardization=False).fit(pair)
            model.planes[a, b] = fitted.coefficients.toArray(), fitted.intercept
    return model


def identify(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> Column:
    """A struct of ``language`` and ``score`` for the text column of ``docs``.

    Null texts and texts without a letter are ``und`` with score 0, as is every text if nothing was learned.
    """
    known = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("language string, score double")
    def predicted(texts: pd.Series) -> pd.DataFrame:
        parts = [known.value.predict(found) for found in trigrams(pa.array(texts, pa.string()))]
        return pd.DataFrame({"language": np.concatenate([p[0] for p in parts]) if parts else [],
                             "score": np.concatenate([p[1] for p in parts]) if parts else []})

    # else a filter on the result would be pushed below it, and every text be read by two Python workers
    predicted = predicted.asNondeterministic()
    text = F.coalesce(F.col(text_col), F.lit(""))
    unknown = F.struct(F.lit(UNKNOWN).alias("language"), F.lit(0.0).alias("score"))
    return F.when(text.rlike(r"\p{L}"), predicted(F.lower(text))).otherwise(unknown)


def with_checked_languages(docs: DataFrame, language_col: str = "lang", text_col: str = "text", sure: float = SURE,
                           least_texts: int = LEAST_TEXTS) -> DataFrame:
    """``docs`` without texts that have no letter, and with the stated languages checked against the texts.

    The texts are halved by a hash, and each half is judged by a model learned
    from the other, so no text vouches for its own label. A language that isn't
    stated is filled in. A stated one is replaced if the text contradicts it with
    a score of ``sure`` or more and the model knows the stated language too. Only
    languages that about ``least_texts`` different texts state are learned, as a few
    wrong labels could pass for a language of their own. If none is, all stay as they are.
    """
    labelled = docs.select(F.col(language_col).alias("language"), F.col(text_col).alias("text"))
    common = [r["language"] for r in labelled.where("language is not null").groupBy("language")
              .agg(F.approx_count_distinct(F.xxhash64("text")).alias("n")).where(F.col("n") >= least_texts).collect()]
    side = F.pmod(F.xxhash64(text_col), F.lit(2))
    found, halves = free_name(docs, "found"), []
    for k in range(2):
        own = docs.where((side == k) & F.col(text_col).rlike(r"\p{L}"))
        model = learn_languages(labelled.where(F.col("language").isin(common) & (F.pmod(F.xxhash64("text"), F.lit(2)) != k)))
        known = [name for names in model.languages.values() for name in names]
        if known:
            told, stated = F.col(f"{found}.language"), F.col(language_col)
            wrong = stated.isNull() | (stated.isin(known) & (F.col(f"{found}.score") >= sure))
            own = (own.withColumn(found, identify(own, model, text_col))
                   .withColumn(language_col, F.when(wrong, told).otherwise(stated)).select(*docs.columns))
        halves.append(own)
    return halves[0].unionByName(halves[1])
