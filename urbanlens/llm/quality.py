"""Text quality by a regularised quadratic discriminant over document statistics.

Each class is a normal distribution of transformed statistics (length, letter
case, symbols, repetition). Its covariance is shrunk towards the variances that
both classes share, and its Cholesky factor is kept with the model, so a score is
two triangular products: the difference of the classes' log densities.

Fitting needs only each class's sums and cross products, which Spark adds up
over all labelled rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from urbanlens.llm.words import slices, split_words, text_buffer
from urbanlens.session import checkpointed

SHRINKAGE = 0.1
SLICE_BYTES = 1 << 21
_LEAST_VARIANCE = 1e-3

_KINDS = {"upper": range(65, 91), "digit": range(48, 58), "mark": b".,;:!?'\"()-", "symbol": b"#$%&*+/<=>@[\\]^_`{|}~"}
_MASKS = []
for _bytes in _KINDS.values():
    _mask = np.zeros(256, bool)
    _mask[list(_bytes)] = True
    _MASKS.append(_mask)


def _log_odds(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """Log odds of a share, drawn to one half for short texts so that they stay finite."""
    return np.log((part + 0.5) / (whole - part + 0.5)) if len(part) else part


def statistics(texts: pa.Array) -> np.ndarray:
    """One row of transformed statistics for every text; empty ones have values too."""
    data, offsets = text_buffer(texts)
    rows = [np.empty((0, 9))]
    for first, last in slices(offsets, SLICE_BYTES):
        bounds = offsets[first:last + 1]
        words = split_words(data, bounds)
        text, bounds = data[bounds[0]:bounds[-1]], bounds - bounds[0]

        def per_text(flags: np.ndarray, at: np.ndarray) -> np.ndarray:
            return np.diff(np.append(0, np.cumsum(flags))[at]).astype(float)

        n_bytes, n_words = np.diff(bounds).astype(float), np.diff(words.first).astype(float)
        inner = np.zeros(len(words.hash), bool)
        inner[1:] = words.hash[1:] == words.hash[:-1]
        inner[words.first[:-1][n_words > 0]] = False
        distinct = np.array([len(np.unique(words.hash[a:b])) for a, b in zip(words.first[:-1], words.first[1:])], float)
        letters = per_text(words.end - words.start, words.first)
        rows.append(np.stack(
            [np.log1p(n_words), np.log1p(letters / np.maximum(n_words, 1))]
            + [_log_odds(per_text(mask[text], bounds), n_bytes) for mask in _MASKS]
            + [_log_odds(per_text(inner, words.first), n_words), _log_odds(distinct, n_words),
               np.log1p(per_text(text == 10, bounds)) - np.log1p(n_words)], axis=1))
    return np.concatenate(rows)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = statistics(batch.column("text"))
        ends = np.arange(len(found) + 1, dtype=np.int32) * found.shape[1]
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.ListArray.from_arrays(ends, pa.array(found.ravel()))], names=["id", "found"])


@dataclass(frozen=True)
class Discriminant:
    """Class priors, means and inverse Cholesky factors of the covariances; index 1 is good quality."""

    prior: float
    means: list[np.ndarray]
    factors: list[np.ndarray]

    def score(self, found: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of statistics."""
        if not self.means:
            return np.full(len(found), self.prior)
        density = [np.log(np.diag(w)).sum() - 0.5 * np.square((found - m) @ w.T).sum(axis=1)
                   for m, w in zip(self.means, self.factors)]
        odds = density[1] - density[0] + np.log(self.prior / (1 - self.prior))
        return 1 / (1 + np.exp(-np.clip(odds, -500, 500)))


def _products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for label, rows in batch.groupby("label"):
            x = np.stack(rows["found"])
            x = np.column_stack([np.ones(len(x)), x])
            total = (x.T @ x).ravel()
            yield pd.DataFrame({"label": label, "at": np.arange(len(total)), "total": total})


def fit(labelled: DataFrame, shrinkage: float = SHRINKAGE) -> Discriminant:
    """A model from rows of (label, found): 0 or 1, and the statistics.

    All rows count; a few hundred sums reach the driver. Without rows of both
    classes every score is the share of label 1, one half if there is no row.
    """
    sums = (labelled.mapInPandas(_products, "label int, at int, total double")
            .groupBy("label", "at").agg(F.sum("total").alias("total")).toPandas())
    totals = {k: g.sort_values("at")["total"].to_numpy() for k, g in sums.groupby("label")}
    counts = [totals[k][0] if k in totals else 0.0 for k in (0, 1)]
    if not all(counts):
        return Discriminant((counts[1] / sum(counts)) if any(counts) else 0.5, [], [])
    means, spreads = [], []
    for k in (0, 1):
        width = int(round(len(totals[k]) ** 0.5))
        product = totals[k].reshape(width, width) / counts[k]
        means.append(product[0, 1:])
        spreads.append(product[1:, 1:] - np.outer(product[0, 1:], product[0, 1:]))
    shared = np.diag((counts[0] * np.diag(spreads[0]) + counts[1] * np.diag(spreads[1])) / sum(counts) + _LEAST_VARIANCE)
    factors = [np.linalg.inv(np.linalg.cholesky((1 - shrinkage) * s + shrinkage * shared)) for s in spreads]
    return Discriminant(counts[1] / sum(counts), means, factors)


def quality_scores(docs: DataFrame, labels: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "quality", shrinkage: float = SHRINKAGE) -> DataFrame:
    """The id and ``score`` (0 to 1, higher: label 1 is likelier) of every row of ``docs``.

    ``learn`` is a condition on the labels' columns that says which of them may
    be learned from; labels other than 0 and 1, or of unknown ids, are left out.
    Only the text decides a score; null counts as empty.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    found = checkpointed(docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
                         .mapInArrow(_describe, f"id {id_type}, found array<double>"))
    known = (labels.where(learn).where(F.col(label_col).isin(0, 1))
             .select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).distinct())
    model = fit(found.join(known, "id").select("label", "found"), shrinkage)

    @F.pandas_udf("double")
    def score(rows: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.stack(rows)) if len(rows) else [], dtype=float)

    return found.select(F.col("id").alias(id_col), score("found").alias("score"))
