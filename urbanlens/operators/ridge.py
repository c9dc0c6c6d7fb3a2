"""Grouped ridge regression from sufficient statistics.

One model per group minimises sum (y - b0 - x.b)^2 + alpha |b|^2 with
unscaled features and an unpenalised intercept. The data never leaves the
JVM: each group is reduced to its count, sums and cross-product sums (the
upper triangle of z z' with z = [1, x, y]) by an ordinary aggregation, and
only those few hundred numbers per group go to Python, where a small linear
solve per group runs on the executors. Weighted sums give the same fit as
repeating rows, which the block bootstrap uses.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

HUBER_CUTOFF = 1.345
MAD_TO_SD = 1.4826


def _pairs(width: int) -> list[tuple[int, int]]:
    return [(i, j) for i in range(width) for j in range(i, width)]


def gram_aggs(features: Sequence[str], target: str, weight: Column | None = None) -> list[Column]:
    """Aggregates giving sum(w z_i z_j) for i <= j, z = [1, features..., target].

    Named _s0, _s1, ... in upper-triangle order.
    """
    z = [F.lit(1.0)] + [F.col(f).cast("double") for f in features] + [F.col(target).cast("double")]
    w = weight if weight is not None else F.lit(1.0)
    return [F.sum(w * z[i] * z[j]).alias(f"_s{k}") for k, (i, j) in enumerate(_pairs(len(z)))]


def gram_sums(df: DataFrame, by: Sequence[str], features: Sequence[str], target: str) -> DataFrame:
    """Per group: the cross-product sums of gram_aggs as columns _s0.."""
    return df.groupBy(*by).agg(*gram_aggs(features, target))


def sum_columns(n_features: int) -> list[str]:
    return [f"_s{k}" for k in range(len(_pairs(n_features + 2)))]


def _unpack(g: np.ndarray, width: int) -> np.ndarray:
    """Rebuild symmetric (m, width, width) matrices from packed upper triangles."""
    m = g.shape[0]
    out = np.zeros((m, width, width))
    iu = np.triu_indices(width)
    out[:, iu[0], iu[1]] = g
    out[:, iu[1], iu[0]] = g
    return out


def solve_ridge(g: np.ndarray, n_features: int, alpha: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Solve many ridge systems from packed sums: returns (n, intercepts, coefficients)."""
    width = n_features + 2
    mat = _unpack(g, width)
    n = mat[:, 0, 0]
    sx = mat[:, 0, 1:width - 1]
    sy = mat[:, 0, width - 1]
    sxx = mat[:, 1:width - 1, 1:width - 1]
    sxy = mat[:, 1:width - 1, width - 1]
    xbar = sx / n[:, None]
    ybar = sy / n
    cxx = sxx - n[:, None, None] * xbar[:, :, None] * xbar[:, None, :]
    cxy = sxy - n[:, None] * xbar * ybar[:, None]
    eye = np.eye(n_features)[None, :, :]
    b = np.linalg.solve(cxx + alpha * eye, cxy[:, :, None])[:, :, 0]
    b0 = ybar - (xbar * b).sum(axis=1)
    return n, b0, b


MODEL_FIELDS = [T.StructField("n", T.DoubleType()), T.StructField("intercept", T.DoubleType()),
                T.StructField("coefficients", T.ArrayType(T.DoubleType()))]


def fit_from_sums(sums: DataFrame, by: Sequence[str], n_features: int, alpha: float = 1.0) -> DataFrame:
    """One model row per group of a table of cross-product sums.

    Output: the group keys, n (total weight), intercept and the coefficient
    array in feature order.
    """
    by = list(by)
    cols = sum_columns(n_features)
    packed = sums.select(*by, F.array(*[F.col(c) for c in cols]).alias("_g"))
    key_fields = [sums.schema[c] for c in by]
    schema = T.StructType(key_fields + MODEL_FIELDS)

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            if pdf.empty:
                continue
            g = np.stack([np.asarray(v, dtype=float) for v in pdf["_g"].to_numpy()])
            n, b0, b = solve_ridge(g, n_features, alpha)
            out = pdf[by].copy()
            out["n"] = n
            out["intercept"] = b0
            out["coefficients"] = list(b)
            yield out

    return packed.mapInPandas(solve, schema)


def fit_ridge(df: DataFrame, by: Sequence[str], features: Sequence[str], target: str,
              alpha: float = 1.0) -> DataFrame:
    """Fit one ridge model per group of ``df``."""
    return fit_from_sums(gram_sums(df, by, features, target), by, len(features), alpha)


def linear_prediction(features: Sequence[str]) -> Column:
    """intercept + sum coefficients[i] x feature_i, for rows joined to their model."""
    out = F.col("intercept")
    for i, f in enumerate(features):
        out = out + F.col("coefficients")[i] * F.col(f)
    return out


def solve_resistant(x: np.ndarray, y: np.ndarray, alpha: float, cutoff: float = HUBER_CUTOFF,
                    tolerance: float = 1e-8) -> tuple[float, np.ndarray, np.ndarray]:
    """Intercept, coefficients and row weights of a ridge fit with Huber's loss.

    The spread of the residuals comes from the median distance to the ordinary fit. Rows more than ``cutoff``
    spreads away lose weight until no coefficient moves any more; the loss is convex, so this ends.
    """
    z = np.column_stack([np.ones(len(y)), x, y])
    upper, weights, limit, before = np.triu_indices(z.shape[1]), np.ones(len(y)), None, None
    while True:
        _, b0, b = (v[0] for v in solve_ridge(((z * weights[:, None]).T @ z)[upper][None], x.shape[1], alpha))
        away = np.abs(y - b0 - x @ b)
        if limit is None:
            limit = cutoff * MAD_TO_SD * np.median(away)
        elif not np.abs(b - before).max() > tolerance:
            return b0, b, weights
        before = b
        weights = np.where(away > limit, limit / np.maximum(away, 1e-300), 1.0) if limit > 0 else weights


def fit_resistant(df: DataFrame, by: Sequence[str], features: Sequence[str], target: str, alpha: float = 1.0) -> DataFrame:
    """One ridge model per group that rows far from the fit can't pull along, and ``unusual``, the number of such rows.

    A group is fitted by one task, so it must be of bounded size, as a class's auction rounds of a few a month are.
    """
    by = list(by)
    schema = T.StructType([df.schema[c] for c in by] + MODEL_FIELDS + [T.StructField("unusual", T.LongType())])

    def fit(group: pd.DataFrame) -> pd.DataFrame:
        b0, b, weights = solve_resistant(group[list(features)].to_numpy(float), group[target].to_numpy(float), alpha)
        return group[by].head(1).assign(n=float(len(group)), intercept=b0, coefficients=[b], unusual=int((weights < 1).sum()))

    return df.select(*by, *features, target).groupBy(*by).applyInPandas(fit, schema)


def coefficient_rows(models: DataFrame, by: Sequence[str], features: Sequence[str]) -> DataFrame:
    """Long table (by..., feature, coefficient) of fitted models."""
    names = F.array(*[F.lit(f) for f in features])
    return models.select(*by, F.arrays_zip(names.alias("feature"), F.col("coefficients").alias("coefficient"))
                         .alias("_z")).select(*by, F.inline("_z"))
