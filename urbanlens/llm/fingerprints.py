"""Short fingerprints of texts that stay close when a text is edited.

Byte triplets are taken from a window of eight bytes that slides over the text,
and each is counted in one of 512 buckets by its hash. The fingerprint holds the
text's length on a logarithmic scale and, for every bucket, the quartile of the
bucket's count among all buckets. The difference between two fingerprints adds up how
far apart their quartiles and lengths are, up to what unrelated texts would have.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

BUCKETS = 512
TRIPLETS = [(1, 2), (2, 5), (3, 7), (4, 6)]
WINDOW = 8
PIECE = 1 << 20
LENGTH_STEPS = 8
LENGTH_WEIGHT = 10
# independent quartiles are 1.25 apart on average
UNRELATED = BUCKETS * 5 // 4

_FIELDS = (np.arange(256)[:, None] >> np.array([6, 4, 2, 0])) & 3
_APART = np.abs(_FIELDS[:, None, :] - _FIELDS[None, :, :]).sum(axis=2).astype(np.uint8)


def bucket_counts(data: np.ndarray) -> np.ndarray:
    """How many hashed byte triplets fall into each bucket; worked off in pieces, so a long text needs no more memory."""
    counts = np.zeros(BUCKETS, np.int64)
    for at in range(0, len(data), PIECE):
        part = data[at:at + PIECE + WINDOW - 1].astype(np.uint32)
        for k, (second, third) in enumerate(TRIPLETS):
            n = min(PIECE, len(part) - third)
            if n > 0:
                h = (part[:n] * np.uint32(0x9E3779B1) + part[second:second + n]) * np.uint32(0x85EBCA77)
                h = (h + part[third:third + n] + np.uint32(k * 7919)) * np.uint32(0xC2B2AE3D)
                h = (h ^ (h >> np.uint32(15))) * np.uint32(0x27D4EB2F)
                counts += np.bincount((h >> np.uint32(13)) % BUCKETS, minlength=BUCKETS)
    return counts


def digest(text: str) -> str:
    """The fingerprint of one text, in hexadecimal digits."""
    data = np.frombuffer(text.encode(), np.uint8)
    counts = bucket_counts(data)
    limits = np.sort(counts)[[BUCKETS // 4 - 1, BUCKETS // 2 - 1, 3 * BUCKETS // 4 - 1]]
    quartile = (counts[:, None] > limits).sum(axis=1).reshape(-1, 4)
    length = min(round(LENGTH_STEPS * math.log2(len(data) + 1)), 0xFFFF)
    return f"{length:04x}" + (quartile << np.array([6, 4, 2, 0])).sum(axis=1).astype(np.uint8).tobytes().hex()


def difference(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """The difference score of fingerprints given as rows of bytes: 0 for equal ones, ``UNRELATED`` at most."""
    lengths = [(rows[:, 0].astype(np.int64) << 8) + rows[:, 1] for rows in (one, other)]
    apart = _APART[one[:, 2:], other[:, 2:]].sum(axis=1, dtype=np.int64)
    return np.minimum(apart + LENGTH_WEIGHT * np.abs(lengths[0] - lengths[1]), UNRELATED)


@F.pandas_udf(T.StringType())
def _fingerprint(texts: pd.Series) -> pd.Series:
    return texts.map(digest)


@F.pandas_udf(T.DoubleType())
def _likeness(one: pd.Series, other: pd.Series) -> pd.Series:
    known = (one.notna() & other.notna()).to_numpy(bool)
    found = np.full(len(one), np.nan)
    if known.any():
        rows = [np.frombuffer(bytes.fromhex("".join(s[known])), np.uint8).reshape(known.sum(), -1) for s in (one, other)]
        found[known] = 1 - difference(*rows) / UNRELATED
    return pd.Series(found, dtype="float64").where(known, None)


def fingerprint(text: Column) -> Column:
    """The fingerprint of each whole text; null counts as empty. Equal texts have equal fingerprints."""
    return _fingerprint(F.coalesce(text, F.lit("")))


def likeness(one: Column, other: Column) -> Column:
    """How alike two fingerprints are: 1 if equal, 0 if no more alike than those of unrelated texts; null if one is null."""
    return _likeness(one, other)
