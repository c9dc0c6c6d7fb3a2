"""Byte-level BPE encoding and decoding with tiktoken and a local rank file.

Long texts are cut before the tokenizer sees them, only where a character that
is not white space is followed by one that is: no match of the split pattern
spans such a place, so the ids are those of the whole text. White space runs
too long for the pattern's look-ahead are encoded as the one match they are.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from urbanlens.llm.words import WHITE_SPACE

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LARGEST_RANK_FILE = 64 << 20
ONE_MATCH = r"[\s\S]+"
PIECE = 1 << 16
LONG_RUN = 4096

_BORDER = re.compile(f"(?<=[^{WHITE_SPACE}])(?=[{WHITE_SPACE}])")
_RUN = re.compile(f"[{WHITE_SPACE}]{{{LONG_RUN},}}")


def read_ranks(spark: SparkSession, path: str) -> bytes:
    """The rank file's content, read by Spark so that the path may lie in any store it knows.

    Broadcasting it is safe as its size is checked here: vocabularies take a few megabytes.
    """
    found = spark.read.format("binaryFile").load(path)
    if found.agg(F.max("length")).first()[0] > LARGEST_RANK_FILE:
        raise ValueError(f"{path} is too large for a rank file")
    return bytes(found.select("content").first()[0])


@cache
def _encoding(ranks: bytes, pattern: str) -> tiktoken.Encoding:
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=table, special_tokens={})


def pieces(text: str, size: int = PIECE) -> Iterator[tuple[str, bool]]:
    """``text`` in pieces that can be encoded apart; True marks one that is a single match."""
    start = 0
    while start < len(text):
        border = _BORDER.search(text, start + size) if len(text) - start > size else None
        end = border.start() if border else len(text)
        at = start
        for run in _RUN.finditer(text, start, end):
            # the last white space character before a word is matched with or after the run
            stop = run.end() - (run.end() < len(text))
            if run.start() > at:
                yield text[at:run.start()], False
            yield text[run.start():stop], True
            at = stop
        if at < end:
            yield text[at:end], False
        start = end


def encode_text(text: str, ranks: bytes, pattern: str = SPLIT_PATTERN) -> list[int]:
    """The token ids of one text of any length."""
    if len(text) <= LONG_RUN:
        return _encoding(ranks, pattern).encode_ordinary(text)
    ids: list[int] = []
    for piece, single in pieces(text):
        ids += _encoding(ranks, ONE_MATCH if single else pattern).encode_ordinary(piece)
    return ids


def _packed(text: str, ranks: bytes, pattern: str) -> bytes:
    return np.array(encode_text(text, ranks, pattern), "<u4").tobytes()


def _unpacked(ids: bytes, ranks: bytes, pattern: str) -> bytes:
    return _encoding(ranks, pattern).decode_bytes(np.frombuffer(ids, "<u4").tolist())


def encode(spark: SparkSession, text: Column, rank_path: str, pattern: str = SPLIT_PATTERN) -> Column:
    """The ids of a text column as little-endian unsigned 32-bit integers in one binary value.

    Null and empty texts have no ids. Strings that look like special tokens are ordinary text.
    """
    ranks = spark.sparkContext.broadcast(read_ranks(spark, rank_path))

    @F.pandas_udf("binary")
    def packed(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: _packed(t, ranks.value, pattern))

    return packed(F.coalesce(text, F.lit("")))


def decode(spark: SparkSession, ids: Column, rank_path: str, pattern: str = SPLIT_PATTERN) -> Column:
    """The raw bytes that packed ids stand for, whether or not they are valid UTF-8; null ids give null."""
    ranks = spark.sparkContext.broadcast(read_ranks(spark, rank_path))

    @F.pandas_udf("binary")
    def unpacked(found: pd.Series) -> pd.Series:
        return found.map(lambda x: _unpacked(x, ranks.value, pattern), na_action="ignore")

    return unpacked(ids)


def round_trip(spark: SparkSession, text: Column, rank_path: str, pattern: str = SPLIT_PATTERN) -> Column:
    """A struct of ``ids`` as ``encode`` gives them and ``decoded``, the bytes ``decode`` makes of them.

    One Python worker does both, which halves the memory that the two would take one after the other.
    """
    ranks = spark.sparkContext.broadcast(read_ranks(spark, rank_path))

    @F.pandas_udf("ids binary, decoded binary")
    def both(texts: pd.Series) -> pd.DataFrame:
        ids = texts.map(lambda t: _packed(t, ranks.value, pattern))
        return pd.DataFrame({"ids": ids, "decoded": ids.map(lambda x: _unpacked(x, ranks.value, pattern))})

    return both(F.coalesce(text, F.lit("")))


def n_tokens(ids: Column) -> Column:
    """How many ids a packed value holds."""
    return (F.octet_length(ids) / 4).cast("long")
