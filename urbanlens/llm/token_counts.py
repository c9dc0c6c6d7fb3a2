"""Token counts kept in a cache of content digests.

Texts are joined by digest, together with a digest of the tokenizer file, to
counts stored earlier. Only distinct texts without a count are encoded, and
their counts are appended. The cache is a folder of Parquet files that only
ever grows; another tokenizer file has another digest and so its own counts.
"""

from __future__ import annotations

import hashlib
import os
import re
from functools import cache

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanlens.llm.words import WHITE_SPACE

CACHE_SCHEMA = "tokenizer string, digest binary, n_tokens long"
LARGEST_TOKENIZER_FILE = 64 << 20
REMEMBERED = 1 << 19
_CHUNK = re.compile(f"[{WHITE_SPACE}]*[^{WHITE_SPACE}]+|[{WHITE_SPACE}]+")


def content_digest(text: Column) -> Column:
    """Names the text that a tokenizer gets: null counts as empty, and nothing else may change a count."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


@cache
def _tokenizer(content: bytes):
    """A tokenizer, and whether its texts may be cut before white space without changing the tokens."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer, pre_tokenizers

    tokenizer = Tokenizer.from_str(content.decode())
    tokenizer.no_truncation()
    tokenizer.no_padding()
    plain = all(not (t.lstrip or t.rstrip or _CHUNK.fullmatch(t.content) is None)
                for t in tokenizer.get_added_tokens_decoder().values())
    splits = isinstance(tokenizer.pre_tokenizer, pre_tokenizers.ByteLevel) and tokenizer.pre_tokenizer.use_regex
    apart = plain and splits and tokenizer.normalizer is None and not tokenizer.pre_tokenizer.add_prefix_space
    return tokenizer, apart, {}


def count_texts(texts: list[str], content: bytes) -> list[int]:
    """Tokens per text, without added ones.

    Where a tokenizer never joins a word to the white space behind it, each
    distinct word is encoded once and remembered, up to a bounded number.
    """
    tokenizer, apart, known = _tokenizer(content)
    encode = lambda parts: [len(e.ids) for e in tokenizer.encode_batch_fast(parts, add_special_tokens=False)]
    if not apart:
        return encode(texts)
    counts = []
    for text in texts:
        words = _CHUNK.findall(text)
        new = [w for w in set(words) if w not in known]
        if new:
            if len(known) + len(new) > REMEMBERED:
                known.clear()
                new = list(set(words))
            known.update(zip(new, encode(new)))
        counts.append(sum(map(known.__getitem__, words)))
    return counts


def read_cache(spark: SparkSession, path: str) -> DataFrame:
    """The stored counts; none if nothing has been stored there."""
    try:
        return spark.read.schema(CACHE_SCHEMA).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], CACHE_SCHEMA)


def token_counts(docs: DataFrame, tokenizer_path: str, cache_path: str, text_col: str = "text") -> DataFrame:
    """``docs`` with ``n_tokens``, the tokens of each whole text, counted at most once per distinct text.

    Null and empty texts have 0 tokens. Columns of ``docs`` other than one
    called ``n_tokens`` are kept. The file at ``tokenizer_path`` is one of the
    tokenizers library; strings of special tokens inside a text are handled as that library does.
    """
    spark = docs.sparkSession
    files = spark.read.format("binaryFile").load(tokenizer_path)
    if files.agg(F.max("length")).first()[0] > LARGEST_TOKENIZER_FILE:
        raise ValueError(f"{tokenizer_path} is too large for a tokenizer")
    content = spark.sparkContext.broadcast(bytes(files.select("content").first()[0]))
    version = hashlib.sha256(content.value).hexdigest()

    @F.pandas_udf("long")
    def counted(texts: pd.Series) -> pd.Series:
        return pd.Series(count_texts(texts.tolist(), content.value), dtype="int64")

    stored = read_cache(spark, cache_path).where(F.col("tokenizer") == version).select("digest")
    texts = docs.select(content_digest(F.col(text_col)).alias("digest"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    misses = texts.groupBy("digest").agg(F.first("text").alias("text")).join(stored, "digest", "left_anti")
    (misses.select(F.lit(version).alias("tokenizer"), "digest", counted("text").alias("n_tokens"))
     .write.mode("append").parquet(cache_path))

    # two runs that miss the same text at once may both store it
    counts = (read_cache(spark, cache_path).where(F.col("tokenizer") == version)
              .groupBy("digest").agg(F.first("n_tokens").alias("n_tokens")))
    key = "_digest"
    while key in docs.columns:
        key += "_"
    kept = docs.drop("n_tokens").withColumn(key, content_digest(F.col(text_col)))
    return kept.join(counts.withColumnRenamed("digest", key), key, "left").drop(key)
