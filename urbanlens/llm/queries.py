"""The corpus operators applied to whole tables: each job takes (spark, folder of tables)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanlens.llm import byte_bpe, language, personal_data
from urbanlens.llm.decontamination import leaks
from urbanlens.llm.lexical_search import best_matches
from urbanlens.llm.near_duplicates import near_duplicates
from urbanlens.llm.neighbours import nearest
from urbanlens.llm.quality import quality_scores
from urbanlens.llm.repeated_passages import without_repeated_passages
from urbanlens.llm.sharding import place
from urbanlens.llm.token_counts import token_counts
from urbanlens.session import run_dir

TOKEN_LIMIT = 1024
N_SHARDS = 64
GOOD_SCORE = 0.3


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A file of the tokenizer folder that the environment names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _fold(id_col: str, folds: int) -> Column:
    """The fold of a document, from its id's checksum; null ids have none."""
    return F.crc32(F.col(id_col).cast("string")) % folds


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, with the place it takes in them."""
    return leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 1,024 tokens.

    Every run starts a cache of its own; pass ``token_counts`` a lasting folder to keep counts between runs.
    """
    cache = f"{run_dir(spark, 'token-counts')}/cache"
    # the size is taken before the counts are joined, which then moves digests and not texts
    docs = _table(spark, folder, "documents").select(
        "doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    counted = token_counts(docs, tokenizer_file("byte_bpe_50k.json"), cache)
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))


def unrepeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of every document without passages of 20 words that occur earlier, as a digest."""
    return without_repeated_passages(_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors for every twentieth vector, among all."""
    return nearest(_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document; a quarter of them is never learned from."""
    docs = _table(spark, folder, "documents")
    fold = _fold("doc_id", 4)
    model = language.learn_languages(docs.where(fold != 2).select(F.col("lang").alias("language"), "text"))
    return (docs.select("doc_id", F.coalesce(fold == 2, F.lit(False)).alias("held_out"), language.identify(docs, model).alias("found"))
            .select("doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score"))


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded to token ids and decoded again, with digests of both."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    ids = F.col("found.ids")
    return (_table(spark, folder, "documents").select("doc_id", byte_bpe.round_trip(spark, F.col("text"), ranks).alias("found"))
            .select("doc_id", byte_bpe.n_tokens(ids).alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"),
                    F.sha2("found.decoded", 256).alias("decoded_sha256")))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The slot and shard, one of 64, of every document."""
    shards = [f"shard-{k:03d}" for k in range(N_SHARDS)]
    return place(_table(spark, folder, "documents").select("doc_id", "source"), shards, ["doc_id"])


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of the personal data in every document.

    The counts and ``base_sha256`` are of what fixed patterns find; ``spans`` also has what contexts reveal.
    """
    found = personal_data.personal_data(_table(spark, folder, "documents"))
    return found.select("doc_id", *[_count(kind).alias(f"n_{kind}") for kind in personal_data.KINDS],
                        F.sha2(_listed("strict"), 256).alias("base_sha256"), _listed("spans").alias("spans"))


def _count(kind: str) -> Column:
    return F.size(F.filter("strict", lambda s: s["kind"] == kind)).cast("long")


def _listed(spans: str) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates of every document, and which document of each group is kept."""
    return near_duplicates(_table(spark, folder, "documents")).drop("group")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document; a fifth of the labels is never learned from."""
    scores = quality_scores(_table(spark, folder, "documents"), _table(spark, folder, "labels"), _fold("doc_id", 5) != 0)
    return scores.select("doc_id", F.coalesce(_fold("doc_id", 5) == 0, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 documents that match each benchmark item best by their words."""
    return best_matches(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
