"""A corpus from raw documents to token ids, in stages that are written and read again.

Each stage takes (spark, docs, folder of tables) and works on all that the one
before it kept. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanlens.llm import byte_bpe, language
from urbanlens.llm.decontamination import is_contaminated
from urbanlens.llm.near_duplicates import without_near_duplicates
from urbanlens.llm.personal_data import redacted
from urbanlens.llm.queries import tokenizer_file
from urbanlens.session import run_dir


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose language can't be told, having no letter, fill in languages that aren't stated and correct wrong ones."""
    return language.with_checked_languages(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return without_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return docs.where(~is_contaminated(F.col("text"), spark.read.parquet(f"{folder}/benchmark.parquet")))


def redact_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by its kind."""
    return redacted(docs).withColumn("n_chars", F.char_length("text").cast("long"))


def encode_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode texts to token ids; ``intact`` says whether decoding them gives the text again."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    ids = F.col("found.ids")
    return (docs.select("doc_id", "lang", "source", F.coalesce("text", F.lit("")).cast("binary").alias("text"),
                        byte_bpe.round_trip(spark, F.col("text"), ranks).alias("found"))
            .select("doc_id", "lang", "source", byte_bpe.n_tokens(ids).alias("n_tokens"), ids.alias("token_ids"),
                    (F.col("found.decoded") == F.col("text")).alias("intact")))


STAGES = [
    ("language", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("personal_data", redact_personal_data),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each result is written to the shared folder and read again."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    out = run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{out}/{name}")
        docs = spark.read.parquet(f"{out}/{name}")
    return docs
