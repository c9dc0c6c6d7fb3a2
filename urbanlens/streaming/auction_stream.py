"""Consolidated auction rounds kept current as raw rows arrive.

Consolidation is additive per (month, round, class): quota, successful and
received bids, and premium x quota over rows with both present are sums, and
the weighted premium is their ratio. So the stream keeps these sums per key, and
the years a batch touched are consolidated from the sums of those years.

Two ways in: a file stream with a checkpoint (``run_rounds_stream``), and an
explicit merge of a published batch of raw rows into a stored table
(``merge_batch``) that keeps the raw rows per key and a ledger of merged
batches, so merging the same batch twice changes nothing.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanlens.functions.numbers import to_number
from urbanlens.functions.periods import parse_year_month
from urbanlens.operators import auction as A
from urbanlens.session import run_dir
from urbanlens.sources.tables import AUCTION_RESULTS, read_table, stream_feed, table_path as feed_path
from urbanlens.streaming import incremental as I

ROUND_SCHEMA = ("month date, bidding_no long, vehicle_class string, quota double, bids_success double, "
                "bids_received double, premium double")


def partial_sums(raw: DataFrame) -> DataFrame:
    """Per key of valid rows: the additive sums consolidation needs (nulls add 0)."""
    df = raw.where(A.valid_rows(raw)).select(
        parse_year_month("month").alias("month"), "bidding_no", "vehicle_class",
        *[to_number(c).alias(c) for c in A.NUMERIC])
    return df.groupBy(*A.KEYS).agg(
        F.coalesce(F.sum("quota"), F.lit(0.0)).alias("quota"),
        F.coalesce(F.sum("bids_success"), F.lit(0.0)).alias("bids_success"),
        F.coalesce(F.sum("bids_received"), F.lit(0.0)).alias("bids_received"),
        F.coalesce(F.sum(F.col("premium") * F.col("quota")), F.lit(0.0)).alias("_pq"))


def rounds_from_sums(sums: DataFrame) -> DataFrame:
    """Consolidated rounds from the sums of each key."""
    return sums.select(*A.KEYS, "quota", "bids_success", "bids_received",
                       F.when(F.col("quota") != 0, F.col("_pq") / F.col("quota")).alias("premium"))


def rounds_handler(state_dir: str):
    """foreachBatch handler keeping the consolidated round table current."""

    def handle(changed: DataFrame, batch_id: int) -> None:
        years = I.append_totals(changed, state_dir, "round_sums", batch_id)
        if years:
            sums = I.latest_totals(changed.sparkSession, state_dir, "round_sums", A.KEYS, years)
            I.overwrite_years(rounds_from_sums(sums), state_dir, "rounds")

    return handle


def run_rounds_stream(spark: SparkSession, raw_path: str, state_dir: str, max_files: int | None = None) -> DataFrame:
    """Consolidate every raw auction file available now; return the round table."""
    stream = partial_sums(stream_feed(spark, raw_path, AUCTION_RESULTS, max_files))
    I.run_available(stream, state_dir, rounds_handler(state_dir))
    return I.read_table(spark, state_dir, "rounds", ROUND_SCHEMA)


def stream_auction_rounds(spark: SparkSession, root: str) -> DataFrame:
    """Consolidated rounds maintained over the raw auction stream."""
    return run_rounds_stream(spark, feed_path(spark, root, "auction_results"), run_dir(spark, "stream_auction_rounds"))


def merged_batches(spark: SparkSession, store_dir: str) -> DataFrame | None:
    return I.read_if_present(spark, os.path.join(store_dir, "ledger"))


def batch_folder(batch_id: str) -> str:
    """A folder name for a batch whose id may hold any characters; letters first, so that it stays text."""
    return "batch-" + hashlib.sha256(batch_id.encode()).hexdigest()


def merge_batch(spark: SparkSession, raw: DataFrame, store_dir: str, batch_id: str) -> bool:
    """Upsert a batch of raw auction rows into the stored round table.

    Raw rows are kept per batch and year; the years the batch touches are
    re-consolidated from all kept rows of those years and replaced in the
    round table; the batch id is then recorded. A batch already recorded is
    skipped. The id is the publisher's: batches of equal rows are different
    batches, as the feed does hold repeated rows.
    Returns whether the batch was merged.
    """
    ledger = merged_batches(spark, store_dir)
    if ledger is not None and ledger.where(F.col("batch_id") == batch_id).limit(1).count() > 0:
        return False
    raw_dir = os.path.join(store_dir, "raw")
    kept = raw.where(A.valid_rows(raw)).withColumn(I.FOLDER, F.year(parse_year_month("month")).cast("int"))
    (I.by_partition(kept.withColumn("batch_key", F.lit(batch_folder(batch_id))), I.FOLDER).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch_key", I.FOLDER).parquet(raw_dir))
    years = I.written_years(spark, os.path.join(raw_dir, f"batch_key={batch_folder(batch_id)}"))
    if years:
        stored = spark.read.parquet(raw_dir)
        rows = stored.where(F.col(I.FOLDER).cast("int").isin(years)).drop("batch_key", I.FOLDER)
        I.overwrite_years(A.consolidate_rounds(rows, classes=None), store_dir, "rounds")
    spark.createDataFrame([(batch_id,)], "batch_id string").write.mode("append").parquet(
        os.path.join(store_dir, "ledger"))
    return True


def stored_rounds(spark: SparkSession, store_dir: str) -> DataFrame:
    """The stored consolidated round table."""
    return I.read_table(spark, store_dir, "rounds", ROUND_SCHEMA)


def auction_rounds_merge(spark: SparkSession, root: str) -> DataFrame:
    """The round table after merging the published raw feed as one batch."""
    store = run_dir(spark, "auction_rounds_merge")
    merge_batch(spark, read_table(spark, root, "auction_results"), store, "auction_results")
    return stored_rounds(spark, store)
