"""Incremental maintenance of keyed tables from arriving files.

The counts and sums per key are a streaming aggregation: Structured Streaming
keeps them in its state and, with the progress over the files, in the job's
checkpoint. Each micro-batch gives the new totals of the keys it changed. Under its own
folder, a job keeps

* ``checkpoint/`` - that progress and state;
* ``totals/<name>/`` - the changed totals of every batch, appended in one
  folder per calendar year; the last one of a key counts. Totals are whole, not differences,
  so a batch that is run again after a stop changes nothing;
* ``tables/<name>/`` - the maintained result, one folder per year. After a
  batch, the years it touched are worked out from their totals and written with
  dynamic partition overwrite, which replaces exactly those years.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from urbanlens.sources import tables

FOLDER = "year"
_YEAR_FOLDER = re.compile(r"/year=([^/]+)/")
_BATCH = "batch_id"


def totals_path(state_dir: str, name: str) -> str:
    return os.path.join(state_dir, "totals", name)


def table_path(state_dir: str, name: str) -> str:
    return os.path.join(state_dir, "tables", name)


def by_partition(df: DataFrame, *cols: str) -> DataFrame:
    """Group rows by the folder columns before a partitioned write.

    Each folder is then written by few tasks instead of every task writing a
    small file into every folder; the rebalance hint lets adaptive execution
    split a folder holding far more rows than the rest.
    """
    return df.hint("rebalance", *cols)


def with_folder(df: DataFrame, key: str = "month") -> DataFrame:
    """Add the year folder column of a month column."""
    return df.withColumn(FOLDER, F.year(key).cast("int"))


def append_totals(changed: DataFrame, state_dir: str, name: str, batch_id: int, key: str = "month") -> list[int]:
    """Append the totals that a micro-batch changed; returns the years they are of."""
    seen = Observation()
    rows = with_folder(changed, key).withColumn(_BATCH, F.lit(batch_id)).observe(seen, F.collect_set(FOLDER).alias("years"))
    by_partition(rows, FOLDER).write.mode("append").partitionBy(FOLDER).parquet(totals_path(state_dir, name))
    return sorted(seen.get["years"])


def latest_totals(spark: SparkSession, state_dir: str, name: str, keys: Sequence[str], years: list[int]) -> DataFrame:
    """The current totals of every key in the given years; the filter on years skips all other folders."""
    rows = spark.read.parquet(totals_path(state_dir, name)).where(F.col(FOLDER).isin(years)).drop(FOLDER)
    values = [c for c in rows.columns if c not in (*keys, _BATCH)]
    last = rows.groupBy(*keys).agg(F.max(F.struct(_BATCH, *values)).alias("last"))
    return last.select(*keys, *[f"last.{c}" for c in values])


def written_years(spark: SparkSession, path: str) -> list[int]:
    """The year folders under ``path``, read from its file listing.

    One write touches at most one folder per calendar year, so the list is
    short whatever the row count; it becomes a partition filter that skips
    every other year's files.
    """
    df = read_if_present(spark, path)
    if df is None:
        return []
    found = {m.group(1) for f in df.inputFiles() if (m := _YEAR_FOLDER.search(f))}
    return sorted(int(y) for y in found if y.isdigit())


def overwrite_years(df: DataFrame, state_dir: str, name: str, key: str = "month") -> None:
    """Replace exactly the year folders present in ``df``."""
    (by_partition(with_folder(df, key), FOLDER).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(FOLDER).parquet(table_path(state_dir, name)))


def read_table(spark: SparkSession, state_dir: str, name: str, schema: str) -> DataFrame:
    """The maintained table with the columns and types of ``schema``; empty before any write."""
    empty = spark.createDataFrame([], schema)
    df = read_if_present(spark, table_path(state_dir, name))
    return empty if df is None else df.select(*[F.col(f.name).cast(f.dataType) for f in empty.schema])


def run_available(totals: DataFrame, state_dir: str, handle: Callable[[DataFrame, int], None]) -> None:
    """Process every file available now in micro-batches, then stop; ``handle`` gets the totals each one changed.

    Progress lives in the checkpoint, so calling this again later picks up
    only files that arrived since.
    """
    (totals.writeStream.outputMode("update").foreachBatch(handle)
     .option("checkpointLocation", os.path.join(state_dir, "checkpoint"))
     .trigger(availableNow=True).start().awaitTermination())


def read_if_present(spark: SparkSession, path: str) -> DataFrame | None:
    """The parquet table at ``path``, or None when nothing has been written there."""
    return tables.read_if_present(lambda: spark.read.parquet(path))
