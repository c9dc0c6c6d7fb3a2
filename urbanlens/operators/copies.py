"""Counting the copies of whole rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROWS_PER_TASK = 250_000


def count_copies(rows: DataFrame, columns: Sequence[str], rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Each distinct row of ``columns``, nulls counting as equal, with its number of ``copies``.

    Most rows are distinct, so a task that groups them holds nearly all it reads. The number of
    tasks therefore follows the number of rows. Copies are first counted by the part of the
    input they come from, so that a row with very many copies is spread over several tasks.
    """
    tasks = rows.count() // rows_per_task + 1
    parts = (rows.select(*columns, F.spark_partition_id().alias("_part")).repartition(tasks, *columns, "_part")
             .groupBy(*columns, "_part").agg(F.count(F.lit(1)).alias("_n")))
    return parts.repartition(tasks, *columns).groupBy(*columns).agg(F.sum("_n").alias("copies"))
