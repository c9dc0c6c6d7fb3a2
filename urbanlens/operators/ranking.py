"""Dense 1..n numbering of a whole table in a given order, without a
single-partition window.

The table is sorted by a range-partitioned global sort; each row's id then
encodes its partition and its position inside it. Per-partition row counts
(one small row per partition) give each partition's offset, broadcast back to
the rows. The sorted table is checkpointed first so the counts and the rows
come from the same execution.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from urbanlens.session import shared_root

_POSITION_BITS = 33


def global_rank(df: DataFrame, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Add ``name`` = 1..n following ``order``, which must be a total order."""
    shared_root(df.sparkSession)
    ids = df.orderBy(*order).withColumn("_id", F.monotonically_increasing_id()).checkpoint(eager=True)
    ids = ids.withColumn("_part", F.shiftright("_id", _POSITION_BITS)).withColumn(
        "_pos", F.col("_id") - F.shiftleft(F.col("_part"), _POSITION_BITS))
    counts = ids.groupBy("_part").agg(F.count(F.lit(1)).alias("_c"))
    # One row per partition: a tiny table, so the running sum runs in one task.
    offsets = counts.select("_part", (F.sum("_c").over(
        Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"))
    out = ids.join(F.broadcast(offsets), "_part")
    rank = (F.coalesce(F.col("_off"), F.lit(0)) + F.col("_pos") + 1).cast("int")
    return out.withColumn(name, rank).drop("_id", "_part", "_pos", "_off")
