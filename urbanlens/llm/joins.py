"""A join for keys that may hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOT_SHARE = 1000


def join_spread(rows: DataFrame, table: DataFrame, keys: list[str], by: list[str], hot_share: int = HOT_SHARE) -> DataFrame:
    """``rows`` left-joined with ``table``, which holds each key once at most.

    A key that holds over one ``hot_share``-th of all rows is split into parts
    by a hash of the columns ``by``, and its row of ``table`` is repeated for each
    part. There are fewer than ``hot_share`` such keys, so their list is safe to
    broadcast. ``rows`` is read twice; write it out first if it is costly. Null keys match nothing.
    """
    sizes = rows.where(" and ".join(f"`{k}` is not null" for k in keys)).groupBy(*keys).agg(F.count("*").alias("_n"))
    limit = rows.count() // hot_share + 1
    hot = F.broadcast(sizes.where(F.col("_n") > limit).select(*keys, F.ceil(F.col("_n") / limit).cast("int").alias("_parts")))
    parts = F.coalesce("_parts", F.lit(1))
    left = rows.join(hot, keys, "left").withColumn("_part", F.pmod(F.xxhash64(*by), parts).cast("int")).drop("_parts")
    right = table.join(hot, keys, "left").withColumn("_part", F.explode(F.sequence(F.lit(0), parts - 1))).drop("_parts")
    return left.join(right, [*keys, "_part"], "left").drop("_part")
