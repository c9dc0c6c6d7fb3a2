"""Block bootstrap as weights over per-block sufficient statistics.

A replicate draws K of a group's K blocks (quarters) with replacement. No
rows are copied: a replicate is the weighted total of its blocks' sums, which
gives the same ridge fit as refitting on the copied rows. Draws are hashed
from (seed, group, replicate, draw) so they do not depend on partitioning,
task order or retries. The work is groups x replicates x K, whatever the row
count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def number_blocks(df: DataFrame, by: Sequence[str], block: str) -> DataFrame:
    """Distinct (by..., block) with a 0-based block index in sorted order and the
    group's block count K."""
    blocks = df.select(*by, block).distinct()
    w = Window.partitionBy(*by).orderBy(block)
    return (blocks.withColumn("block_index", F.row_number().over(w) - 1)
            .withColumn("blocks", F.count(F.lit(1)).over(Window.partitionBy(*by))))


def block_weights(numbered: DataFrame, by: Sequence[str], replicates: int = 300, seed: int = 23) -> DataFrame:
    """(by..., replicate, block_index, weight): times each block is drawn.

    Draw j of replicate r is the first eight hex digits of
    md5('seed|group|r|j') modulo K. Weights of a replicate sum to K.
    """
    groups = numbered.select(*by, "blocks").distinct()
    draws = groups.select(
        *by, "blocks", F.explode(F.sequence(F.lit(0), F.lit(replicates - 1))).alias("replicate"))
    draws = draws.select(*by, "blocks", "replicate",
                         F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("draw"))
    ident = F.concat_ws("|", F.lit(str(seed)), *[F.col(c).cast("string") for c in by],
                        F.col("replicate").cast("string"), F.col("draw").cast("string"))
    pick = F.pmod(F.conv(F.substring(F.md5(ident), 1, 8), 16, 10).cast("long"), F.col("blocks").cast("long"))
    return (draws.select(*by, "replicate", pick.cast("int").alias("block_index"))
            .groupBy(*by, "replicate", "block_index").agg(F.count(F.lit(1)).alias("weight")))


def replicate_sums(block_sums: DataFrame, weights: DataFrame, by: Sequence[str],
                   sum_cols: Sequence[str]) -> DataFrame:
    """Weighted totals of per-block sums per (by..., replicate)."""
    j = weights.join(block_sums, [*by, "block_index"])
    return j.groupBy(*by, "replicate").agg(
        *[F.sum(F.col("weight") * F.col(c)).alias(c) for c in sum_cols])
