"""Placement of rows on shards through a permutation-filled lookup table.

Every shard orders the slots of a prime-sized table by a permutation of its
own. The shards take turns, each claiming the first slot of its order that is
still free, until the table is full. A row's key hashes to a slot and the slot
names the shard. Shards get equally many slots, and when one leaves or joins,
few rows outside it move.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLOTS = 65_537
SLOTS_PER_SHARD = 100


def _is_prime(n: int) -> bool:
    return n > 1 and all(n % d for d in range(2, int(n**0.5) + 1))


def fill_table(shards: list[str], slots: int = SLOTS) -> list[int]:
    """The shard (its position in ``shards``) that holds each slot.

    ``slots`` must be prime, so that every stride visits all slots, and at
    least 100 times the number of shards, which keeps their shares within about 1 %.
    The table depends on the shards' names and order alone, never on the rows.
    """
    if not shards or len(set(shards)) < len(shards):
        raise ValueError("shards need distinct names, one at least")
    if not _is_prime(slots) or slots < SLOTS_PER_SHARD * len(shards):
        raise ValueError(f"slots must be a prime of {SLOTS_PER_SHARD * len(shards)} or more")
    digests = [hashlib.blake2b(name.encode(), digest_size=16).digest() for name in shards]
    at = [int.from_bytes(d[:8], "little") % slots for d in digests]
    stride = [int.from_bytes(d[8:], "little") % (slots - 1) + 1 for d in digests]
    table = [-1] * slots
    for claim in range(slots):
        shard = claim % len(shards)
        while table[at[shard]] >= 0:
            at[shard] = (at[shard] + stride[shard]) % slots
        table[at[shard]] = shard
    return table


def slot_of(keys: list[str], slots: int = SLOTS) -> Column:
    """The slot of a row; null keys hash like any other value."""
    return F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(slots)).cast("int")


def place(rows: DataFrame, shards: list[str], keys: list[str], slots: int = SLOTS) -> DataFrame:
    """``rows`` with ``slot`` and ``shard``, the name of the shard that each row belongs to.

    Choose keys that name single rows: rows with equal keys share a shard, so a
    key that holds many rows, or is null in many, fills one. Columns of ``rows``
    called ``slot`` or ``shard`` are replaced. The lookup table has ``slots``
    rows whatever the input, so it is broadcast.
    """
    spark = rows.sparkSession
    text = ",".join(map(str, fill_table(shards, slots)))
    table = (spark.range(1).select(F.posexplode(F.split(F.lit(text), ",")).alias("slot", "at"))
             .select("slot", F.get(F.array(*map(F.lit, shards)), F.col("at").cast("int")).alias("shard")))
    placed = rows.drop("shard").withColumn("slot", slot_of(keys, slots))
    return placed.join(F.broadcast(table), "slot", "left").select(*[c for c in placed.columns if c != "slot"], "slot", "shard")


def write_shards(placed: DataFrame, path: str, files_per_shard: int = 8) -> None:
    """Write placed rows to one folder per shard, each in several files written by different tasks."""
    part = F.pmod(F.monotonically_increasing_id(), F.lit(files_per_shard))
    (placed.withColumn("_part", part).repartition("shard", "_part").drop("_part")
     .write.partitionBy("shard").parquet(path))
