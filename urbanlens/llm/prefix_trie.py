"""The trie of conversation beginnings, with totals over every subtree.

A node is a distinct sequence of first turns. It is named by 128 bits: the
exclusive or of one hash per turn, made of the turn's depth, role and text. Such
names add up along a conversation in any grouping, so no step needs a
conversation in one place.

Totals are rolled up by bands of fixed height. Within a band, a node sends its
own values to its ancestors there and to the node on which the band stands, its
top. The tops form a trie of their own, lower by the height of a band, and are
totalled in the same way. What lies beneath a top is then handed to its
ancestors in the band above. A node is so sent to at most one band's height of
ancestors, and the number of rounds is the logarithm of the depth to that base.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from urbanlens.llm.joins import join_spread
from urbanlens.session import checkpointed

BAND = 32
STRETCH = 1024
IDS_PER_PIECE = 4096
_NODE = ["hi", "lo"]
_TIED = 64


def _zero(name: str) -> Column:
    return F.coalesce(name, F.lit(0).cast("long"))


def _numbered(turns: DataFrame) -> DataFrame:
    """Each turn's depth in its conversation, from 1, with a digest of role and text and the text's size in bytes.

    Turns are ranked by stretches of turn numbers, and the sizes of earlier
    stretches are added, so a very long conversation is sorted by many tasks.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    # the digest stands for the text from here on; a few characters of it settle the order of turns with one number
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), role.alias("role"),
        F.left(text, F.lit(_TIED)).alias("head"),
        F.unhex(F.sha2(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text), 256)).alias("digest"),
        F.octet_length(text).cast("long").alias("size")).withColumn(
        "stretch", F.coalesce(F.expr(f"turn div {STRETCH}"), F.lit(-(1 << 62))))
    order = Window.partitionBy("conv_id", "stretch").orderBy(F.asc_nulls_first("turn"), "role", "head", "digest")
    ranked = checkpointed(rows.select("conv_id", "stretch", "digest", "size", F.row_number().over(order).alias("at")))
    before = Window.partitionBy("conv_id").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (ranked.groupBy("conv_id", "stretch").agg(F.max("at").alias("n"))
               .select("conv_id", "stretch", F.sum("n").over(before).alias("offset")).where("offset > 0"))
    return (ranked.join(offsets, ["conv_id", "stretch"], "left")
            .select("conv_id", (F.col("at") + _zero("offset")).alias("depth"), "digest", "size"))


def _paths(turns: DataFrame) -> DataFrame:
    """The node that each turn leads to, and that node's parent."""
    steps = _numbered(turns).select(
        "conv_id", "depth", "size", F.expr(f"(depth - 1) div {BAND}").alias("band"),
        F.xxhash64("depth", "digest").alias("step_hi"), F.xxhash64("digest", "depth").alias("step_lo"))
    within = Window.partitionBy("conv_id", "band").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy("conv_id").orderBy("band").rowsBetween(Window.unboundedPreceding, -1)
    above = (steps.groupBy("conv_id", "band").agg(F.bit_xor("step_hi").alias("hi"), F.bit_xor("step_lo").alias("lo"))
             .select("conv_id", "band", F.bit_xor("hi").over(before).alias("above_hi"), F.bit_xor("lo").over(before).alias("above_lo"))
             .where("band > 0"))
    return (steps.withColumns({name: F.bit_xor(f"step_{name}").over(within) for name in _NODE})
            .join(above, ["conv_id", "band"], "left")
            .withColumns({name: F.col(name).bitwiseXOR(_zero(f"above_{name}")) for name in _NODE})
            .select("conv_id", "depth", "size", *_NODE,
                    *[F.col(name).bitwiseXOR(F.col(f"step_{name}")).alias(f"parent_{name}") for name in _NODE]))


def subtree_sums(paths: DataFrame, values: DataFrame, names: list[str], band: int = BAND) -> DataFrame:
    """The sums of ``names`` over every node's subtree, the node included.

    ``paths`` holds (conv_id, depth, hi, lo): every node of every path, with the
    root at depth 0. ``values`` holds the nodes' own values; a node without a row there counts as 0.
    """
    sums = [F.sum(name).alias(name) for name in names]
    place = F.struct("depth", *_NODE)
    # a node at a border belongs to the band above it and is also the top of the one below
    bands = F.when(F.col("depth") % band == 0, F.expr(f"array_distinct(array(greatest(depth div {band} - 1, 0), depth div {band}))")
                   ).otherwise(F.array(F.expr(f"(depth - 1) div {band}")))
    chains = (paths.select("conv_id", F.explode(bands).alias("band"), place.alias("place"))
              .groupBy("conv_id", "band").agg(F.sort_array(F.collect_list("place")).alias("chain")))
    own = (paths.where("depth > 0").groupBy(*_NODE).agg(F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"))
           .withColumn("band", F.expr(f"(depth - 1) div {band}")))

    def sent(amounts: DataFrame) -> DataFrame:
        """Values of nodes as each ancestor in their band, themselves included, and the band's top get them."""
        return (own.join(amounts, _NODE).join(chains, ["conv_id", "band"])
                .select("band", F.explode(F.filter("chain", lambda p: p["depth"] <= F.col("depth"))).alias("to"), *names)
                .groupBy("to.hi", "to.lo", (F.col("to.depth") == F.col("band") * band).alias("as_top")).agg(*sums))

    within = checkpointed(sent(values))
    beneath = within.where("as_top").drop("as_top")
    parts = within.where("not as_top").drop("as_top")
    if not paths.where(F.col("depth") > band).isEmpty():
        tops = paths.where(F.col("depth") % band == 0).withColumn("depth", F.expr(f"depth div {band}"))
        beneath = subtree_sums(tops, beneath, names, band)
        parts = parts.unionByName(sent(beneath).where("not as_top").drop("as_top"))
    root = (F.col("hi") == 0) & (F.col("lo") == 0)
    total = beneath.where(root).unionByName(values.where(root).select(*_NODE, *names))
    return checkpointed(parts.unionByName(total).groupBy(*_NODE).agg(*sums))


def _digest_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest per node of its pieces, which arrive in order; only one node's state is held."""
    node, state = None, None

    def row() -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([{"hi": node[0], "lo": node[1], "ends_sha256": state.hexdigest()}])

    for batch in batches:
        done = []
        for hi, lo, ids in zip(*(batch.column(name).to_pylist() for name in ("hi", "lo", "ids"))):
            if (hi, lo) == node:
                state.update(b"," + ids.encode())
                continue
            if node is not None:
                done.append(row())
            node, state = (hi, lo), hashlib.sha256(ids.encode())
        if done:
            yield from pa.Table.from_batches(done).combine_chunks().to_batches()
    if node is not None:
        yield row()


def _ends(paths: DataFrame) -> DataFrame:
    """Per node, a digest of the ids of the conversations that end there, in order of number."""
    last = (paths.groupBy("conv_id").agg(F.max(F.struct("depth", *_NODE)).alias("last"))
            .select("conv_id", "last.hi", "last.lo", F.floor(F.col("conv_id") / IDS_PER_PIECE).alias("piece")))
    pieces = last.groupBy(*_NODE, "piece").agg(F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids"))
    return (pieces.repartition(*_NODE).sortWithinPartitions(*_NODE, "piece").select(*_NODE, "ids")
            .mapInArrow(_digest_pieces, "hi long, lo long, ends_sha256 string"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of the conversations in ``turns`` (conv_id, turn, role, text).

    Turns are ordered by ``turn``, null first, and then by role and text; a null role or text counts as
    empty, and repeated rows are turns of their own. ``conversations`` may name further conversations by
    ``conv_id``, which have no turns. Rows without a conv_id are left out, and other columns aren't looked at.
    Without any conversation there is no row.

    Returns ``conv_id``, the smallest conversation with that beginning; ``depth``, its turns;
    ``parent_conv_id``, the same of the beginning shorter by a turn; ``n_convs``, conversations with it;
    ``n_children``; ``n_leaves``, childless nodes in the subtree; ``saved_tokens``, the bytes of text that storing
    each turn of the subtree once saves; and ``ends_sha256``, a digest of the ids of conversations that end there.
    """
    ids = turns.select("conv_id")
    if conversations is not None:
        ids = ids.unionByName(conversations.select("conv_id"))
    zero = F.lit(0).cast("long")
    roots = ids.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id")).distinct().select(
        "conv_id", zero.alias("depth"), zero.alias("size"), zero.alias("hi"), zero.alias("lo"),
        F.lit(None).cast("long").alias("parent_hi"), F.lit(None).cast("long").alias("parent_lo"))
    paths = checkpointed(_paths(turns).unionByName(roots))

    nodes = paths.groupBy(*_NODE).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"),
        *[F.first(name).alias(name) for name in ("depth", "size", "parent_hi", "parent_lo")])
    children = nodes.groupBy("parent_hi", "parent_lo").agg(F.count("*").alias("n_children")).toDF(*_NODE, "n_children")
    nodes = checkpointed(nodes.join(children, _NODE, "left").withColumn("n_children", _zero("n_children")))
    own = nodes.select(*_NODE, (F.col("n_children") == 0).cast("long").alias("n_leaves"),
                       ((F.col("n_convs") - 1) * F.col("size")).alias("saved_tokens"))
    totals = subtree_sums(paths, own, ["n_leaves", "saved_tokens"])
    parents = nodes.select(*[F.col(name).alias(f"parent_{name}") for name in _NODE], F.col("conv_id").alias("parent_conv_id"))
    return (join_spread(nodes, parents, ["parent_hi", "parent_lo"], _NODE)
            .join(totals, _NODE).join(_ends(paths), _NODE, "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256")))
