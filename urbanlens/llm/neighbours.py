"""Nearest vectors by inner product, with a vantage-point tree per shard.

The largest inner product becomes the smallest distance once every indexed
vector gets one more component that brings all of them to one length. Each
shard builds a tree: a vantage point splits its vectors at the median distance
into an inner and an outer half, again and again. The triangle inequality tells
how near a half can come to a query, and halves that can't beat the worst
neighbour found so far are skipped. The search is exact at factor one. A larger
factor skips more halves and so gives up exactness for speed; it loses most
neighbours where a few vectors are much longer than the others.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHARD_ROWS = 8192
QUERY_ROWS = 1024
BLOCKS_AT_ONCE = 16
LEAF_ROWS = 128
FACTOR = 1.0
_SLACK = 1e-9


@dataclass
class Node:
    """A subtree: its rows if it is a leaf, else the vantage point, the median distance and both halves."""

    rows: np.ndarray
    vantage: np.ndarray | None = None
    median: float = 0.0
    inner: Node | None = None
    outer: Node | None = None


def build_tree(points: np.ndarray, rows: np.ndarray) -> Node:
    """A tree over ``points[rows]``. Rows that no distance tells apart stay together in one leaf."""
    if len(rows) <= LEAF_ROWS:
        return Node(rows)
    vantage = points[rows[np.square(points[rows] - points[rows[0]]).sum(axis=1).argmax()]]
    away = np.sqrt(np.square(points[rows] - vantage).sum(axis=1))
    median = float(np.median(away))
    inside = away <= median
    if inside.all():
        inside = away < median
    if not inside.any():
        return Node(rows)
    return Node(rows, vantage, median, build_tree(points, rows[inside]), build_tree(points, rows[~inside]))


class Search:
    """The nearest ``k`` rows of one shard for many queries at once."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, longest: float, k: int, factor: float):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors, self.k, self.factor = ids[order], vectors[order], k, factor
        rest = np.sqrt(np.maximum(longest**2 - np.square(self.vectors).sum(axis=1), 0))
        self.points = np.column_stack([self.vectors, rest])
        self.longest = longest
        self.tree = build_tree(self.points, np.arange(len(ids)))

    def run(self, ids: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row numbers (-1: none) and scores, best first, ties to the smaller id."""
        self.query_ids, self.queries = ids, queries
        self.lifted = np.column_stack([queries, np.zeros(len(queries))])
        self.found = np.full((len(ids), self.k), -1)
        self.scores = np.full((len(ids), self.k), -np.inf)
        self._visit(self.tree, np.arange(len(ids)))
        return self.found, self.scores

    def _reach(self, active: np.ndarray) -> np.ndarray:
        """How far the worst neighbour found so far is from each query."""
        squares = np.square(self.queries[active]).sum(axis=1) + self.longest**2 - 2 * self.scores[active, -1]
        return np.sqrt(np.maximum(squares, 0)) + _SLACK * (1 + self.longest)

    def _visit(self, node: Node, active: np.ndarray) -> None:
        if not len(active):
            return
        if node.vantage is None:
            for first in range(0, len(node.rows), LEAF_ROWS):
                self._compare(node.rows[first:first + LEAF_ROWS], active)
            return
        beyond = np.sqrt(np.square(self.lifted[active] - node.vantage).sum(axis=1)) - node.median
        for near, far, side in ((node.inner, node.outer, beyond <= 0), (node.outer, node.inner, beyond > 0)):
            self._visit(near, active[side])
            self._visit(far, active[side][self.factor * np.abs(beyond[side]) <= self._reach(active[side])])

    def _compare(self, rows: np.ndarray, active: np.ndarray) -> None:
        # einsum adds every pair's products in the same order, so equal vectors have equal scores
        scores = np.einsum("qd,rd->qr", self.queries[active], self.vectors[rows])
        scores[self.query_ids[active][:, None] == self.ids[rows]] = -np.inf
        better = (scores >= self.scores[active, -1:]).any(axis=1)
        active, scores = active[better], scores[better]
        all_rows = np.concatenate([self.found[active], np.broadcast_to(rows, scores.shape)], axis=1)
        all_scores = np.concatenate([self.scores[active], scores], axis=1)
        all_rows[all_scores == -np.inf] = -1
        best = np.lexsort((np.where(all_rows < 0, len(self.ids), all_rows), -all_scores), axis=1)[:, :self.k]
        self.found[active] = np.take_along_axis(all_rows, best, axis=1)
        self.scores[active] = np.take_along_axis(all_scores, best, axis=1)


def usable(vector: Column) -> Column:
    """Whether a vector can be compared: not null, not all zero, and every component a finite number."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding",
            factor: float = FACTOR, shard_rows: int = SHARD_ROWS, query_rows: int = QUERY_ROWS) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product for each row that ``is_query`` selects.

    Returns ``query_id``, ``rank`` from 1, the neighbour's id and ``score``, the
    inner product in double precision; ties go to the smaller id. A query is
    never its own neighbour. Unusable vectors, and rows without an id, take no
    part; vectors of different lengths aren't compared. Rows that repeat an id
    are all indexed, and take one place each.

    Every shard meets every block of queries, so the work is their product less
    what the trees skip; each shard sends back ``k`` rows for a query. One task
    holds a shard of about ``shard_rows`` vectors and 16 blocks of about
    ``query_rows`` queries, however many there are of either.
    """
    rows = (vectors.where(F.col(id_col).isNotNull() & usable(F.col(vector_col)))
            .withColumn("chosen", F.coalesce(is_query, F.lit(False)))
            .select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"), "chosen")
            .withColumn("size", F.size("vector")))
    totals = rows.agg(F.count("*"), F.max(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)),
                      F.count_if("chosen")).first()
    longest = float(totals[1] or 0) ** 0.5 * (1 + _SLACK)
    shards, blocks = totals[0] // shard_rows + 1, totals[2] // query_rows + 1
    turns = (blocks - 1) // BLOCKS_AT_ONCE
    indexed = (rows.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards)))
               .withColumn("turn", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(turns).cast("long")))))
    asked = (rows.where("chosen").dropDuplicates(["id"]).withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)))
             .groupBy("size", "block").agg(F.collect_list(F.struct("id", "vector")).alias("queries"))
             .withColumn("turn", F.floor(F.col("block") / BLOCKS_AT_ONCE))
             .withColumn("shard", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long")))))

    def search(shard: pd.DataFrame, blocks: pd.DataFrame) -> pd.DataFrame:
        out = [pd.DataFrame({"query_id": [], "id": [], "score": []}).astype({"query_id": "int64", "id": "int64"})]
        if len(shard) and len(blocks):
            index = Search(shard["id"].to_numpy(np.int64), np.stack(shard["vector"]), longest, k, factor)
            for block in blocks["queries"]:
                ids = np.array([q["id"] for q in block], np.int64)
                found, scores = index.run(ids, np.stack([q["vector"] for q in block]))
                at = found >= 0
                out.append(pd.DataFrame({"query_id": np.repeat(ids, at.sum(axis=1)), "id": index.ids[found[at]], "score": scores[at]}))
        return pd.concat(out)

    found = (indexed.select("size", "shard", "turn", "id", "vector").groupBy("size", "shard", "turn")
             .cogroup(asked.select("size", "shard", "turn", "queries").groupBy("size", "shard", "turn"))
             .applyInPandas(search, "query_id long, id long, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id_col), "score"))
