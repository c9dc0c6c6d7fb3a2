"""The documents that match a set of query texts best by their words, exactly.

Terms are runs of letters and digits, lower-cased in A-Z; every character beyond
ASCII counts as a letter. A document's score for a query is an inner product: of the weights of the
query's terms, higher for rare ones, and of the document's values for these
terms, which saturate with repetition and fall with its length. All of these are whole numbers.

Documents become sparse vectors over the queries' terms. Each task files its
vectors, a few thousand at a time, in a ball tree: every node knows the centroid and the
radius of its documents. By the Cauchy-Schwarz inequality no document of a node scores more
than its centroid plus radius times the query's length. That bound is rounded
up, nodes are visited best bound first, and the search ends at the first bound below the
k-th best score so far. At leaves, scores are computed in whole numbers, so the result is exact.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from urbanlens.llm.words import cut_texts, slices, split_words, text_buffer
from urbanlens.session import checkpointed

SLICE_BYTES = 1 << 21
QUERY_TERMS = 1 << 15
TREE_DOCS = 4096
LEAF_DOCS = 64
_SLACK = 1e-9

BETWEEN_TERMS = np.zeros(256, bool)
BETWEEN_TERMS[:128] = [not chr(c).isalnum() for c in range(128)]


def term_counts(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The terms of whole texts: pairs of text numbers and term hashes, in pieces of bounded size."""
    data, offsets = text_buffer(texts)
    parts, owner = cut_texts(data, offsets, SLICE_BYTES, BETWEEN_TERMS)
    for first, last in slices(parts, SLICE_BYTES):
        words = split_words(data, parts[first:last + 1], lower=True, apart=BETWEEN_TERMS)
        yield np.repeat(owner[first:last], np.diff(words.first)), words.hash


def _query_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        owner, terms = (np.concatenate(a) for a in zip(*term_counts(batch.column("text")), (np.empty(0, int), np.empty(0, np.uint64))))
        found = [np.unique(terms[owner == k]).view(np.int64) for k in range(len(batch))]
        yield pa.RecordBatch.from_arrays([batch.column("query"), pa.array(found, pa.list_(pa.int64()))], names=["query", "terms"])


def _vectors(known: np.ndarray):
    """Per document, its number of terms and how often it has each of the sorted hashes ``known``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_terms, pairs, times = np.zeros(len(batch), np.int64), [np.empty(0, np.int64)], [np.empty(0, np.int64)]
            for owner, terms in term_counts(batch.column("text")):
                n_terms += np.bincount(owner, minlength=len(batch))
                at = np.minimum(np.searchsorted(known, terms), len(known) - 1)
                hit = known[at] == terms
                pair, n = np.unique(owner[hit] * len(known) + at[hit], return_counts=True)
                pairs.append(pair)
                times.append(n)
            pair, own = np.unique(np.concatenate(pairs), return_inverse=True)
            sums = np.zeros(len(pair), np.int64)
            np.add.at(sums, own, np.concatenate(times))
            ends = np.searchsorted(pair, np.arange(len(batch) + 1) * len(known)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(n_terms), pa.ListArray.from_arrays(ends, pa.array((pair % len(known)).astype(np.int32))),
                 pa.ListArray.from_arrays(ends, pa.array(sums))],
                names=["id", "n_terms", "terms", "times"])
    return run


class Vectors:
    """Sparse vectors: the entries of vector k lie at ``ends[k]`` to ``ends[k + 1]``."""

    def __init__(self, ends: np.ndarray, terms: np.ndarray, values: np.ndarray, width: int):
        self.ends, self.terms, self.values, self.width = ends, terms, values, width
        self.norms = self._sums(values.astype(float) ** 2)

    def _sums(self, parts: np.ndarray) -> np.ndarray:
        return np.diff(np.append(0.0, np.cumsum(parts))[self.ends])

    def take(self, which: np.ndarray) -> Vectors:
        sizes = np.diff(self.ends)[which]
        ends = np.append(0, np.cumsum(sizes))
        at = np.arange(ends[-1]) + np.repeat(self.ends[which] - ends[:-1], sizes)
        return Vectors(ends, self.terms[at], self.values[at], self.width)

    def dense(self, k: int) -> np.ndarray:
        row = np.zeros(self.width)
        row[self.terms[self.ends[k]:self.ends[k + 1]]] = self.values[self.ends[k]:self.ends[k + 1]]
        return row

    def distances(self, point: np.ndarray) -> np.ndarray:
        """Squared distances to a point, never below the true ones."""
        norm = point @ point
        near = self.norms + norm - 2 * self._sums(self.values * point[self.terms])
        return np.maximum(near, 0) + _SLACK * (self.norms + norm + self.norms.sum() * _SLACK)


class BallTree:
    """Documents in nested balls; ``children`` is empty for a leaf."""

    def __init__(self, vectors: Vectors, ids: np.ndarray):
        self.centroids, self.radii, self.children, self.leaves = [], [], [], {}
        self._add(vectors, ids)

    def _add(self, vectors: Vectors, ids: np.ndarray) -> int:
        node = len(self.radii)
        centroid = np.bincount(vectors.terms, vectors.values, vectors.width) / len(ids)
        apart = vectors.distances(centroid)
        self.centroids.append(centroid)
        self.radii.append(math.sqrt(apart.max()))
        self.children.append(())
        if len(ids) <= LEAF_DOCS:
            self.leaves[node] = vectors, ids
            return node
        # the halves nearer to and farther from a document that lies far out; copies stay together
        order = np.argsort(vectors.distances(vectors.dense(int(apart.argmax()))), kind="stable")
        self.children[node] = tuple(self._add(vectors.take(half), ids[half]) for half in np.array_split(order, 2))
        return node

    def scores(self, leaf: int, terms: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Exact scores of a leaf's documents."""
        found = self.leaves[leaf]
        if isinstance(found[0], Vectors):
            vectors, ids = found
            own, at = np.unique(vectors.terms, return_inverse=True)
            table = np.zeros((len(own) + 1, len(ids)), np.int64)
            table[at, np.repeat(np.arange(len(ids)), np.diff(vectors.ends))] = vectors.values
            place = np.full(vectors.width, len(own), np.int32)
            place[own] = np.arange(len(own))
            found = self.leaves[leaf] = (place, table), ids
        (place, table), ids = found
        return weights @ table[place[terms]], ids


class Queries:
    """Queries as sparse vectors, and the best documents for each so far."""

    def __init__(self, terms: list[np.ndarray], weights: np.ndarray, k: int):
        self.terms, self.weights, self.k = terms, [weights[t] for t in terms], k
        self.lengths = np.array([math.sqrt(float((w.astype(float) ** 2).sum())) for w in self.weights])
        self.flat, self.flat_weights = np.concatenate(terms), np.concatenate(self.weights).astype(float)
        self.starts = np.cumsum([0, *map(len, terms[:-1])])
        self.best = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(terms)

    def search(self, tree: BallTree) -> int:
        """Take a tree's documents into account; returns how many leaves were looked at."""
        bounds = np.stack([np.add.reduceat(self.flat_weights * centroid[self.flat], self.starts) + self.lengths * radius
                           for centroid, radius in zip(tree.centroids, tree.radii)]) * (1 + _SLACK) + 1
        looked = 0
        for q, (terms, weights) in enumerate(zip(self.terms, self.weights)):
            scores, ids = self.best[q]
            nodes = [(-bounds[0, q], 0)]
            while nodes:
                bound, node = heapq.heappop(nodes)
                least = scores[-1] if len(scores) == self.k else 1
                if -bound < least:
                    break
                for child in tree.children[node]:
                    heapq.heappush(nodes, (-bounds[child, q], child))
                if node in tree.leaves:
                    looked += 1
                    new, own = tree.scores(node, terms, weights)
                    good = new >= least
                    if good.any():
                        scores, ids = np.append(scores, new[good]), np.append(ids, own[good])
                        order = np.lexsort((ids, -scores))[:self.k]
                        scores, ids = scores[order], ids[order]
            self.best[q] = scores, ids
        return looked


def _search(terms: list[np.ndarray], weights: np.ndarray, n_docs: int, n_terms: int, k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = Queries(terms, weights, k)
        for whole in batches:
            for first in range(0, len(whole), TREE_DOCS):
                batch = whole.slice(first, TREE_DOCS)
                ends = np.append(0, np.cumsum(batch.column("terms").value_lengths().to_numpy()))
                times = batch.column("times").flatten().to_numpy()
                lengths = np.array([10 + 90 * n * n_docs // n_terms for n in batch.column("n_terms").to_pylist()], np.int64)
                values = 1_000_000_000 * times // (1000 * times + 8 * np.repeat(lengths, np.diff(ends)))
                vectors = Vectors(ends, batch.column("terms").flatten().to_numpy(), values, len(weights))
                queries.search(BallTree(vectors, batch.column("id").to_numpy()))
        sizes = [len(scores) for scores, _ in queries.best]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.arange(len(terms)), sizes), pa.int32()), pa.array(np.concatenate([ids for _, ids in queries.best])),
             pa.array(np.concatenate([scores for scores, _ in queries.best]))],
            names=["query", "id", "score"])
    return run


def _matches(spark: SparkSession, texts: DataFrame, queries: list, k: int) -> DataFrame:
    """The best documents for one block of queries, given as rows of (query, terms)."""
    known = np.unique(np.concatenate([np.array(terms, np.int64) for _, terms in queries]).view(np.uint64))
    terms = [np.searchsorted(known, np.array(found, np.int64).view(np.uint64)) for _, found in queries]
    vectors = checkpointed(texts.mapInArrow(_vectors(known), "id long, n_terms long, terms array<int>, times array<long>"))
    n_docs, n_terms = vectors.where("n_terms > 0").agg(F.count("*"), F.coalesce(F.sum("n_terms"), F.lit(1))).first()
    held = np.zeros(len(known), np.int64)
    for term, n in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        held[term] = n
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in held.tolist()], np.int64)
    found = (vectors.where("id is not null and size(terms) > 0")
             .mapInArrow(_search(terms, weights, n_docs, n_terms, k), "query int, id long, score long"))
    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    names = spark.createDataFrame([(n, query) for n, (query, _) in enumerate(queries)], "query int, name string")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .join(F.broadcast(names), "query").select("name", "rank", "id", "score"))


def best_matches(docs: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text",
                 query_col: str = "item_id", query_text_col: str = "text", query_terms: int = QUERY_TERMS) -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for each query: (query id, rank, document id, score).

    With N documents that have terms, L terms in all of them, n in one of them and df documents that hold a
    term, the term's weight is floor(1000 ln((2 N + 2) / (2 df + 1))), and a document that has it tf times gets
    10^9 tf div (1000 tf + 8 m) for it, where m = 10 + 90 n N div L. Equal scores go by the smaller id.

    Null and empty texts have no terms. Documents without an id count for the weights, but aren't returned;
    repeated documents are ranked one by one. Repeated queries count once, and a query id with several texts has a
    ranking for each. Ids of documents are whole numbers. Queries are worked off in blocks of about ``query_terms`` terms, and
    each block reads the documents once, so what a task is sent does not grow with the number of queries.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    asked = checkpointed(queries.select(F.col(query_col).cast("string").alias("query"), F.coalesce(query_text_col, F.lit("")).alias("text"))
                         .distinct().mapInArrow(_query_terms, "query string, terms array<long>").where("size(terms) > 0"))
    blocks = (asked.agg(F.sum(F.size("terms"))).first()[0] or 0) // query_terms + 1
    found = spark.createDataFrame([], "name string, rank int, id long, score long")
    for block in range(blocks):
        own = asked.where(F.pmod(F.xxhash64("query", "terms"), F.lit(blocks)) == block).collect()
        if own:
            found = found.unionByName(_matches(spark, texts, own, k))
    return found.select(F.col("name").cast(queries.schema[query_col].dataType).alias(query_col), "rank",
                        F.col("id").cast(docs.schema[id_col].dataType).alias(id_col), "score")
