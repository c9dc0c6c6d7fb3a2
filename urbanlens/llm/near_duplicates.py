"""Near-duplicate documents by an inverted join over MinHash signature coordinates.

A document's set is its distinct runs of five words, lower-cased in A-Z; a
shorter text is one run. A signature has 32 coordinates, and a document is
posted under each (coordinate, value) pair. Two documents count as candidates
when at least ``matches`` of their coordinates collide; candidates are
confirmed on their full sets.

Counting is kept small in two ways. If two documents agree on 13 of 32
coordinates, they also agree on one of the 20 rarest of either, so only that
prefix of each signature, rarest values first, brings documents together; the
frequent values are skipped until a pair is counted in full. And documents met
in one list form a group with everything they are linked to, whose sets are
gathered once, in blocks of bounded size; what leaves a block is one link per
document, never all pairs.

At a similarity of exactly 0.75, two documents agree on fewer than 13 of 32
coordinates once in 125,000 pairs; above it, less often.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urbanlens.llm.components import connected
from urbanlens.llm.rows import free_name, row_key
from urbanlens.llm.words import mixed, slices, split_words, text_buffer, windows
from urbanlens.session import checkpointed

SHINGLE = 5
COORDINATES = 32
MATCHES = 13
BLOCK_SHINGLES = 1_000_000
LEAST_WEIGHT = 250
SLICE_BYTES = 1 << 21

_FACTORS = mixed(np.arange(1, COORDINATES + 1, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95)) | np.uint64(1)
_PART = 4096


def signature(shingles: np.ndarray) -> np.ndarray:
    """One posting key per coordinate: the smallest shingle under that coordinate's permutation."""
    low = np.full(COORDINATES, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingles), _PART):
        low = np.minimum(low, (_FACTORS[:, None] * shingles[at:at + _PART]).min(axis=1))
    return mixed(low * np.uint64(COORDINATES * 2 + 1) + np.arange(COORDINATES, dtype=np.uint64)).view(np.int64)


def shingle_sets(texts: pa.Array) -> Iterator[tuple[bytes, np.ndarray]]:
    """For each text, a digest of its word sequence and its sorted distinct shingle hashes."""
    data, offsets = text_buffer(texts)
    for first, last in slices(offsets, SLICE_BYTES):
        words = split_words(data, offsets[first:last + 1], lower=True)
        runs = windows(words.hash, SHINGLE)
        for a, b in zip(words.first[:-1], words.first[1:]):
            own = words.hash[a:b]
            if b - a >= SHINGLE:
                found = np.unique(runs[a:b - SHINGLE + 1])
            else:
                found = mixed(own[:1] + np.uint64(b - a)) if b - a == 1 else windows(own, b - a)
            yield blake2b(own.tobytes(), digest_size=16).digest(), found


def _profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        digests, sizes, posts = [], [], []
        for digest, found in shingle_sets(batch.column("text")):
            digests.append(digest)
            sizes.append(len(found))
            posts.append(signature(found) if len(found) else np.empty(0, np.int64))
        if digests:
            ends = np.cumsum([0, *map(len, posts)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("row"), pa.array(digests, pa.binary()), pa.array(sizes, pa.int64()),
                 pa.ListArray.from_arrays(ends, pa.array(np.concatenate(posts), pa.int64()))],
                names=["id", "row", "digest", "n_shingles", "posts"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [s for _, s in shingle_sets(batch.column("text"))]
        yield pa.RecordBatch.from_arrays(
            [batch.column("node"), batch.column("parts"), pa.array([s.tobytes() for s in found], pa.binary()),
             pa.array([signature(s).tobytes() for s in found], pa.binary())],
            names=["node", "parts", "shingles", "posts"])


def link_block(nodes: np.ndarray, posts: np.ndarray, sets: list[np.ndarray], matches: int, percent: int) -> np.ndarray:
    """The smallest node that each document of one block is linked with, through others of the block."""
    n = len(nodes)
    sizes = np.array([len(s) for s in sets])
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    values, ids = np.unique(np.concatenate(sets), return_inverse=True)
    _, lists, counts = np.unique(posts, return_inverse=True, return_counts=True)
    lists = lists.reshape(posts.shape)
    rank = np.argsort(counts[lists], axis=1, kind="stable")
    by_list = np.argsort(lists, axis=None, kind="stable") // posts.shape[1]
    ends = np.cumsum(counts)
    root = np.arange(n)
    for x in np.argsort(-counts[lists].sum(axis=1), kind="stable"):
        prefix = lists[x, rank[x, :posts.shape[1] - matches + 1]]
        met = np.zeros(n, bool)
        for k in prefix:
            met[by_list[ends[k] - counts[k]:ends[k]]] = True
        near = np.flatnonzero(met & (root != root[x]))
        near = near[(lists[near] == lists[x]).sum(axis=1) >= matches]
        if len(near):
            mine = np.zeros(len(values), np.int32)
            mine[ids[starts[x]:starts[x] + sizes[x]]] = 1
            shared = np.add.reduceat(mine[ids], starts)[near]
            for y in near[100 * shared >= percent * (sizes[x] + sizes[near] - shared)]:
                root[root == root[y]] = root[x]
    lowest = np.full(n, np.iinfo(np.int64).max)
    np.minimum.at(lowest, root, nodes)
    return lowest[root]


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", matches: int = MATCHES,
                    percent: int = 75, block_shingles: int = BLOCK_SHINGLES) -> DataFrame:
    """Each document's group of near duplicates.

    Returns one row per row of ``docs``: the id, ``n_shingles``,
    ``component_id`` (the smallest id that can be reached over links, itself
    included), ``kept`` (whether that is the row's own id), ``row``, the
    row's key (see ``row_key``), and ``group``, a label that groups have even without ids. Documents are
    linked when their sets' intersection holds at least ``percent`` % of their union.

    Null, empty and blank texts have no shingles and are linked with nothing.
    Rows that repeat id and text are all kept or all dropped. A row without an
    id is kept if no row of its group has one. Other columns of ``docs`` are not looked at.
    """
    texts = docs.select(F.col(id_col).alias("id"), row_key(id_col, text_col).alias("row"),
                        F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    id_type = docs.schema[id_col].dataType.simpleString()
    profiles = checkpointed(texts.mapInArrow(
        _profile, f"id {id_type}, row long, digest binary, n_shingles long, posts array<long>"))
    classes = checkpointed(profiles.where("n_shingles > 0").groupBy("digest").agg(
        F.min("row").alias("node"), F.min("id").alias("lowest_id"), F.first("n_shingles").alias("n_shingles"),
        F.first("posts").alias("posts")))

    posted = classes.select("node", F.explode("posts").alias("key"))
    shared = posted.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    prefixes = (posted.join(shared, "key").groupBy("node")
                .agg(F.sort_array(F.collect_list(F.struct("n", "key"))).alias("found"))
                .where(F.size("found") >= matches)
                .select("node", F.explode(F.expr(f"slice(found, 1, size(found) - {matches - 1})")).alias("post")))
    groups = connected(prefixes.select(F.col("post.key").alias("key"), "node"))

    weights = groups.join(classes.select("node", F.greatest("n_shingles", F.lit(LEAST_WEIGHT)).alias("w")), "node")
    blocks = (weights.groupBy("label").agg(F.count("*").alias("n"), F.sum("w").alias("w")).where("n > 1")
              .select("label", F.ceil(F.col("w") / block_shingles).cast("int").alias("blocks")))
    parts = (groups.join(blocks, "label")
             .withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
             .select("node", F.expr("transform(sequence(0, blocks - 1), other -> "
                                    "xxhash64(label, least(own, other), greatest(own, other)))").alias("parts")))
    gathered = (texts.select(F.col("row").alias("node"), "text").join(parts, "node").dropDuplicates(["node"])
                .select("node", "parts", "text")
                .mapInArrow(_sets, "node long, parts array<long>, shingles binary, posts binary")
                .select(F.explode("parts").alias("part"), "node", "shingles", "posts"))

    def link(block: pd.DataFrame) -> pd.DataFrame:
        nodes = block["node"].to_numpy(np.int64)
        posts = np.frombuffer(b"".join(block["posts"]), np.int64).reshape(len(block), -1)
        low = link_block(nodes, posts, [np.frombuffer(s, np.uint64) for s in block["shingles"]], matches, percent)
        return pd.DataFrame({"key": low, "node": nodes})

    linked = connected(gathered.groupBy("part").applyInPandas(link, "key long, node long"))
    labelled = classes.join(linked, "node", "left").select(
        "digest", "lowest_id", F.coalesce("label", "node").alias("label"))
    lowest = labelled.groupBy("label").agg(F.min("lowest_id").alias("component_id"))
    component = labelled.join(lowest, "label").select("digest", "component_id", "label")
    found = profiles.join(component, "digest", "left")
    own = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("id"))
    return found.select(F.col("id").alias(id_col), "n_shingles", own.alias("component_id"),
                        F.col("id").eqNullSafe(own).alias("kept"), "row", F.coalesce("label", "row").alias("group"))


def without_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each group of near duplicates, the one with the smallest id, and one row of it.

    If no document of a group has an id, or several share the smallest, the row's key decides.
    """
    key = free_name(docs, "_row")
    kept = near_duplicates(docs, id_col, text_col).where("kept").groupBy("group").agg(F.min("row").alias(key)).select(key)
    return docs.withColumn(key, row_key(id_col, text_col)).join(kept, key).dropDuplicates([key]).select(*docs.columns)
