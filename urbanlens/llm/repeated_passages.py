"""Removal of word passages that another document, or the same one, already holds.

A window is ``length`` consecutive words. Windows are first compared by half
their length: each is filed under the smallest hash among the windows of half
the length in it, which equal windows share. Only where that half is repeated
is a window extended to the full length and compared in full.

Neither step gathers a common line in one place. Each piece of a task's text
settles its own repeats and passes on only the earliest copy. And a half that a
piece repeats itself is known to be common: its windows go on to the second
step, where their full hashes spread them, and the first step only learns that
the half is common.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urbanlens.llm.words import joined, mixed, slices, split_words, text_buffer, windows

SLICE_BYTES = 1 << 21
BUCKET_BYTES = 3_000_000
_NO_ID = -(1 << 63)
_TAIL = 6
_TAIL_BITS = np.uint64((1 << 8 * _TAIL) - 1)

# what a row holds: a document's covered spans, windows filed by a half, or windows filed as a whole
_SPANS, _HALVES, _WHOLE = range(3)
_ROW = "bucket long, kind int, id long, found binary"
_RUN = np.dtype([("key", "<u8"), ("id", "<i8"), ("start", "<i4"), ("n", "<i4")])
_WINDOW = np.dtype([("hash", "<u8"), ("id", "<i8"), ("start", "<i4")])


def later_copies(values: np.ndarray, ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Which windows have an equal one that starts earlier: at a smaller id, or earlier in the same document."""
    if not len(values):
        return np.empty(0, bool)
    rank = np.unique(ids, return_inverse=True)[1]
    age = (rank.astype(np.int64) << 32) | starts
    order = np.argsort(values, kind="stable")
    ordered = values[order]
    heads = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1]))
    earliest = np.repeat(np.minimum.reduceat(age[order], heads), np.diff(np.append(heads, len(order))))
    late = np.empty(len(values), bool)
    late[order] = age[order] > earliest
    return late


def _spans(ids: np.ndarray, starts: np.ndarray, length: int) -> tuple[list[int], list[bytes]]:
    """Per document, its covered word ranges as packed pairs of 32-bit numbers."""
    order = np.lexsort((starts, ids))
    ids, starts = ids[order], starts[order]
    heads = np.flatnonzero(np.append(True, (ids[1:] != ids[:-1]) | (starts[1:] > starts[:-1] + length))) if len(ids) else ids
    tails = np.append(heads[1:], len(ids)) - 1 if len(ids) else heads
    pairs = np.stack([starts[heads], starts[tails] + length], axis=1).astype(np.int32)
    firsts = np.flatnonzero(np.append(True, ids[heads][1:] != ids[heads][:-1])) if len(ids) else heads
    ends = np.append(firsts[1:], len(heads)) if len(ids) else heads
    return ids[heads][firsts].tolist(), [pairs[a:b].tobytes() for a, b in zip(firsts, ends)]


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` consecutive values."""
    reach = 1
    while reach * 2 <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    return np.minimum(values[:len(values) - (width - reach)], values[width - reach:]) if width > reach else values


def _rows(kind: int, buckets: list[int], ids: list[int], found: list[bytes]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(buckets, pa.int64()), pa.array([kind] * len(ids), pa.int32()), pa.array(ids, pa.int64()), pa.array(found, pa.binary())],
        names=["bucket", "kind", "id", "found"])


def _covered(ids: np.ndarray, starts: np.ndarray, length: int, buckets: int) -> pa.RecordBatch:
    """Rows of the spans that these windows cover."""
    own, spans = _spans(ids, starts, length)
    return _rows(_SPANS, [i % buckets for i in own], own, spans)


def _whole_windows(hashes: np.ndarray, ids: np.ndarray, starts: np.ndarray, buckets: int) -> pa.RecordBatch:
    """Rows of windows to be compared in full, one per bucket."""
    bucket = (hashes % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    found = np.empty(len(order), _WINDOW)
    found["hash"], found["id"], found["start"] = hashes[order], ids[order], starts[order]
    names, cuts = np.unique(bucket[order], return_index=True)
    stops = np.append(cuts[1:], len(order))
    return _rows(_WHOLE, names.tolist(), [0] * len(names), [found[a:b].tobytes() for a, b in zip(cuts, stops)])


def _file_windows(length: int, buckets: int):
    # both parts hold the middle word of an odd length
    half = (length + 1) // 2

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_buffer(batch.column("text"))
            all_ids = batch.column("id").to_numpy(zero_copy_only=False)
            for first, last in slices(offsets, SLICE_BYTES):
                words = split_words(data, offsets[first:last + 1])
                if len(words.hash) < length:
                    continue
                halves = windows(words.hash, half)
                full = joined(halves[:len(halves) - (length - half)], halves[length - half:])
                filed = _smallest(halves, length - half + 1)
                doc = np.repeat(np.arange(last - first), np.diff(words.first))[:len(full)]
                at = np.flatnonzero(np.arange(len(full)) + length <= words.first[doc + 1])
                ids, starts = all_ids[first:last][doc[at]], at - words.first[doc[at]]
                late = later_copies(full[at], ids, starts)
                yield _covered(ids[late], starts[late], length, buckets)

                at, ids, starts = at[~late], ids[~late], starts[~late]
                if not len(at):
                    continue
                keys = filed[at]
                heads = np.flatnonzero(np.append(True, (keys[1:] != keys[:-1]) | (np.diff(at) != 1) | (ids[1:] != ids[:-1])))
                sizes = np.diff(np.append(heads, len(at)))
                _, one, which, times = np.unique(keys[heads], return_index=True, return_inverse=True, return_counts=True)
                common = times[which] > 1
                on = np.repeat(common, sizes)
                yield _whole_windows(joined(keys[on], full[at[on]] & _TAIL_BITS), ids[on], starts[on], buckets)

                # of a common half, one run without windows is left
                sizes[common] = 0
                left = ~common
                left[one] = True
                heads, sizes = heads[left], sizes[left]
                bucket = (mixed(keys[heads]) % np.uint64(buckets)).astype(np.int64)
                order = np.argsort(bucket, kind="stable")
                runs = np.empty(len(heads), _RUN)
                runs["key"], runs["id"], runs["start"], runs["n"] = keys[heads], ids[heads], starts[heads], sizes
                runs, sizes = runs[order], sizes[order]
                ends = np.cumsum(sizes)
                take = np.arange(ends[-1]) + np.repeat(heads[order] - (ends - sizes), sizes)
                tails = np.ascontiguousarray(full[at[take]].astype("<u8").view(np.uint8).reshape(-1, 8)[:, :_TAIL])
                cuts = np.flatnonzero(np.append(True, np.diff(bucket[order]) != 0))
                stops = np.append(cuts[1:], len(runs))
                edge = np.append(0, ends)
                yield _rows(_HALVES, bucket[order][cuts].tolist(), [0] * len(cuts),
                            [len(runs[a:b]).to_bytes(8, "little") + runs[a:b].tobytes() + tails[edge[a]:edge[b]].tobytes()
                             for a, b in zip(cuts, stops)])
    return run


def _compare_halves(length: int, buckets: int):
    """Settle windows whose half is repeated here; those of common halves are passed on to be compared in full."""
    def run(group: pd.DataFrame) -> pd.DataFrame:
        runs, tails = [np.empty(0, _RUN)], [np.empty((0, _TAIL), np.uint8)]
        for block in group.loc[group["kind"] == _HALVES, "found"]:
            n = int.from_bytes(block[:8], "little")
            runs.append(np.frombuffer(block, _RUN, n, 8))
            tails.append(np.frombuffer(block, np.uint8, offset=8 + n * _RUN.itemsize).reshape(-1, _TAIL))
        runs, tails = np.concatenate(runs), np.concatenate(tails)
        _, which, times = np.unique(runs["key"], return_inverse=True, return_counts=True)
        common = np.bincount(which, runs["n"] == 0, len(times))[which] > 0
        repeated = times[which] > 1
        tails = tails[np.repeat(repeated, runs["n"])]
        runs, common = runs[repeated], common[repeated]
        sizes = runs["n"].astype(np.int64)
        own = np.repeat(np.arange(len(runs)), sizes)
        ids, starts = runs["id"][own], runs["start"][own] + np.arange(len(own)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        full = np.zeros((len(tails), 8), np.uint8)
        full[:, :_TAIL] = tails
        hashes = joined(runs["key"][own], full.view("<u8").ravel())
        late = later_copies(hashes, ids, starts)
        on = ~late & common[own]
        return pd.concat([group[group["kind"] != _HALVES], _covered(ids[late], starts[late], length, buckets).to_pandas(),
                          _whole_windows(hashes[on], ids[on], starts[on], buckets).to_pandas()])
    return run


def _compare_whole(length: int, buckets: int):
    def run(group: pd.DataFrame) -> pd.DataFrame:
        whole = group["kind"] == _WHOLE
        found = np.frombuffer(b"".join(group.loc[whole, "found"]), _WINDOW)
        late = later_copies(found["hash"], found["id"], found["start"])
        covered = _covered(found["id"][late], found["start"][late], length, buckets).to_pandas()
        return pd.concat([group.loc[~whole, ["id", "found"]], covered[["id", "found"]]])
    return run


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        n_words, n_removed, kept = [], [], []
        for text, found in zip(batch.column("text"), batch.column("found")):
            words = text.as_py().split()
            spans = found.as_py()
            n_words.append(len(words))
            if spans:
                keep = np.ones(len(words), bool)
                for a, b in np.frombuffer(b"".join(spans), np.int32).reshape(-1, 2):
                    keep[a:b] = False
                words = list(compress(words, keep))
            n_removed.append(n_words[-1] - len(words))
            kept.append(b" ".join(words))
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.binary())],
            names=["id", "n_words", "n_removed", "kept"])


def without_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 20) -> DataFrame:
    """Each document without the words of windows that also start earlier.

    Earlier means at a smaller id, or earlier in the same document; windows are
    judged on the texts as given. Returns one row per row of ``docs``: the id,
    ``n_words``, ``n_removed`` and ``kept_text``, the words left, joined by one space.

    Ids are whole numbers that name one text each; rows that repeat an id with
    its text are the same document and get the same result. A null id counts as
    the smallest. A null text has no words, and texts shorter than a window lose none.
    """
    if length < 2:
        raise ValueError("a window needs two words at least")
    texts = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(_NO_ID)).alias("id"),
                        F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = total // BUCKET_BYTES + 1
    filed = texts.mapInArrow(_file_windows(length, buckets), _ROW)
    extended = filed.groupBy("bucket").applyInPandas(_compare_halves(length, buckets), _ROW)
    settled = extended.groupBy("bucket").applyInPandas(_compare_whole(length, buckets), "id long, found binary")
    spans = settled.groupBy("id").agg(F.collect_list("found").alias("found"))
    cut = (texts.select("id", F.col("text").cast("binary").alias("text")).join(spans, "id", "left")
           .select("id", "text", "found")
           .mapInArrow(_cut, "id long, n_words long, n_removed long, kept binary"))
    return cut.select(F.nullif("id", F.lit(_NO_ID)).cast(docs.schema[id_col].dataType).alias(id_col),
                      "n_words", "n_removed", F.col("kept").cast("string").alias("kept_text"))
