"""Benchmark passages in documents, exact or lightly edited, by q-gram filtering.

Texts are compared by their letters and digits, lower-cased in A-Z. If a
passage of n characters occurs with at most k edits, the two share at least
n + 1 - q - kq character q-grams, all within k diagonals of each other. Shared
q-grams are counted in overlapping diagonal bands; only bands that reach the
bound are aligned, inside the band alone.

A q-gram is eight bytes, so it is compared as one 64-bit number.

Long benchmark texts are searched in passages of 120 characters, one at every
24th. A verbatim quotation of 120 characters misses at most 12 of the nearest
passage, as many as may be edited, so it is always found. One of 143 characters
holds a whole passage, and is found with up to 12 edits. Characters are counted
in bytes of UTF-8 here.

Texts with fewer than 40 letters and digits are too short to allow edits. They
are found where the same words follow each other, whatever the punctuation.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from urbanlens.llm.words import LOWER, slices, text_buffer

Q = 8
EDIT_SHARE = 0.1
PASSAGE = 120
STRIDE = 24
LEAST_LETTERS = 40
BLOCK_BYTES = 2 << 20
SLICE_BYTES = 1 << 20
_BITS = 22
_MIX = np.uint64(0x9E3779B97F4A7C15)
_EDIT = 1 << 12

_KEEP = np.zeros(256, bool)
_KEEP[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
# letters of one or two bytes belong to scripts that part words by spaces
_TWO_BYTES = np.zeros(256, bool)
_TWO_BYTES[0xC3:0xE0] = True
_SPACED = _TWO_BYTES.copy()
_SPACED[:128] = _KEEP[:128]


def _grams(letters: np.ndarray) -> np.ndarray:
    """Every eight consecutive bytes as one number, without copying them."""
    return np.ndarray(max(len(letters) - Q + 1, 0), "<u8", letters, strides=(1,)) if len(letters) >= Q else np.empty(0, "<u8")


@dataclass
class Passages:
    """Benchmark passages and where each of their q-grams occurs, and the short items that are searched whole.

    Items are numbered; ``ids`` has their ids. ``heads`` has the first bytes of short items, by
    their number (eight at most), and the lengths of the items that begin so.
    """

    ids: list[int | None]
    short: dict[bytes, set[int]]
    heads: dict[int, tuple[np.ndarray, list[int]]]
    item: np.ndarray
    letters: list[np.ndarray]
    budget: np.ndarray
    bound: np.ndarray
    seen: np.ndarray
    gram: np.ndarray
    first: np.ndarray
    passage: np.ndarray
    offset: np.ndarray


def _words(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Letters and digits in lower case, with one space for all that parts them, and their places in ``raw``."""
    keep = _KEEP[raw]
    parted = ~keep
    parted[1:] &= keep[:-1]
    places = np.flatnonzero(keep | parted)
    return np.where(keep[places], LOWER[raw[places]], np.uint8(32)), places


def _heads(grams: np.ndarray, size: int) -> np.ndarray:
    """The first ``size`` bytes of each q-gram, as a number."""
    return grams & np.uint64((1 << 8 * size) - 1)


def index_passages(items: list[int | None], texts: list[str], edit_share: float = EDIT_SHARE) -> Passages:
    """Index benchmark texts; long ones in overlapping passages, so that a part that leaked is found wherever it starts."""
    item, letters, ids, numbers, short = [], [], [], {}, {}
    for name, text in zip(items, texts):
        number = len(ids) if name is None else numbers.setdefault(name, len(ids))
        if number == len(ids):
            ids.append(name)
        raw = np.frombuffer(text.encode(), np.uint8)
        own = LOWER[raw[_KEEP[raw]]]
        if len(own) < LEAST_LETTERS:
            if len(own):
                short.setdefault(_words(raw)[0].tobytes().strip(), set()).add(number)
            continue
        starts = [*range(0, max(len(own) - PASSAGE, 0), STRIDE), max(len(own) - PASSAGE, 0)]
        for at in starts:
            item.append(number)
            letters.append(np.ascontiguousarray(own[at:at + PASSAGE]))
    heads = {}
    for size in {min(len(x), Q) for x in short}:
        own = [x for x in short if min(len(x), Q) == size]
        heads[size] = np.unique(np.array([int.from_bytes(x[:Q], "little") for x in own], np.uint64)), sorted({len(x) for x in own})
    sizes = np.array([len(x) for x in letters], np.int64)
    budget = np.minimum((edit_share * sizes).astype(np.int64), (sizes - Q) // Q)
    found = [_grams(x) for x in letters]
    grams = np.concatenate([*found, np.empty(0, "<u8")])
    order = np.argsort(grams, kind="stable")
    gram, first = np.unique(grams[order], return_index=True)
    seen = np.zeros(1 << _BITS, bool)
    seen[(gram * _MIX) >> np.uint64(64 - _BITS)] = True
    lengths = np.array([len(x) for x in found], np.int64)
    return Passages(ids, short, heads, np.array(item, np.int64), letters, budget, sizes + 1 - Q - budget * Q, seen, gram, np.append(first, len(grams)),
                    np.repeat(np.arange(len(found)), lengths)[order],
                    (np.arange(len(grams)) - np.repeat(np.cumsum(lengths) - lengths, lengths))[order])


def _bands(letters: np.ndarray, bounds: np.ndarray, known: Passages) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, passage and first diagonal of every pair of neighbouring bands that shares enough q-grams."""
    grams = _grams(letters)
    at = np.flatnonzero(known.seen[(grams * _MIX) >> np.uint64(64 - _BITS)])
    place = np.minimum(np.searchsorted(known.gram, grams[at]), len(known.gram) - 1)
    doc = np.searchsorted(bounds, at, "right") - 1
    real = (known.gram[place] == grams[at]) & (at + Q <= bounds[doc + 1])
    at, place, doc = at[real], place[real], doc[real]
    times = known.first[place + 1] - known.first[place]
    entry = np.repeat(known.first[place] - (np.cumsum(times) - times), times) + np.arange(times.sum())
    passage, doc = known.passage[entry], np.repeat(doc, times)
    width = known.budget[passage] + 1
    band = (np.repeat(at, times) - known.offset[entry] + PASSAGE) // width + 1
    n, most = len(known.item), len(letters) + 2 * PASSAGE + 3
    cell, shared = np.unique((doc * n + passage) * most + band, return_counts=True)
    both = shared.copy()
    both[:-1] += np.where(cell[1:] == cell[:-1] + 1, shared[1:], 0)
    # a band without shared q-grams has no cell, yet forms a pair with the one above it
    alone = np.append(True, cell[1:] != cell[:-1] + 1)[:len(cell)]
    bound = known.bound[cell // most % n]
    cell = np.concatenate([cell[both >= bound], cell[alone & (shared >= bound)] - 1])
    passage = cell // most % n
    return cell // most // n, passage, (cell % most - 1) * (known.budget[passage] + 1) - PASSAGE


def _align(letters: np.ndarray, bounds: np.ndarray, doc: np.ndarray, passage: np.ndarray, low: np.ndarray,
           known: Passages) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Edits, start and end of the best alignment of each passage within its band of diagonals."""
    sizes = np.array([len(known.letters[p]) for p in passage])
    width, longest = 2 * int(known.budget[passage].max() + 1), int(sizes.max())
    where = low[:, None] + np.arange(longest + width)
    inside = (where >= bounds[doc][:, None]) & (where < bounds[doc + 1][:, None])
    text = np.where(inside, letters[np.clip(where, 0, len(letters) - 1)], 0)
    wanted = np.zeros((len(doc), longest), np.uint8)
    for row, p in enumerate(passage):
        wanted[row, :sizes[row]] = known.letters[p]
    # a cell holds the edits so far, and below them the diagonal where its alignment began
    steps = np.arange(width) * _EDIT
    cost = np.broadcast_to(np.arange(width), (len(doc), width)).copy()
    best, end = np.zeros(len(doc), np.int64), np.zeros(len(doc), np.int64)
    for i in range(longest):
        new = cost + _EDIT * (text[:, i:i + width] != wanted[:, i:i + 1])
        new[:, :-1] = np.minimum(new[:, :-1], cost[:, 1:] + _EDIT)
        cost = np.minimum.accumulate(new - steps, axis=1) + steps
        done = sizes == i + 1
        if done.any():
            best[done], end[done] = cost[done].min(axis=1), low[done] + i + 1 + cost[done].argmin(axis=1)
    return best // _EDIT, low + best % _EDIT, end


def _short_items(raw: np.ndarray, limits: np.ndarray, known: Passages) -> dict[tuple[int, int], tuple[int, int]]:
    """For each text and short item in it, where the first occurrence starts and the last one ends."""
    text, places = _words(raw)
    bounds = np.searchsorted(places, limits)
    spaced = _SPACED[text]
    spaced[1:] |= ((text[1:] & 0xC0) == 0x80) & _TWO_BYTES[text[:-1]]
    border = np.ones(len(text) + 1, bool)
    border[1:-1] = ~(spaced[1:] & spaced[:-1])
    border[bounds] = True
    starts = np.flatnonzero(border[:-1])
    grams = _grams(np.append(text, np.zeros(Q, np.uint8)))[starts]
    whole, found = text.tobytes(), {}
    for size, (heads, lengths) in known.heads.items():
        own = _heads(grams, size)
        at = starts[heads[np.minimum(np.searchsorted(heads, own), len(heads) - 1)] == own]
        rows = np.searchsorted(bounds, at, "right") - 1
        for row, a, stop in zip(rows.tolist(), at.tolist(), bounds[rows + 1].tolist()):
            for b in (a + n for n in lengths if a + n <= stop):
                for item in known.short.get(whole[a:b], ()) if border[b] else ():
                    start, end = found.get((row, item), (len(raw), 0))
                    found[row, item] = min(start, int(places[a])), max(end, int(places[b - 1]) + 1)
    return found


def find_passages(texts: pa.Array, known: Passages) -> pd.DataFrame:
    """The benchmark items that occur in each text: row, number of the item, start and end in characters, and edits."""
    data, offsets = text_buffer(texts)
    out = []

    def add(raw: np.ndarray, first: int, row: int, item: int, a: int, b: int, edits: int) -> None:
        before = np.count_nonzero((raw[offsets[first + row] - offsets[first]:a] & 0xC0) != 0x80)
        out.append((first + row, item, before, before + np.count_nonzero((raw[a:b] & 0xC0) != 0x80), edits))

    for first, last in slices(offsets, SLICE_BYTES):
        raw = data[offsets[first]:offsets[last]]
        if known.short:
            for (row, item), (a, b) in _short_items(raw, offsets[first:last + 1] - offsets[first], known).items():
                add(raw, first, row, item, a, b, 0)
        if not len(known.item):
            continue
        places = np.flatnonzero(_KEEP[raw])
        letters = LOWER[raw[places]]
        bounds = np.searchsorted(places, offsets[first:last + 1] - offsets[first])
        doc, passage, low = _bands(letters, bounds, known)
        for part in range(0, len(doc), 4096):
            d, p, at = doc[part:part + 4096], passage[part:part + 4096], low[part:part + 4096]
            edits, start, end = _align(letters, bounds, d, p, at, known)
            good = edits <= known.budget[p]
            for row, item, a, b, n in zip(d[good], known.item[p[good]], start[good], end[good], edits[good]):
                add(raw, first, row, item, places[max(a, bounds[row])], places[min(b, bounds[row + 1]) - 1] + 1, n)
    found = pd.DataFrame(out, columns=["row", "item", "start", "end", "edits"]).astype("int64")
    return found.groupby(["row", "item"], as_index=False).agg({"start": "min", "end": "max", "edits": "min"})


def benchmark_blocks(benchmark: DataFrame, id_col: str = "item_id", text_col: str = "text") -> list[Broadcast]:
    """The benchmark's passages, indexed and broadcast in blocks of about 2 MB of text at most.

    A benchmark of any usual size is one block; a larger one costs one more
    pass over the documents for each block. Null texts, and those without a
    letter or digit, are left out; rows without an id take part.
    """
    rows = benchmark.where(F.col(text_col).isNotNull())
    total = rows.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    blocks = total // BLOCK_BYTES + 1
    own = F.pmod(F.xxhash64(id_col, text_col), F.lit(blocks))
    context = benchmark.sparkSession.sparkContext
    return [context.broadcast(index_passages([r[0] for r in part], [r[1] for r in part]))
            for part in (rows.where(own == k).select(F.col(id_col).cast("long"), text_col).distinct().collect() for k in range(blocks))]


def leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every benchmark item that a document holds, whole or in part.

    Whole items of up to 120 letters are found with at most 10 % edits. Of longer
    ones, any verbatim quotation of 120 letters is found, and any of 143 letters with at most 12 edits.
    Items of fewer than 40 letters are found word for word. One of a single common word is found in
    very many documents: leave such items out of the benchmark if that proves nothing.

    Returns the document's id, ``item_id``, ``start`` and ``end`` (characters,
    end exclusive, from the first passage found to the last) and ``edits`` (of the best passage).
    Each item without an id has a row of its own, with a null ``item_id``.
    Documents without a leak, null and empty ones among them, have no row; repeated rows have one each.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))

    def search(known: Broadcast) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = find_passages(batch.column("text"), known.value)
                items = pa.array(known.value.ids, pa.int64()).take(pa.array(found["item"]))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").take(pa.array(found["row"])), items, *(pa.array(found[c]) for c in ("start", "end", "edits"))],
                    names=["id", "item_id", "start", "end", "edits"])
        return texts.mapInArrow(run, f"id {id_type}, item_id long, start long, end long, edits long")

    found, *more = [search(known) for known in benchmark_blocks(benchmark)]
    for other in more:
        found = found.unionByName(other)
    return found.withColumnRenamed("id", id_col)


def is_contaminated(text: Column, benchmark: DataFrame) -> Column:
    """Whether a text holds a passage of the benchmark; null texts don't."""
    blocks = benchmark_blocks(benchmark)

    @F.pandas_udf("boolean")
    def leaked(texts: pd.Series) -> pd.Series:
        out = np.zeros(len(texts), bool)
        for known in blocks:
            out[find_passages(pa.array(texts, pa.string()), known.value)["row"]] = True
        return pd.Series(out)

    return leaked(F.coalesce(text, F.lit("")))
