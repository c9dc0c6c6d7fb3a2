"""Words of whole text batches as NumPy arrays: where they lie and a 64-bit hash of each.

Words are maximal runs of bytes other than space and ``\\t \\n \\v \\f \\r``.
All functions work on the byte buffer of an Arrow string column, in pieces of
bounded size, so a batch costs a few array operations rather than a loop over words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

PIECE = 1 << 18
_BASE = np.uint64(0x5851F42D4C957F2D)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_MIX = np.uint64(0x9E3779B97F4A7C15)

# Unicode's White_Space characters as a regular expression class; tokenizers mean these by \\s, Python some more.
WHITE_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offset of each text in them (one more than texts)."""
    column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    return (np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)), at


def slices(offsets: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Row ranges of at most ``limit`` bytes each; a longer text has a range of its own."""
    first, last = 0, len(offsets) - 1
    while first < last:
        end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield first, min(end, last)
        first = end


def mixed(h: np.ndarray) -> np.ndarray:
    """``h`` with its bits spread, so that equal low or high bits no longer mean alike values."""
    h = (h ^ (h >> np.uint64(32))) * _MIX
    return h ^ (h >> np.uint64(29))


_powers = {}


def _power(base: np.uint64, n: int) -> np.ndarray:
    table = _powers.get(int(base))
    if table is None or len(table) < n:
        steps = np.full(max(n, 2 * PIECE), base)
        steps[0] = 1
        table = np.multiply.accumulate(steps)
        if n <= 2 * PIECE:
            _powers[int(base)] = table
    return table[:n]


@dataclass
class Words:
    """Words of several texts: byte ranges, hashes and the index of each text's first word."""

    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray


def cut_texts(data: np.ndarray, offsets: np.ndarray, limit: int, apart: np.ndarray = IS_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Offsets with long texts cut between words, and the text that each part is of.

    Parts are of at most ``limit`` bytes, unless a single word is longer.
    """
    bounds, owners = [], []
    for k in np.flatnonzero(np.diff(offsets) > limit):
        cuts, at, end = [], int(offsets[k]), int(offsets[k + 1])
        while end - at > limit:
            gaps = np.flatnonzero(apart[data[at:at + limit]])
            far = at + limit
            while not len(gaps) and far < end:
                gaps = np.flatnonzero(apart[data[far:far + limit]])[:1] + (far - at)
                far += limit
            if not len(gaps):
                break
            at += int(gaps[-1]) + 1
            cuts.append(at)
        bounds.append(np.array(cuts, offsets.dtype))
        owners.append(np.full(len(cuts), k))
    owner = np.sort(np.concatenate([np.arange(len(offsets) - 1), *owners]), kind="stable")
    return np.sort(np.concatenate([offsets, *bounds]), kind="stable"), owner


def split_words(data: np.ndarray, offsets: np.ndarray, lower: bool = False, apart: np.ndarray = IS_SPACE) -> Words:
    """The words of the texts that lie in ``data`` at ``offsets``; byte positions count from the first text.

    ``apart`` tells for each byte value whether it separates words.
    """
    text = data[offsets[0]:offsets[-1]]
    if lower:
        text = LOWER[text]
    bounds = offsets - offsets[0]
    inner = bounds[bounds < len(text)]
    word = ~apart[text]
    begins = word.copy()
    begins[1:] &= ~word[:-1]
    begins[inner] = word[inner]
    ends = word.copy()
    ends[:-1] &= ~word[1:]
    closing = bounds[bounds > 0] - 1
    ends[closing] = word[closing]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    hashes = np.empty(len(start), np.uint64)
    cuts = np.unique(np.append(np.searchsorted(start, np.arange(0, len(text), PIECE)), len(start)))
    for a, b in zip(cuts[:-1], cuts[1:]):
        low, high = start[a], end[b - 1]
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum((text[low:high].astype(np.uint64) + np.uint64(1)) * _power(_BASE, high - low), out=sums[1:])
        hashes[a:b] = (sums[end[a:b] - low] - sums[start[a:b] - low]) * _power(_INVERSE, high - low)[start[a:b] - low]
    return Words(start, end, mixed(hashes), np.searchsorted(start, bounds))


def joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hashes of word sequences from those of their first and second parts."""
    return mixed(left * _BASE + right)


def windows(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of every ``length`` consecutive words; text borders are not looked at."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = hashes[:n]
    for k in range(1, length):
        out = joined(out, hashes[k:k + n])
    return out
