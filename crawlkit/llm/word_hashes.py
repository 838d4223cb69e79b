"""Hashes of the words of many texts at once, straight from Arrow's UTF-8 buffers.

A word is a run of bytes other than space and ``\\x09``-``\\x0D``. These are
single bytes in UTF-8, so texts never need decoding, and numpy hashes the words
of a whole Arrow batch without a Python loop over words or texts. Memory stays
bounded: the byte-level work runs in pieces of about ``PIECE`` bytes that end
between words, whatever the length of a text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE = 1 << 19
#: An odd multiplier and its inverse modulo 2**64.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_VALUE = np.random.default_rng(20240229).integers(1, 1 << 63, size=256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FOLDED = _VALUE.copy()
_FOLDED[ord("A") : ord("Z") + 1] = _VALUE[ord("a") : ord("z") + 1]


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers that spreads every input bit over the output."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, np.uint64(base), dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


class _PowerTable:
    """Powers of the multiplier and of its inverse, grown only for very long words."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = 1 << (n - 1).bit_length()
            self.up, self.down = _powers(_BASE, size), _powers(_INVERSE, size)
        return self.up[:n], self.down[:n]


_POWERS = _PowerTable()


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offsets of its texts; a null is an empty text."""
    column = column.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[offsets[0] : offsets[-1]], offsets - offsets[0]


def span_hashes(raw: np.ndarray, start: np.ndarray, end: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """64-bit hashes of ascending, non-overlapping byte ranges."""
    values = _FOLDED if fold_case else _VALUE
    hashes = np.empty(len(start), dtype=np.uint64)
    at = 0
    while at < len(start):
        upto = max(at + 1, int(np.searchsorted(end, start[at] + PIECE, side="right")))
        low, high = start[at], end[upto - 1]
        up, down = _POWERS.upto(int(high - low) + 1)
        total = np.zeros(high - low + 1, dtype=np.uint64)
        np.cumsum(values[raw[low:high]] * up[: high - low], out=total[1:])
        s, e = start[at:upto] - low, end[at:upto] - low
        hashes[at:upto] = (total[e] - total[s]) * down[s] + (e - s).astype(np.uint64)
        at = upto
    return mixed(hashes)


@dataclass
class Words:
    """Words of a batch of texts in order: byte range, hash, and the first word of each text.

    ``first`` has one entry more than there are texts; text ``i`` holds the
    words ``first[i]`` to ``first[i + 1] - 1``.
    """

    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray

    def count(self) -> np.ndarray:
        return np.diff(self.first)


def split_words(raw: np.ndarray, offsets: np.ndarray, fold_case: bool = False) -> Words:
    """Find and hash the words of all texts in a buffer; ``fold_case`` lower-cases A-Z first."""
    n = len(raw)
    inside = np.empty(n + 2, dtype=bool)
    inside[0] = inside[-1] = False
    np.logical_not(_SPACE[raw], out=inside[1:-1])
    opens = inside[1:] & ~inside[:-1]
    closes = inside[:-1] & ~inside[1:]
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < n)]
    joined = cuts[inside[cuts] & inside[cuts + 1]]  # one text ends in a word, the next begins with one
    opens[joined] = closes[joined] = True
    start, end = np.flatnonzero(opens), np.flatnonzero(closes)
    hashes = span_hashes(raw, start, end, fold_case)
    return Words(start, end, hashes, np.searchsorted(start, offsets))


def window_hashes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` consecutive words inside one text.

    Returns the hash of the run starting at each word and whether a run fits
    there; hashes where none fits are meaningless.
    """
    n = len(words.hash)
    total = np.zeros(n, dtype=np.uint64)
    for k in range(size):
        total *= np.uint64(_BASE)
        total[: n - k] += words.hash[k:]
    fits = np.ones(n, dtype=bool)
    last = np.repeat(words.first[1:], words.count())
    fits &= np.arange(n) + size <= last
    return mixed(total), fits


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that each piece holds about ``size`` bytes of text, or one longer text."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        total = np.cumsum(lengths, dtype=np.int64)
        at = 0
        while at < batch.num_rows:
            before = total[at - 1] if at else 0
            upto = max(at + 1, int(np.searchsorted(total, before + size, side="right")))
            yield batch.slice(at, upto - at)
            at = upto
