"""Split texts into the pre-tokens of a byte-level BPE vocabulary and look their ids up.

The split follows the pattern

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

but works on whole batches: every rule of the pattern only looks at character
classes next to a position, so numpy finds all boundaries of many texts at
once. BPE never merges across a boundary, hence equal pre-tokens have equal
ids, and an encoder is asked once for each distinct one (``PretokenIds``).
"""

from __future__ import annotations

import functools
import sys
import unicodedata
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np

from crawlkit.llm.word_hashes import span_hashes

#: Pre-tokens given to an encoder at a time; what it returns takes far more memory than the ids.
ASKED = 1 << 13

_OTHER, _LETTER, _NUMBER, _WHITE = range(4)
#: Characters with Unicode's White_Space property.
_WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]


@functools.cache
def _classes() -> np.ndarray:
    table = np.zeros(sys.maxunicode + 1, dtype=np.uint8)
    for code in range(sys.maxunicode + 1):
        kind = unicodedata.category(chr(code))[0]
        if kind == "L":
            table[code] = _LETTER
        elif kind == "N":
            table[code] = _NUMBER
    table[_WHITE_SPACE] = _WHITE
    return table


def split_pretokens(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte positions where pre-tokens start, and the first pre-token of each text.

    ``offsets`` bound the texts in ``raw``. The second array has one entry
    more than there are texts.
    """
    at = np.flatnonzero((raw & 0xC0) != 0x80)  # first byte of each character
    n = len(at)
    if not n:
        return at, np.zeros(len(offsets), dtype=np.int64)
    char = np.frombuffer(raw.tobytes().decode().encode("utf-32-le"), dtype=np.uint32)
    kind = _classes()[char]
    opens = np.zeros(n + 1, dtype=bool)  # first characters of texts, and the end
    opens[np.searchsorted(at, offsets)] = True
    run = np.r_[True, kind[1:] != kind[:-1]] | opens[:-1]
    white = kind == _WHITE
    after_space = np.r_[False, char[:-1] == 0x20] & ~opens[:-1]
    starts = run & (white | ~after_space)
    # The last white-space character before a word stands alone or leads the word.
    starts[:-1] |= white[:-1] & ~white[1:] & ~opens[1:-1]

    marks = np.flatnonzero((char == 0x27) & starts)
    if len(marks):
        ahead = np.r_[char, np.zeros(2, np.uint32)]
        one, two = ahead[marks + 1], ahead[marks + 2]
        closed = np.r_[opens, True]
        one = np.where(closed[marks + 1], 0, one)
        two = np.where((one == 0) | closed[marks + 2], 0, two)
        short = np.isin(one, [ord(c) for c in "stmd"])
        long = np.zeros(len(marks), dtype=bool)
        for pair in ("re", "ve", "ll"):
            long |= (one == ord(pair[0])) & (two == ord(pair[1]))
        found = short | long
        starts[marks[found] + 1] = False
        rest = marks[found] + np.where(short[found], 2, 3)
        starts[rest[rest < n]] = True
    at = at[starts]
    return at, np.searchsorted(at, offsets)


def gathered(values: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The slices ``values[start[i] : start[i] + length[i]]``, one after another."""
    ends = np.cumsum(length)
    total = int(ends[-1]) if len(ends) else 0
    return values[np.repeat(start - (ends - length), length) + np.arange(total)]


@dataclass
class TokenIds:
    """Token ids of a batch of texts; text ``i`` has ``ids[first[i]:first[i + 1]]``."""

    ids: np.ndarray
    first: np.ndarray


class PretokenIds:
    """Ids of texts from an encoder of single pre-tokens, which is asked once for each.

    Ids found earlier are kept in ``2**bits`` slots, addressed by the
    pre-token's hash; the first one in a slot stays. After ``limit`` entries
    the slots are emptied, so a worker's memory does not grow with the corpus.
    """

    def __init__(
        self, encode: Callable[[Sequence[bytes]], Sequence[Sequence[int]]], bits: int = 21, limit: int = 700_000
    ) -> None:
        self.encode, self.bits, self.limit = encode, np.uint64(bits), limit
        self._reset()

    def _reset(self) -> None:
        self.key = np.zeros(1 << int(self.bits), np.uint64)
        self.start = np.zeros(len(self.key), np.int32)
        self.length = np.zeros(len(self.key), np.int32)
        self.pool = np.zeros(0, np.uint32)
        self.entries = 0

    def _encoded(self, raw: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        data = raw.tobytes()
        ids, lengths = [], []
        for at in range(0, len(start), ASKED):
            spans = zip(start[at : at + ASKED].tolist(), end[at : at + ASKED].tolist(), strict=True)
            found = self.encode([data[s:e] for s, e in spans])
            lengths.append(np.fromiter(map(len, found), np.int64, len(found)))
            ids.append(np.fromiter(chain.from_iterable(found), np.uint32, int(lengths[-1].sum())))
        return np.concatenate(ids), np.concatenate(lengths)

    def of(self, raw: np.ndarray, offsets: np.ndarray) -> TokenIds:
        """Ids of every text in a UTF-8 buffer."""
        start, first = split_pretokens(raw, offsets)
        end = np.r_[start[1:], len(raw)][: len(start)]
        hashes = span_hashes(raw, start, end)
        slot = (hashes >> (np.uint64(64) - self.bits)).astype(np.int64)
        where, length = self.start[slot].astype(np.int64), self.length[slot].astype(np.int64)
        missing = np.flatnonzero((self.key[slot] != hashes) | (length == 0))
        pool = self.pool
        if len(missing):
            keys, one, each = np.unique(hashes[missing], return_index=True, return_inverse=True)
            ids, lengths = self._encoded(raw, start[missing[one]], end[missing[one]])
            starts = len(pool) + np.cumsum(lengths) - lengths
            where[missing], length[missing] = starts[each], lengths[each]
            pool = np.r_[pool, ids]
            if self.entries + len(keys) > self.limit:
                self._reset()
            else:
                slots = slot[missing[one]]
                free = self.length[slots] == 0
                slots, keys, starts, lengths = slots[free], keys[free], starts[free], lengths[free]
                self.key[slots], self.start[slots], self.length[slots] = keys, starts, lengths
                self.pool = pool
                self.entries += len(keys)
        total = np.r_[0, np.cumsum(length)]
        return TokenIds(gathered(pool, where, length), total[first])
