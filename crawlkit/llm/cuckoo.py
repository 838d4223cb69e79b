"""A cuckoo filter over 16-byte keys that counts copies and forgets keys again; all keys of a call at once."""

from __future__ import annotations

import numpy as np

SLOTS = 4
#: Rounds of evictions after which a filter counts as full.
EVICTIONS = 500


class CuckooFilter:
    """Fingerprints of 16 bits, each in one of two buckets of four slots.

    A key may be put in several times. ``count`` never returns less than that,
    and seldom more. A filter that once overflowed is ``full``: it answers
    "many" for every key, so whoever asks has to look in the exact table.
    """

    def __init__(self, buckets: int, data: bytes | None = None, full: bool = False):
        self.slots = np.zeros((buckets, SLOTS), np.uint16) if data is None else np.frombuffer(data, np.uint16).reshape(-1, SLOTS).copy()
        self.full = full
        self.mask = len(self.slots) - 1  # the number of buckets is a power of two

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        halves = keys.view(np.uint64).reshape(-1, 2)
        prints = (halves[:, 1] & np.uint64(0xFFFF)).astype(np.uint16)
        prints[prints == 0] = 1  # zero marks an empty slot
        return prints, (halves[:, 0] & np.uint64(self.mask)).astype(np.int64)

    def _other(self, buckets: np.ndarray, prints: np.ndarray) -> np.ndarray:
        return buckets ^ ((prints.astype(np.int64) * 0x5BD1E995 >> 7) & self.mask)

    def count(self, keys: np.ndarray) -> np.ndarray:
        prints, first = self._places(keys)
        if self.full:
            return np.full(len(prints), 2 * SLOTS)
        second = self._other(first, prints)
        found = (self.slots[first] == prints[:, None]).sum(axis=1)
        return found + np.where(second != first, (self.slots[second] == prints[:, None]).sum(axis=1), 0)

    def add(self, keys: np.ndarray) -> None:
        prints, buckets = self._places(keys)
        for turn in range(EVICTIONS):
            if self.full or not len(prints):
                return
            # One fingerprint for each bucket at a time; it takes a free slot or throws another one out.
            into, chosen = np.unique(buckets, return_index=True)
            free = self.slots[into] == 0
            slot = np.where(free.any(axis=1), free.argmax(axis=1), turn % SLOTS)
            out = self.slots[into, slot]
            self.slots[into, slot] = prints[chosen]
            waits = np.ones(len(prints), bool)
            waits[chosen] = False
            evicted = out != 0
            prints, buckets = (
                np.r_[prints[waits], out[evicted]],
                np.r_[buckets[waits], self._other(into[evicted], out[evicted])],
            )
        self.full = True

    def remove(self, keys: np.ndarray) -> None:
        """Take out one copy of each key; keys that were never put in must not be given."""
        prints, first = self._places(keys)
        second = self._other(first, prints)
        while len(prints) and not self.full:
            # Keys that share fingerprint and buckets are taken out one after another.
            pair = np.minimum(first, second) << 16 | prints
            chosen = np.unique(pair, return_index=True)[1]
            here = self.slots[first[chosen]] == prints[chosen, None]
            bucket = np.where(here.any(axis=1), first[chosen], second[chosen])
            self.slots[bucket, (self.slots[bucket] == prints[chosen, None]).argmax(axis=1)] = 0
            waits = np.ones(len(prints), bool)
            waits[chosen] = False
            prints, first, second = prints[waits], first[waits], second[waits]
