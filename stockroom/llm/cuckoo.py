"""Cuckoo filter: a compact set of 64-bit keys that supports deletion."""

from __future__ import annotations

from array import array
from collections.abc import Iterable

SLOTS = 4
MAX_KICKS = 200
_SPREAD = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1


class FilterFull(Exception):
    """No free slot was found; rebuild the filter larger from the stored keys."""


class CuckooFilter:
    """16-bit fingerprints in buckets of four; each key has two candidate buckets.

    Membership has no false negatives for live keys and about one false positive in
    8,000, so a hit must be verified against the exact keys.  Only keys that were
    added may be removed.
    """

    def __init__(self, capacity: int):
        self.buckets = 1 << max(2, (max(capacity, 1) * 5 // (4 * SLOTS)).bit_length())
        self.table = array("H", bytes(2 * SLOTS * self.buckets))

    @classmethod
    def holding(cls, keys: Iterable[int], capacity: int) -> CuckooFilter:
        """A filter with the given stored keys, doubled until they all fit."""
        keys = array("Q", keys)
        while True:
            out = cls(capacity)
            try:
                for key in keys:
                    out.add(key)
                return out
            except FilterFull:
                capacity *= 2

    def _place(self, key: int) -> tuple[int, int, int]:
        mixed = (key * _SPREAD) & _MASK
        mark = (mixed >> 48) or 1
        first = (mixed >> 8) & (self.buckets - 1)
        return mark, first, self._other(first, mark)

    def _other(self, bucket: int, mark: int) -> int:
        return bucket ^ ((mark * 0x5BD1E995 >> 3) & (self.buckets - 1))

    def _find(self, bucket: int, mark: int) -> int:
        for slot in range(bucket * SLOTS, bucket * SLOTS + SLOTS):
            if self.table[slot] == mark:
                return slot
        return -1

    def __contains__(self, key: int) -> bool:
        mark, first, second = self._place(key)
        return self._find(first, mark) >= 0 or self._find(second, mark) >= 0

    def add(self, key: int) -> None:
        """Insert one key, moving earlier fingerprints to their other bucket where needed."""
        mark, first, second = self._place(key)
        for bucket in (first, second):
            slot = self._find(bucket, 0)
            if slot >= 0:
                self.table[slot] = mark
                return
        moved, bucket = [], second
        for kick in range(MAX_KICKS):
            slot = bucket * SLOTS + kick % SLOTS
            moved.append((slot, self.table[slot]))
            self.table[slot], mark = mark, self.table[slot]
            bucket = self._other(bucket, mark)
            free = self._find(bucket, 0)
            if free >= 0:
                self.table[free] = mark
                return
        for slot, old in reversed(moved):
            self.table[slot] = old
        raise FilterFull

    def remove(self, key: int) -> None:
        """Delete one earlier insertion of the key."""
        mark, first, second = self._place(key)
        for bucket in (first, second):
            slot = self._find(bucket, mark)
            if slot >= 0:
                self.table[slot] = 0
                return
        raise KeyError(key)
