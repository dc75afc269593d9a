"""Hash the words of many texts at once with numpy.

Texts are processed in blocks of a few megabytes; a word is a maximal run of bytes of a
given class, so every non-ASCII character can count as a letter without decoding.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

BLOCK = 1 << 21  # bytes hashed at once; one longer text makes a block of its own
_FACTOR = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1


def byte_class(*ranges: tuple[int, int]) -> np.ndarray:
    """A table of the byte values that belong to words, from inclusive ranges."""
    out = np.zeros(256, bool)
    for first, last in ranges:
        out[first : last + 1] = True
    return out


ALPHANUMERIC = byte_class((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))
NOT_SPACE = ~byte_class((0x09, 0x0D), (0x20, 0x20))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finalizer of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 32
CODES = mix(np.arange(1, 257, dtype=np.uint64))  # one random-looking value per byte
LOWER_CODES = CODES[_LOWER]


class Powers:
    """Powers of an odd factor modulo 2**64 and of its inverse, grown on demand."""

    def __init__(self):
        self.up = self.down = np.ones(1, np.uint64)

    def get(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            def powers(factor: int) -> np.ndarray:
                steps = np.full(max(n, BLOCK), factor & _MASK, np.uint64)
                steps[0] = 1
                return np.multiply.accumulate(steps)

            self.up, self.down = powers(_FACTOR), powers(pow(_FACTOR, -1, 1 << 64))
        return self.up[:n], self.down[:n]


POWERS = Powers()


def prefix_sums(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums ``S`` and factors ``D`` such that ``(S[j] - S[i]) * D[i]`` identifies the codes from i to j."""
    up, down = POWERS.get(len(codes) + 1)
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * up[:-1], out=sums[1:])
    return sums, down


class Words(NamedTuple):
    """The words of a block of texts: text ``i`` owns the words ``first[i]`` to ``first[i + 1]``."""

    texts: slice
    first: np.ndarray
    hashes: np.ndarray


def word_blocks(texts: list[bytes], member: np.ndarray) -> Iterator[Words]:
    """64-bit hashes of the words (A-Z lower-cased) of all texts, in order."""
    start = 0
    while start < len(texts):
        stop, size = start, 0
        while stop < len(texts) and (stop == start or size + len(texts[stop]) < BLOCK):
            size += len(texts[stop]) + 1
            stop += 1
        yield hash_words(texts[start:stop], member, start)
        start = stop


class Located(NamedTuple):
    """Where the words of joined texts begin and end, and their 64-bit hashes (A-Z lower-cased)."""

    data: bytes
    begins: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray


def locate_words(texts: list[bytes], member: np.ndarray, between: bytes = b" ") -> Located:
    """The words of all texts, joined by ``between``, which is no part of a word."""
    joined = between.join(texts) + between
    data = np.frombuffer(joined, np.uint8)
    inside = np.concatenate(([False], member[data]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    begins, ends = edges[0::2], edges[1::2]
    sums, down = prefix_sums(LOWER_CODES[data])
    return Located(joined, begins, ends, mix((sums[ends] - sums[begins]) * down[begins]))


def first_words(texts: list[bytes], begins: np.ndarray) -> np.ndarray:
    """The number of the first word of each text, and the number of all words."""
    return np.concatenate(([0], np.searchsorted(begins, np.cumsum([len(t) + 1 for t in texts]))))


def hash_words(texts: list[bytes], member: np.ndarray, offset: int = 0) -> Words:
    """As ``word_blocks``, for texts that make one block."""
    words = locate_words(texts, member)
    return Words(slice(offset, offset + len(texts)), first_words(texts, words.begins), words.hashes)


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash for each run of ``n`` consecutive words; runs may cross texts, which the caller leaves out."""
    if len(hashes) < n:
        return np.zeros(0, np.uint64)
    sums, down = prefix_sums(hashes)
    return mix((sums[n:] - sums[:-n]) * down[: len(hashes) - n + 1])


def window_min(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each run of ``width`` values, by doubling."""
    out, span = values, 1
    while span < width:
        step = min(span, width - span)
        out = np.minimum(out[: len(out) - step], out[step:])
        span += step
    return out


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Mark the values that are the minimum of some run of ``width`` values (all of equal ones)."""
    if len(values) < width:
        return np.zeros(len(values), bool)
    low = window_min(values, width)
    edge = np.zeros(width - 1, values.dtype)
    highest = ~window_min(~np.concatenate((edge, low, edge)), width)
    return values == highest
