"""64-bit hashes of all words of many texts at once, and of stretches of words."""

from __future__ import annotations

import numpy as np

BLANK = np.zeros(256, dtype=bool)
BLANK[[0x20, *range(0x09, 0x0E)]] = True


CHUNK_BYTES = 1 << 18


class Powers:
    """Powers of an odd number modulo 2**64 and of its inverse, for hashes of any stretch."""

    def __init__(self, base: int):
        self.base, self.inverse = base, pow(base, -1, 1 << 64)
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def stretches(self, values: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of ``values[first:end]`` for many stretches, from one running sum."""
        if len(self.up) <= len(values):
            n = len(values) + 1
            self.up, self.down = (np.cumprod(np.r_[np.uint64(1), np.full(n, b, dtype=np.uint64)], dtype=np.uint64)
                                  for b in (self.base, self.inverse))
        total = np.r_[np.uint64(0), np.cumsum(values * self.up[:len(values)], dtype=np.uint64)]
        return scramble((total[end] - total[first]) * self.down[first])


def scramble(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(31))


class WordHashes:
    """Hashes of the words of some texts, and of stretches of them."""

    def __init__(self):
        self.bytes, self.first, self.second = (Powers(b) for b in (
            0x9E3779B97F4A7C15, 0xD1342543DE82EF95, 0xDA942042E4DD58B5))

    def read(self, texts: list[bytes]) -> None:
        """Sets ``words`` (hashes), ``text`` (each word's text) and ``at`` (its position there)."""
        data = np.frombuffer(b" ".join([*texts, b""]), dtype=np.uint8)
        blank = BLANK[data]
        edge = np.diff(np.r_[True, blank, True].astype(np.int8))
        start, end = np.flatnonzero(edge == -1), np.flatnonzero(edge == 1)
        self.data, self.start, self.end = data, start, end
        self.words = np.empty(len(start), dtype=np.uint64)
        at = 0
        while at < len(start):  # some words at a time: powers and sums take many times the text's bytes
            to = max(at + 1, int(np.searchsorted(end, start[at] + CHUNK_BYTES)))
            values = data[start[at]:end[to - 1]].astype(np.uint64) + np.uint64(1)
            self.words[at:to] = self.bytes.stretches(values, start[at:to] - start[at], end[at:to] - start[at])
            at = to
        starts = np.cumsum([0, *(len(t) + 1 for t in texts)])
        self.count = np.diff(np.searchsorted(start, starts))
        self.text = np.repeat(np.arange(len(texts)), self.count)
        self.at = np.arange(len(start)) - np.repeat(np.cumsum(self.count) - self.count, self.count)

    def window(self, word: np.ndarray, size: int) -> np.ndarray:
        return self.first.stretches(self.words, word, word + size)

    def check(self, word: np.ndarray, size: int) -> np.ndarray:
        return self.second.stretches(self.words, word, word + size)
