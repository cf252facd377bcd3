"""A wavelet matrix: token ids stored as bit-planes that answer queries.

Plane k holds the k-th highest bit of every id, after a stable sort by the
planes above. Counting ones up to a place leads from plane to plane, so a
token, its count or its places are found without unpacking the rest.
"""

from __future__ import annotations

import numpy as np


class WaveletMatrix:
    def __init__(self, n: int, zeros: list[int], planes: list[bytes]) -> None:
        """From what ``build`` stores; counts of ones are taken on opening."""
        self.n, self.zeros, self.packed = n, zeros, planes
        self._words: list[np.ndarray] | None = None

    @classmethod
    def build(cls, ids: np.ndarray, bits: int) -> WaveletMatrix:
        now, zeros, planes = ids.astype(np.uint16 if bits <= 16 else np.uint32), [], []
        for level in range(bits - 1, -1, -1):
            one = (now >> level) & 1 == 1
            planes.append(np.packbits(one, bitorder="little").tobytes())
            low = np.compress(~one, now)
            zeros.append(len(low))
            now = np.concatenate([low, np.compress(one, now)])
        return cls(len(ids), zeros, planes)

    def ids(self) -> np.ndarray:
        """All ids in order, from the lowest plane up."""
        wide = np.uint16 if len(self.packed) <= 16 else np.uint32
        now = np.zeros(self.n, wide)
        for bit, (zeros, plane) in enumerate(zip(self.zeros[::-1], self.packed[::-1])):
            one = np.unpackbits(np.frombuffer(plane, np.uint8), count=self.n, bitorder="little").view(bool)
            now[zeros:] |= wide(1 << bit)
            above = np.empty(self.n, wide)
            above[np.flatnonzero(~one)] = now[:zeros]
            above[np.flatnonzero(one)] = now[zeros:]
            now = above
        return now

    def _open(self) -> None:
        if self._words is None:
            pad = -(-self.n // 64) * 8 + 8
            self._words = [np.frombuffer(p.ljust(pad, b"\0"), np.uint64) for p in self.packed]
            self._ones = [np.concatenate([[0], np.cumsum(np.bitwise_count(w), dtype=np.int64)]) for w in self._words]

    def _rank(self, level: int, at: np.ndarray) -> np.ndarray:
        """Ones before each place."""
        word, bit = at >> 6, (at & 63).astype(np.uint64)
        below = self._words[level][word] & ((np.uint64(1) << bit) - np.uint64(1))
        return self._ones[level][word] + np.bitwise_count(below)

    def _select(self, level: int, which: np.ndarray, one: bool) -> np.ndarray:
        """The place of the n-th one, or zero, of a plane."""
        ones = self._ones[level]
        upto = ones if one else np.arange(len(ones)) * 64 - ones
        word = np.searchsorted(upto, which, side="right") - 1
        bits = np.unpackbits(self._words[level][word].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        hit = np.cumsum(bits == one, axis=1) == (which - upto[word] + 1)[:, None]
        return word * 64 + hit.argmax(axis=1)

    def access(self, at: np.ndarray) -> np.ndarray:
        """The ids at some places."""
        self._open()
        at = np.asarray(at, np.int64)
        found = np.zeros(len(at), np.int64)
        for level, zeros in enumerate(self.zeros):
            ones = self._rank(level, at)
            one = self._rank(level, at + 1) > ones
            found = found << 1 | one
            at = np.where(one, zeros + ones, at - ones)
        return found

    def _range(self, token: int, start: int, end: int) -> tuple[int, int]:
        self._open()
        if token >> len(self.zeros):
            return 0, 0
        ends = np.array([start, end], np.int64)
        for level, zeros in enumerate(self.zeros):
            ones = self._rank(level, ends)
            ends = zeros + ones if token >> (len(self.zeros) - 1 - level) & 1 else ends - ones
        return int(ends[0]), int(ends[1])

    def count(self, token: int, start: int = 0, end: int | None = None) -> int:
        """How often a token stands in a stretch."""
        first, last = self._range(token, start, self.n if end is None else end)
        return last - first

    def places(self, token: int) -> np.ndarray:
        """Where a token stands, in order."""
        first, last = self._range(token, 0, self.n)
        at = np.arange(first, last)
        if len(at):
            for level in range(len(self.zeros) - 1, -1, -1):
                one = bool(token >> (len(self.zeros) - 1 - level) & 1)
                at = self._select(level, at - self.zeros[level] * one, one)
        return at
