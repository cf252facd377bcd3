"""64-bit hashes of many slices of one byte string at once.

Two different slices share a hash with a chance of about one in 2^64.
"""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15 | 3  # odd, so that it has an inverse modulo 2^64
_LETTERS = np.random.default_rng(20240601).integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def _grow(n: int) -> None:
    """Have powers of the base and of its inverse for n places."""
    global _powers, _inverses
    if len(_powers) < n:
        n = max(n, 1 << 16)
        inverse = pow(_BASE, -1, 1 << 64)
        for name, base in (("_powers", _BASE), ("_inverses", inverse)):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            globals()[name] = np.cumprod(steps, dtype=np.uint64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def slice_hashes(letters: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of ``letters[start:end]`` for each pair of positions."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    _grow(len(letters) + 1)
    upto = np.zeros(len(letters) + 1, np.uint64)
    np.cumsum(_LETTERS.take(letters) * _powers[: len(letters)], out=upto[1:])
    inside = (upto.take(ends) - upto.take(starts)) * _inverses.take(starts)
    return mix(inside + (ends - starts).astype(np.uint64))
