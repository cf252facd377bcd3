"""Words and word shingles of many texts at once, as hashes.

Words are runs of bytes other than space and U+0009 to U+000D. Arrays run over
all texts of a batch; ``counts`` says how many entries belong to each text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from statevec.llm.hashing import mix, slice_hashes

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_APART = np.ones(256, bool)  # ASCII other than letters and digits
_APART[[*range(ord("0"), ord("9") + 1), *range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1), *range(128, 256)]] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column joined, and where each text starts
    (with the total length at the end). Null counts as empty."""
    column = pc.fill_null(column, "")
    wide = np.int64 if pa.types.is_large_string(column.type) else np.int32
    ends = np.frombuffer(column.buffers()[1], wide)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = column.buffers()[2]
    letters = np.frombuffer(data, np.uint8)[ends[0] : ends[-1]] if data else np.zeros(0, np.uint8)
    return letters, ends - ends[0]


def per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many flags are set in each text's stretch."""
    return np.diff(np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])[offsets])


@dataclass
class Words:
    letters: np.ndarray  # bytes of all texts
    offsets: np.ndarray  # where each text starts
    starts: np.ndarray  # of each word, as bytes
    ends: np.ndarray
    counts: np.ndarray  # words of each text

    @classmethod
    def of(cls, column: pa.Array, lower: bool = False, marks: bool = True) -> Words:
        """The words of each text; ``lower`` turns A-Z into a-z first. Without
        ``marks``, ASCII punctuation separates words as space does."""
        letters, offsets = text_bytes(column)
        if lower:
            letters = _LOWER.take(letters)
        inside = np.zeros(len(letters) + 2, bool)
        inside[1:-1] = ~(_SPACE if marks else _APART).take(letters)
        edge = inside[1:] != inside[:-1]
        cuts = offsets[1:-1]  # a word ends with its text
        cuts = cuts[inside[cuts] & inside[cuts + 1]]
        places = np.flatnonzero(edge)
        starts, ends = places[::2], places[1::2]
        if len(cuts):
            cuts = np.unique(cuts)
            starts, ends = np.sort(np.concatenate([starts, cuts])), np.sort(np.concatenate([ends, cuts]))
        counts = np.diff(np.searchsorted(starts, offsets))
        return cls(letters, offsets, starts, ends, counts)

    def hashes(self) -> np.ndarray:
        """A hash of each word, never 0."""
        return slice_hashes(self.letters, self.starts, self.ends) | np.uint64(1)


def shingles(words: np.ndarray, counts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words, the word at which each starts
    (over all texts), and each text's number of them. A text with fewer words
    has its whole sequence as its only one; a text without words has none."""
    many = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    first = np.cumsum(counts) - counts
    shift = np.cumsum(many) - many
    starts = np.arange(many.sum()) + np.repeat(first - shift, many)
    left = np.repeat(first + counts, many) - starts  # words from here to the text's end
    padded = np.concatenate([words, np.zeros(width, np.uint64)])
    out = np.zeros(len(starts), np.uint64)
    for k in range(width):
        word = padded[starts + k]
        word[left <= k] = 0
        out = mix(out * np.uint64(0x9E3779B97F4A7C15) + word)
    return out, starts, many
