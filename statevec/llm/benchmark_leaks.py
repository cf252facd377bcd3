"""Benchmark items that stand in documents.

Windows as long as an item slide over every document and are reduced to a
64-bit SimHash of their word pairs. Two fingerprints within the radius agree
nearly in one of four blocks, so a table of each block's near values finds all
of them. What it finds is compared exactly: by the weighted share of five-word
shingles that item and passage have in common.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cached_property
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from statevec.llm.arrow import text_chunks, texts_of
from statevec.llm.hashing import mix
from statevec.llm.words import Words, shingles

#: Bits in which the fingerprints of a passage and its copy may differ.
RADIUS = 11
#: Windows start at every STEP-th word; items are fingerprinted from as many
#: first words, so an exact copy always has a window equal to one of its item.
STEP = 4
WIDTH = 5
LEAST_SIMILARITY = 0.8
#: Items that one pass over the documents looks for.
ITEMS_A_PASS = 20_000


def _folded(texts: list[str]) -> Words:
    """The words of each text without regard to the case of letters of any alphabet."""
    return Words.of(pa.array([t.casefold() for t in texts], pa.string()), marks=False)


def _fingerprints(sums: np.ndarray, starts: np.ndarray, length: int, lane: type) -> np.ndarray:
    """SimHashes of the ``length`` words from each start on, by ``_bit_sums``."""
    pairs = max(length - 1, 1)
    ones = np.ascontiguousarray((sums.take(starts + pairs, axis=1) - sums.take(starts, axis=1)).T).view(lane)
    return np.packbits(ones > pairs // 2, axis=1).view(np.uint64)[:, 0]


def _bit_sums(words: np.ndarray, lane: type) -> np.ndarray:
    """For each bit, how many word pairs before each place have it set.

    Several counters share one 64-bit integer, each in a lane of its own. Sums
    run over from lane to lane, but the difference of two doesn't, as long as
    a lane can hold the number of pairs between them.
    """
    pairs = mix(words * np.uint64(3) + np.append(words[1:], np.uint64(0)))
    bits = np.unpackbits(pairs.view(np.uint8).reshape(-1, 8), axis=1).astype(lane, copy=False).view(np.uint64)
    sums = np.zeros((bits.shape[1], len(words) + 1), np.uint64)
    np.cumsum(np.ascontiguousarray(bits.T), axis=1, out=sums[:, 1:])
    return sums


def _weighted(words: np.ndarray, sizes: np.ndarray) -> dict[int, int]:
    """Shingles and their weights, in letters; repeated ones add up."""
    found, starts, _ = shingles(words, np.array([len(words)]), WIDTH)
    upto = np.concatenate([[0], np.cumsum(sizes)])
    weights = upto[np.minimum(starts + WIDTH, len(words))] - upto[starts]
    total: dict[int, int] = {}
    for shingle, weight in zip(found.tolist(), weights.tolist()):
        total[shingle] = total.get(shingle, 0) + weight
    return total


def _similarity(a: dict[int, int], b: dict[int, int]) -> float:
    common = sum(min(w, b[s]) for s, w in a.items() if s in b)
    return common / (sum(a.values()) + sum(b.values()) - common)


class Items:
    """Items by the length of their windows, and tables of their fingerprints."""

    def __init__(self, texts: list[str]) -> None:
        self.texts = texts

    def __getstate__(self) -> dict:
        return {"texts": self.texts}

    @cached_property
    def shingles(self) -> list[dict[int, int]]:
        return [_weighted(h, s) for h, s in self._words]

    @cached_property
    def _words(self) -> list[tuple[np.ndarray, np.ndarray]]:
        found = _folded(self.texts)
        cuts = np.cumsum(found.counts)[:-1]
        return list(zip(np.split(found.hashes(), cuts), np.split(found.ends - found.starts, cuts)))

    @cached_property
    def lane(self) -> type:
        """An integer type that can count the word pairs of every item."""
        return np.uint8 if max((len(words) for words, _ in self._words), default=0) < 256 else np.uint32

    @cached_property
    def by_length(self) -> dict[int, tuple[int, np.ndarray, np.ndarray, np.ndarray, list]]:
        """For each window length: the step of windows, all fingerprints, the
        item and first word of each, and a table for each block."""
        groups: dict[tuple[int, int], list[tuple[int, int, int]]] = {}
        for item, (words, _) in enumerate(self._words):
            step = STEP if len(words) >= 4 * STEP else 1
            length = (len(words) - step + 1) // step * step
            if length:
                some = np.arange(step)
                for first, mark in zip(some.tolist(), _fingerprints(_bit_sums(words, self.lane), some, length, self.lane).tolist()):
                    groups.setdefault((length, step), []).append((mark, item, first))
        return {length: (step, *self._table(found)) for (length, step), found in groups.items()}

    @staticmethod
    def _table(found: list[tuple[int, int, int]]) -> tuple[np.ndarray, np.ndarray, np.ndarray, list]:
        marks = np.array([f[0] for f in found], np.uint64)
        near = RADIUS // 4  # some block differs in no more bits than that
        masks = np.array([sum(1 << b for b in bits) for n in range(near + 1) for bits in combinations(range(16), n)], np.uint16)
        tables = []
        for block in marks.view(np.uint16).reshape(-1, 4).T:
            values = (block[:, None] ^ masks).ravel()
            order = np.argsort(values, kind="stable")
            tables.append((np.searchsorted(values[order], np.arange((1 << 16) + 1)), order // len(masks)))
        return marks, np.array([f[1] for f in found]), np.array([f[2] for f in found]), tables

    def leaks(self, texts: list[str]) -> dict[tuple[int, int], tuple[float, int]]:
        """For text and item: the similarity of the best passage and its first word."""
        words = _folded(texts)
        hashes, sizes = words.hashes(), words.ends - words.starts
        ends = np.cumsum(words.counts)
        begins = ends - words.counts
        sums, best, tried = _bit_sums(hashes, self.lane), {}, set()
        for length, (step, marks, item, first, tables) in self.by_length.items():
            many = np.maximum((words.counts - length) // step + 1, 0)
            text = np.repeat(np.arange(len(many)), many)
            starts = begins[text] + step * (np.arange(len(text)) - np.repeat(np.cumsum(many) - many, many))
            if not len(starts):
                continue
            prints = _fingerprints(sums, starts, length, self.lane)
            for block, (cuts, entries) in zip(prints.view(np.uint16).reshape(-1, 4).T, tables):
                low = cuts[block]
                n = cuts[block.astype(np.int64) + 1] - low
                window = np.repeat(np.arange(len(n)), n)
                which = entries[np.arange(len(window)) + np.repeat(low - (np.cumsum(n) - n), n)]
                close = np.bitwise_count(prints[window] ^ marks[which]) <= RADIUS
                for w, k in zip(window[close].tolist(), which[close].tolist()):
                    t, i = int(text[w]), int(item[k])
                    start = max(int(starts[w] - first[k]), int(begins[t]))
                    if (start, i) in tried:
                        continue
                    tried.add((start, i))
                    passage = slice(start, min(start + len(self._words[i][0]), int(ends[t])))
                    alike = _similarity(self.shingles[i], _weighted(hashes[passage], sizes[passage]))
                    if alike >= LEAST_SIMILARITY:
                        best[t, i] = max(best.get((t, i), (0.0, 0)), (alike, int(begins[t]) - start))
        return {key: (alike, -place) for key, (alike, place) in best.items()}


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text", item_column: str = "item_id") -> DataFrame:
    """Documents that hold an item of a benchmark.

    Returns a row for each document and item: the id column, the item's,
    ``similarity`` (0.8 or more, of the best passage) and ``first_word``,
    where it starts. Case, of any alphabet, and ASCII punctuation don't count. Documents without
    an item have no row, nor have items without words; repeated documents have
    a row each. Items are read by the driver, as benchmarks are small; more
    than ``ITEMS_A_PASS`` take several passes.
    """
    items = benchmark.select(item_column, "text").where("text IS NOT NULL").distinct().orderBy(item_column, "text").toArrow()
    kind = docs.schema[id_column].dataType.simpleString()
    item_kind = benchmark.schema[item_column].dataType.simpleString()
    given = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    found = None
    for start in range(0, max(len(items), 1), ITEMS_A_PASS):
        some = items.slice(start, ITEMS_A_PASS)
        ids, known = some[item_column].combine_chunks(), Items(some["text"].to_pylist())
        shared = docs.sparkSession.sparkContext.broadcast((ids, known))

        def run(batches: Iterable[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            ids, known = shared.value
            for chunk in text_chunks(batches, size=1 << 19):
                leaks = known.leaks(texts_of(chunk))
                text, item = (pa.array([key[k] for key in leaks], pa.int64()) for k in (0, 1))
                alike, place = pa.array([v[0] for v in leaks.values()], pa.float64()), pa.array([v[1] for v in leaks.values()], pa.int64())
                yield pa.record_batch([chunk.column("id").take(text), ids.take(item), alike, place], names=["id", "item", "similarity", "first_word"])

        rows = given.mapInArrow(run, f"id {kind}, item {item_kind}, similarity double, first_word bigint")
        found = rows if found is None else found.union(rows)
    return found.withColumnRenamed("id", id_column).withColumnRenamed("item", item_column)
