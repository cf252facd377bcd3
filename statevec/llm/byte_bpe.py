"""Byte-level BPE: texts to token ids and back.

Slices come from ``pretokens``; each distinct slice is merged once and its
ids are kept, as words repeat far more often than they are new. Every token's
byte offset is kept too, so any stretch of a text can be decoded alone.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from statevec.llm.arrow import lists, text_chunks, texts_of
from statevec.llm.pretokens import distinct_slices

#: Slices whose ids a worker keeps before it starts afresh (about 80 MB).
KEPT_SLICES = 400_000
#: From this many bytes, the next pair to merge comes from a heap.
_LONG = 200
_NEVER = (1 << 31) - 1


@cache
def parse_ranks(content: bytes) -> dict[bytes, int]:
    """The ranks of a ``.tiktoken`` file: token bytes to id."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}


def merge(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Merge the bytes of a slice pair by pair, lowest rank first and leftmost
    among equals, until no two neighbours form a token."""
    if piece in ranks:
        return [ranks[piece]]
    if len(piece) >= _LONG:
        return _merge_long(piece, ranks)
    ends = list(range(len(piece) + 1))
    pair = [ranks.get(piece[i : i + 2], _NEVER) for i in range(len(piece) - 1)]
    while pair and (best := min(pair)) < _NEVER:
        i = pair.index(best)
        del ends[i + 1], pair[i]
        if i < len(pair):
            pair[i] = ranks.get(piece[ends[i] : ends[i + 2]], _NEVER)
        if i:
            pair[i - 1] = ranks.get(piece[ends[i - 1] : ends[i + 1]], _NEVER)
    return [ranks[piece[a:b]] for a, b in zip(ends, ends[1:])]


def _merge_long(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """``merge`` in n log n steps, for slices such as one repeated letter."""
    n = len(piece)
    after = list(range(1, n + 2))  # where the part that starts here ends
    before = list(range(-1, n))
    heap = [(ranks[p], i, i + 2) for i in range(n - 1) if (p := piece[i : i + 2]) in ranks]
    heapq.heapify(heap)
    gone = bytearray(n + 1)
    while heap:
        _, i, end = heapq.heappop(heap)
        if gone[i] or after[i] >= n or after[after[i]] != end:
            continue  # one of the two parts has changed since
        gone[after[i]] = 1
        after[i] = end
        if end < n:
            before[end] = i
            if (p := piece[i : after[end]]) in ranks:
                heapq.heappush(heap, (ranks[p], i, after[end]))
        if i and (p := piece[before[i] : end]) in ranks:
            heapq.heappush(heap, (ranks[p], before[i], end))
    return [ranks[piece[i : after[i]]] for i in range(n) if not gone[i]]


class Merger:
    """Merges many short slices at once: in every step each slice joins its
    own lowest-ranked pair, as ``merge`` would."""

    #: Slices up to so many bytes are worked on together; longer ones go to ``merge``.
    WIDTHS = (8, 16, 32)

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self.byte = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        pairs = sorted(
            (ranks[token[:cut]] << 32 | ranks[token[cut:]], rank)
            for token, rank in ranks.items()
            for cut in range(1, len(token))
            if token[:cut] in ranks and token[cut:] in ranks
        )
        self.pairs = np.array([p for p, _ in pairs], np.int64)
        self.joined = np.array([rank for _, rank in pairs], np.int32)

    def _join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The token that two neighbours form; ``_NEVER`` if none. -1 stands
        behind the last part."""
        key = np.where(right >= 0, left.astype(np.int64) << 32 | right, -1)
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where(self.pairs[at] == key, self.joined[at], np.int32(_NEVER))

    def __call__(self, pieces: list[bytes]) -> list[list[int]]:
        merged: list = [None] * len(pieces)
        size = np.fromiter(map(len, pieces), np.int64, len(pieces))
        for narrow, width in zip((0, *self.WIDTHS), self.WIDTHS):
            rows = np.flatnonzero((size > narrow) & (size <= width))
            if len(rows):
                chosen = [pieces[i] for i in rows.tolist()]
                for i, ids in zip(rows.tolist(), self._merge(chosen, size[rows], width)):
                    merged[i] = ids
        for i in np.flatnonzero(size > self.WIDTHS[-1]).tolist():
            merged[i] = merge(pieces[i], self.ranks)
        for i, piece in enumerate(pieces):
            if piece in self.ranks:  # a token as it stands
                merged[i] = [self.ranks[piece]]
        return merged

    def _merge(self, pieces: list[bytes], size: np.ndarray, width: int) -> list[list[int]]:
        letters = np.frombuffer(b"".join(p.ljust(width, b"\0") for p in pieces), np.uint8).reshape(-1, width)
        columns = np.arange(width)
        parts = np.where(columns < size[:, None], self.byte[letters], np.int32(-1))
        parts = np.hstack([parts, np.full((len(parts), 2), -1, np.int32)])
        pair = self._join(parts[:, :-2], parts[:, 1:-1])
        result, rows = np.full((len(pieces), width), -1, np.int32), np.arange(len(pieces))
        while len(rows):
            best = pair.argmin(axis=1)
            here = np.arange(len(rows))
            token = pair[here, best]
            over = token == _NEVER
            if over.any():
                result[rows[over]] = parts[over, :width]
                go = ~over
                rows, parts, pair, best, token = rows[go], parts[go], pair[go], best[go], token[go]
                here = np.arange(len(rows))
            behind = columns[None, 1:] > best[:, None]
            parts[:, 1:width] = np.where(behind, parts[:, 2 : width + 1], parts[:, 1:width])
            pair[:, 1:-1] = np.where(behind[:, :-1], pair[:, 2:], pair[:, 1:-1])
            pair[:, -1] = _NEVER
            parts[here, best] = token
            pair[here, best] = self._join(token, parts[here, best + 1])
            inner = np.flatnonzero(best)
            at = best[inner]
            pair[inner, at - 1] = self._join(parts[inner, at - 1], token[inner])
        n = (result >= 0).sum(axis=1).tolist()
        return [ids[:k] for ids, k in zip(result.tolist(), n)]


class Encoder:
    """Encodes chunks of texts, keeping the ids of the slices it has met."""

    def __init__(self, ranks: dict[bytes, int], kept: int = KEPT_SLICES) -> None:
        self.ranks, self.kept = ranks, kept
        self.length = np.zeros(max(ranks.values()) + 1, np.int32)
        for token, rank in ranks.items():
            self.length[rank] = len(token)
        self.merger = Merger(ranks)
        self._forget()

    def _forget(self) -> None:
        self.known: dict[int, int] = {}  # by a slice's hash
        self.ids, self.ends = np.empty(1 << 16, np.int32), np.zeros(1 << 16, np.int64)
        self.n = 0

    def _learn(self, hashes: list[int], pieces: list[bytes]) -> None:
        merged = self.merger(pieces)
        first = len(self.known)
        self.known.update(zip(hashes, range(first, first + len(pieces))))
        sizes = np.fromiter(map(len, merged), np.int64, len(merged))
        flat = np.fromiter(chain.from_iterable(merged), np.int32, sizes.sum())
        while self.n + len(flat) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.empty_like(self.ids)])
        while len(self.known) + 1 > len(self.ends):
            self.ends = np.concatenate([self.ends, np.zeros_like(self.ends)])
        self.ids[self.n : self.n + len(flat)] = flat
        self.ends[first + 1 : first + 1 + len(pieces)] = self.n + np.cumsum(sizes)
        self.n += len(flat)

    def __call__(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All texts' ids joined, and each text's number of ids."""
        if len(self.known) > self.kept:
            self._forget()
        distinct, pieces, which, counts = distinct_slices(texts)
        hashes = distinct.tolist()
        if new := [i for i, h in enumerate(hashes) if h not in self.known]:
            self._learn([hashes[i] for i in new], [pieces[i] for i in new])
        at = np.fromiter(map(self.known.__getitem__, hashes), np.int64, len(hashes))[which]
        sizes = self.ends[at + 1] - self.ends[at]
        upto = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.ids[np.arange(upto[-1]) + np.repeat(self.ends[at] - upto[:-1], sizes)]
        return ids, np.diff(upto[np.concatenate([[0], np.cumsum(counts)])])


@cache
def _encoder(content: bytes) -> Encoder:
    return Encoder(parse_ranks(content))


def encode(docs: DataFrame, ranks_file: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Token ids of every whole text.

    Returns the id column, ``ids`` and ``offsets``, the UTF-8 byte at which
    each token starts. Rows stay one to one, repeated ones too; a null or
    empty text has no ids. Other columns are not read and don't come back.
    ``ranks_file`` is a ``.tiktoken`` file that the driver can open.
    """
    with open(ranks_file, "rb") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())  # a vocabulary: about 1 MB

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value)
        for chunk in text_chunks(batches):
            ids, counts = encoder(texts_of(chunk))
            width = encoder.length[ids].astype(np.int64)
            start = np.cumsum(width) - width
            first = np.cumsum(counts) - counts
            base = np.append(start, 0)[np.minimum(first, len(start))]
            yield pa.record_batch(
                [chunk.column(0), lists(ids, counts, pa.int32()), lists((start - np.repeat(base, counts)).astype(np.int32), counts, pa.int32())],
                names=["id", "ids", "offsets"],
            )

    kind = docs.schema[id_column].dataType.simpleString()
    given = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    # a stored table is read by no more tasks than it has row groups, which may be few
    dealt = given.repartition("id", "text")
    return dealt.mapInArrow(run, f"id {kind}, ids array<int>, offsets array<int>").withColumnRenamed("id", id_column)


def decode(tokens: DataFrame, ranks_file: str, id_column: str = "doc_id") -> DataFrame:
    """The bytes that ``encode``'s rows stand for, as column ``decoded``, next
    to the columns given. Each token's bytes are laid at its offset. No ids
    give no bytes; a null list gives null."""
    with open(ranks_file, "rb") as f:
        shared = tokens.sparkSession.sparkContext.broadcast(f.read())

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        flat, first, length = _token_bytes(shared.value)
        for batch in batches:
            for row in range(0, batch.num_rows, 256):
                part = batch.slice(row, 256)
                decoded = []
                for ids, offsets in zip(part.column("ids"), part.column("offsets")):
                    if not ids.is_valid:
                        decoded.append(None)
                        continue
                    i, at = ids.values.to_numpy(), offsets.values.to_numpy().astype(np.int64)
                    size = length[i]
                    decoded.append(flat[np.arange(size.sum()) + np.repeat(first[i] - at, size)].tobytes())
                yield pa.record_batch([*part.columns, pa.array(decoded, pa.binary())], names=[*part.schema.names, "decoded"])

    kind = tokens.schema[id_column].dataType.simpleString()
    given = tokens.select(F.col(id_column).alias("id"), "ids", "offsets")
    return given.mapInArrow(run, f"id {kind}, ids array<int>, offsets array<int>, decoded binary").withColumnRenamed("id", id_column)


@cache
def _token_bytes(content: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every token's bytes joined, where each starts, and its length, by id."""
    ranks = parse_ranks(content)
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    length = np.array([len(t) for t in tokens], np.int64)
    return np.frombuffer(b"".join(tokens), np.uint8), np.cumsum(length) - length, length
