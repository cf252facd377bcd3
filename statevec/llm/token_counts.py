"""Token counts under a unigram model, without building the tokens.

A unigram model splits a word into the pieces whose costs sum to the least.
The best cost of a prefix does not depend on what follows it, so words that
share a prefix share its scores: distinct words go into a trie, and each node
is scored once, from its ancestors. A word's count is read at its last node.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from statevec.llm.arrow import text_chunks, texts_of
from statevec.llm.byte_bpe import parse_ranks
from statevec.llm.hashing import slice_hashes
from statevec.llm.pretokens import distinct_slices

#: Words whose counts a worker keeps before it starts afresh (about 60 MB).
KEPT_WORDS = 500_000
#: Bytes of the longest words that go into the trie; longer ones are rare and go alone.
WIDTH = 24


def piece_costs(ranks: dict[bytes, int]) -> dict[bytes, float]:
    """Zipf's law as the unigram model: a piece's probability falls as one
    over its place in the vocabulary, single bytes standing last."""
    single = sum(len(t) == 1 for t in ranks)
    norm = log(sum(1 / (i + 1) for i in range(len(ranks))))
    place = lambda t, r: len(ranks) - single + r if len(t) == 1 else r - single
    return {t: log(max(place(t, r), 0) + 1) + norm for t, r in ranks.items()}


class Counter:
    """Counts tokens of words, keeping the counts of those it has met."""

    def __init__(self, costs: dict[bytes, float]) -> None:
        self.costs, self.longest = costs, max(map(len, costs))
        tokens = list(costs)
        ends = np.cumsum([len(t) for t in tokens])
        starts = ends - [len(t) for t in tokens]
        hashes = slice_hashes(np.frombuffer(b"".join(tokens), np.uint8), starts, ends)
        order = np.argsort(hashes)
        self.hashes, self.cost = hashes[order], np.array(list(costs.values()))[order]
        self.known: dict[int, int] = {}

    def count(self, word: bytes) -> int:
        """Tokens of the cheapest split of one word; of equals, the fewest."""
        best = [(0.0, 0)]
        for end in range(1, len(word) + 1):
            best.append(min(
                (best[start][0] + cost, best[start][1] + 1)
                for start in range(max(0, end - self.longest), end)
                if (cost := self.costs.get(word[start:end])) is not None
            ))
        return best[-1][1]

    def count_all(self, words: list[bytes]) -> list[int]:
        """``count`` of distinct words. Up to ``WIDTH`` bytes they share a
        trie: in sorted order, a word's node at some depth is its own only if
        the word before differs up to there. Each depth is scored at once."""
        counts = [0] * len(words)
        order = sorted((i for i, w in enumerate(words) if len(w) <= WIDTH), key=words.__getitem__)
        for i in (i for i, w in enumerate(words) if len(w) > WIDTH):
            counts[i] = self.count(words[i])
        if not order:
            return counts
        size = np.array([len(words[i]) for i in order])
        letters = np.frombuffer(b"".join(words[i].ljust(WIDTH, b"\0") for i in order), np.uint8)
        grid, rows = letters.reshape(-1, WIDTH), np.arange(len(order))
        differs = np.ones((len(order), WIDTH), bool)
        differs[1:] = np.logical_or.accumulate(grid[1:] != grid[:-1], axis=1)
        differs[1:] |= np.arange(WIDTH) >= size[:-1, None]  # the word before has ended
        cost = np.zeros((WIDTH + 1, len(order)))
        tokens = np.zeros((WIDTH + 1, len(order)), np.int64)
        for depth in range(1, size.max() + 1):
            own = np.flatnonzero(differs[:, depth - 1] & (size >= depth))
            starts = (own * WIDTH)[:, None] + np.arange(max(0, depth - self.longest), depth)
            ends = np.broadcast_to((own * WIDTH + depth)[:, None], starts.shape)
            wanted = slice_hashes(letters, starts.ravel(), ends.ravel())
            at = np.minimum(np.searchsorted(self.hashes, wanted), len(self.hashes) - 1)
            piece = np.where(self.hashes[at] == wanted, self.cost[at], np.inf).reshape(starts.shape)
            before = slice(max(0, depth - self.longest), depth)
            total = cost[before, own].T + piece
            least = total.min(axis=1)
            fewest = np.where(total == least[:, None], tokens[before, own].T, WIDTH).min(axis=1) + 1
            cost[depth, own], tokens[depth, own] = least, fewest
            owner = np.zeros(len(order), np.int64)
            owner[own] = own
            owner = np.maximum.accumulate(owner)  # words that share the node
            cost[depth], tokens[depth] = cost[depth, owner], tokens[depth, owner]
        for i, n in zip(order, tokens[size, rows].tolist()):
            counts[i] = n
        return counts

    def __call__(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Each text's number of tokens and of words."""
        distinct, words, which, counts = distinct_slices(texts)
        if len(self.known) > KEPT_WORDS:
            self.known = {}
        hashes = distinct.tolist()
        if new := [i for i, h in enumerate(hashes) if h not in self.known]:
            self.known.update(zip([hashes[i] for i in new], self.count_all([words[i] for i in new])))
        each = np.fromiter(map(self.known.__getitem__, hashes), np.int64, len(hashes))[which]
        upto = np.concatenate([[0], np.cumsum(each)])
        return np.diff(upto[np.concatenate([[0], np.cumsum(counts)])]), counts


@cache
def _counter(content: bytes) -> Counter:
    return Counter(piece_costs(parse_ranks(content)))


def count_tokens(docs: DataFrame, ranks_file: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Tokens and words of every whole text under the unigram model over the
    vocabulary in ``ranks_file`` (a ``.tiktoken`` file that the driver can open).

    Returns the id column, ``n_tokens`` and ``n_words``, one row for each row
    given, repeated ones too. A null or empty text counts 0. Other columns
    are not read.
    """
    with open(ranks_file, "rb") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(shared.value)
        for chunk in text_chunks(batches):
            tokens, words = counter(texts_of(chunk))
            yield pa.record_batch([chunk.column(0), pa.array(tokens), pa.array(words)], names=["id", "n_tokens", "n_words"])

    kind = docs.schema[id_column].dataType.simpleString()
    given = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return given.mapInArrow(run, f"id {kind}, n_tokens bigint, n_words bigint").withColumnRenamed("id", id_column)
