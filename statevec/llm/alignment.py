"""Aligning two tokenizers' tokens over the same texts.

Both tokenizers cut a text's bytes; where both end a token, a group of tokens
ends that stand for the same bytes. To find these places, the two ascending
lists of ends are merged. Diagonals through the merge, placed by binary search,
divide it into pieces of equal work whatever the lists look like. Each piece
notes the ends that both lists have, and groups that run over the edge of a
piece are stitched together.

No token of either tokenizer runs from one word into the space before the
next, so words are aligned once, however often they are met. Every token of a
group is linked with the other tokenizer's tokens there, and how many documents
link two ids is counted over the whole corpus.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from statevec.llm.arrow import text_chunks, texts_of
from statevec.llm.byte_bpe import Encoder, parse_ranks
from statevec.llm.components import Steps
from statevec.llm.hashing import slice_hashes

#: Ends that a piece of the merge takes.
PIECE = 1 << 16
#: Id pairs whose counts are sent to the executors at a time (about 35 MB).
PAIRS_AT_A_TIME = 2_000_000
#: Distinct id pairs that a task counts before it passes the counts on.
MOST_COUNTED = 1_000_000
#: Words that a worker keeps before it starts afresh (about 100 MB).
KEPT_WORDS = 300_000


def diagonals(a: np.ndarray, b: np.ndarray, piece: int = PIECE) -> tuple[np.ndarray, np.ndarray]:
    """Where pieces begin in two ascending lists, and the lists' lengths at
    last. Between them, pieces have ``piece`` entries each; equal entries, one
    of each list, stay in one piece."""
    at = np.arange(piece, len(a) + len(b), piece)
    low, high = np.maximum(at - len(b), 0), np.minimum(at, len(a))
    while (open_ := low < high).any():  # all diagonals at once
        middle = (low + high) // 2
        first = open_ & (a[np.minimum(middle, len(a) - 1)] <= b[np.clip(at - middle - 1, 0, len(b) - 1)])
        low, high = np.where(first, middle + 1, low), np.where(open_ & ~first, middle, high)
    i, j = low, at - low
    if len(a) and len(b):
        j = j + ((i > 0) & (j < len(b)) & (b[np.minimum(j, len(b) - 1)] == a[np.maximum(i, 1) - 1]))
    return np.concatenate([[0], i, [len(a)]]), np.concatenate([[0], j, [len(b)]])


def groups(a: np.ndarray, b: np.ndarray, piece: int = PIECE) -> tuple[np.ndarray, np.ndarray]:
    """The group of each token, from 0, by the tokens' ascending ends."""
    of_a, of_b, before = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64), 0
    i, j = diagonals(a, b, piece)
    for a0, a1, b0, b1 in zip(i[:-1], i[1:], j[:-1], j[1:]):
        ends, others = a[a0:a1], b[b0:b1]
        at = np.searchsorted(others, ends)
        both = ends[others[np.minimum(at, len(others) - 1)] == ends] if len(others) else ends[:0]
        # a group open at the piece's start goes on: it has the same number
        of_a[a0:a1] = before + np.searchsorted(both, ends)
        of_b[b0:b1] = before + np.searchsorted(both, others)
        before += len(both)
    return of_a, of_b


def _upto(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)


def _spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Numbers from each start on, as many as its size says."""
    return np.arange(sizes.sum()) + np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)


def _runs(*columns: np.ndarray) -> np.ndarray:
    """Where a run of rows with equal values begins, for sorted columns."""
    new = np.ones(len(columns[0]), bool)
    new[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    return np.flatnonzero(new)


class Vocabulary:
    """The bytes of each id's token."""

    def __init__(self, tokens: list[bytes]) -> None:
        self.length = np.array([len(t) for t in tokens], np.int64)
        self.first = np.cumsum(self.length) - self.length
        self.letters = np.frombuffer(b"".join(tokens), np.uint8)

    def spell(self, ids: np.ndarray) -> np.ndarray:
        """The tokens' bytes, joined."""
        return self.letters[_spread(self.first[ids], self.length[ids])]


def linked_pairs(a: np.ndarray, group_a: np.ndarray, b: np.ndarray, group_b: np.ndarray, owner: np.ndarray, wide: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct id pairs that each owner of groups links: owner, pair
    (``a * wide + b``) and how many links it has. Equal ids of a group are
    taken together first, so a long group needs no more room than its
    different ids do."""
    sides = []
    for ids, group in ((a, group_a), (b, group_b)):
        order = np.lexsort([ids, group])
        ids, group = ids[order], group[order]
        new = _runs(ids, group)
        sides.append((ids[new], group[new], np.diff(np.append(new, len(ids)))))
    (a, group_a, times_a), (b, group_b, times_b) = sides
    many = np.bincount(group_b, minlength=len(owner))
    partners = many[group_a]
    at = _spread((np.cumsum(many) - many)[group_a], partners)
    return _added(np.repeat(owner[group_a], partners), np.repeat(a, partners) * wide + b[at], np.repeat(times_a, partners) * times_b[at])


def _added(owner: np.ndarray, pair: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The times of equal pairs of an owner, added up."""
    order = np.lexsort([pair, owner])
    owner, pair, times = owner[order], pair[order], times[order]
    new = _runs(owner, pair)
    return owner[new], pair[new], np.add.reduceat(times, new) if len(new) else times


def split_words(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The texts' bytes joined, each with a space before it unless it is empty,
    where each word begins, and each text's number of words. A word begins at a
    space behind a character that is surely no white space in any sense."""
    spaced = [f" {t}".encode() if t else b"" for t in texts]
    letters = np.frombuffer(b"".join(spaced), np.uint8)
    back = lambda n: np.concatenate([np.zeros(min(n, len(letters)), np.uint8), letters[: max(len(letters) - n, 0)]])
    one, two, three = back(1), back(2), back(3)
    # white space beyond ASCII, and the mark that stands for a space in pieces
    doubtful = (one >= 0x80) & ((two == 0xC2) | ((three >= 0xE1) & (three <= 0xE3)))
    begins = (letters == 0x20) & (one > 0x20) & (one != 0x7F) & ~doubtful
    first = _upto(np.fromiter(map(len, spaced), np.int64, len(spaced)))
    begins[first[:-1][np.diff(first) > 0]] = True
    starts = np.flatnonzero(begins)
    return letters, starts, np.diff(np.searchsorted(starts, first))


class Aligner:
    """Aligns texts word by word, keeping the words it has met."""

    def __init__(self, ranks: bytes, model: bytes, kept: int = KEPT_WORDS) -> None:
        known, self.kept = parse_ranks(ranks), kept
        self.a, self.b = Encoder(known), sentencepiece.SentencePieceProcessor(model_proto=model)
        tokens = [b""] * (max(known.values()) + 1)
        for token, rank in known.items():
            tokens[rank] = token
        pieces = [self._bytes(i) for i in range(self.b.get_piece_size())]
        if any(b" " in p.lstrip(b" ") for p in pieces):
            raise ValueError("pieces that run on into the next word can't be aligned word by word")
        self.of_a, self.of_b, self.wide = Vocabulary(tokens), Vocabulary(pieces), len(pieces)
        # ids as text, before another id of the same kind and before whatever follows
        self.texts = [f"{i}{end}" for size, last in ((len(tokens), "|"), (len(pieces), ";")) for end in (",", last) for i in range(size)]
        self.space = self.b.encode("a ")[1:]  # a space at a text's end
        self._forget()

    def _bytes(self, i: int) -> bytes:
        piece = self.b.id_to_piece(i)
        return bytes([int(piece[3:-1], 16)]) if self.b.is_byte(i) else piece.replace("\u2581", " ").encode()

    def _forget(self) -> None:
        self.known: dict[int, int] = {}  # by a word's hash
        self.listed: list[str] = []
        self.numbers = np.zeros((0, 5), np.int64)  # tokens of each, groups, links, and whether both give the word back
        self.first, self.pair, self.times = np.zeros(1, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _learn(self, hashes: list[int], words: list[str]) -> None:
        a, many_a = self.a(words)
        each_b = [ids if w != " " else self.space for w, ids in zip(words, self.b.encode([w[1:] for w in words], num_threads=1))]
        many_b = np.fromiter(map(len, each_b), np.int64, len(words))
        b = np.fromiter((i for ids in each_b for i in ids), np.int64, many_b.sum())
        a, true = a.astype(np.int64), np.ones(len(words), np.int64)
        whole = np.frombuffer("".join(words).encode(), np.uint8)
        if not all(np.array_equal(v.spell(ids), whole) for v, ids in ((self.of_a, a), (self.of_b, b))):
            cut_a, cut_b = _upto(many_a), _upto(many_b)
            spelt = lambda v, ids, cut, k: v.spell(ids[cut[k] : cut[k + 1]]).tobytes()
            true = np.array([spelt(self.of_a, a, cut_a, k) == w.encode() == spelt(self.of_b, b, cut_b, k) for k, w in enumerate(words)], np.int64)
            a, b = a[np.repeat(true, many_a) > 0], b[np.repeat(true, many_b) > 0]
            many_a, many_b = many_a * true, many_b * true
        group_a, group_b = groups(np.cumsum(self.of_a.length[a]), np.cumsum(self.of_b.length[b]))  # words end a token in both
        n = int(group_a[-1]) + 1 if len(a) else 0
        size_a, size_b = np.bincount(group_a, minlength=n), np.bincount(group_b, minlength=n)
        word_of = np.zeros(n, np.int64)
        word_of[group_a] = np.repeat(np.arange(len(words)), many_a)
        word, pair, times = linked_pairs(a, group_a, b, group_b, word_of, self.wide)

        # the ids in the order in which they are listed, each with what follows it
        codes, last_a, last_b = np.zeros(len(a) + len(b), np.int64), np.zeros(len(a), bool), np.zeros(len(b), bool)
        last_a[np.cumsum(size_a) - 1] = last_b[np.cumsum(size_b) - 1] = True
        codes[np.arange(len(a)) + _upto(size_b)[group_a]] = a + last_a * len(self.of_a.length)
        codes[np.arange(len(b)) + _upto(size_a)[group_b + 1]] = 2 * len(self.of_a.length) + b + last_b * self.wide
        listed, upto = list(map(self.texts.__getitem__, codes.tolist())), _upto(many_a + many_b).tolist()

        self.known.update(zip(hashes, range(len(self.known), len(self.known) + len(words))))
        self.listed += ["".join(listed[x:y]) for x, y in zip(upto, upto[1:])]
        of_groups = [np.bincount(word_of, w, len(words)).astype(np.int64) for w in (np.ones(n), size_a * size_b)]
        self.numbers = np.vstack([self.numbers, np.column_stack([many_a, many_b, *of_groups, true])])
        self.first = np.append(self.first, self.first[-1] + np.cumsum(np.bincount(word, minlength=len(words))))
        self.pair, self.times = np.append(self.pair, pair), np.append(self.times, times)

    def __call__(self, texts: list[str]) -> tuple[np.ndarray, list[str], np.ndarray, np.ndarray, np.ndarray]:
        """For each text, its tokens of each kind, groups and links, and its
        groups listed; and for all texts: text, id pair and number of links."""
        if len(self.known) > self.kept:
            self._forget()
        letters, starts, many = split_words(texts)
        ends = np.append(starts[1:], len(letters))[: len(starts)]
        hashes, first, which = np.unique(slice_hashes(letters, starts, ends), return_index=True, return_inverse=True)
        names = hashes.tolist()
        if new := [i for i, h in enumerate(names) if h not in self.known]:
            whole = letters.tobytes()
            self._learn([names[i] for i in new], [whole[starts[first[i]] : ends[first[i]]].decode() for i in new])
        word = np.fromiter(map(self.known.__getitem__, names), np.int64, len(names))[which]
        text = np.repeat(np.arange(len(texts)), many)
        good = np.bincount(text, 1 - self.numbers[word, 4], len(texts)) == 0
        word, text, many = word[good[text]], text[good[text]], many * good
        upto = _upto(many)
        sums = np.vstack([np.zeros(4, np.int64), np.cumsum(self.numbers[word, :4], axis=0)])
        listed, cuts = list(map(self.listed.__getitem__, word.tolist())), upto.tolist()
        owner, word, times = _added(text, word, np.ones(len(word), np.int64))  # a text's distinct words
        sizes = self.first[word + 1] - self.first[word]
        at = _spread(self.first[word], sizes)
        linked = _added(np.repeat(owner, sizes), self.pair[at], np.repeat(times, sizes) * self.times[at])
        return sums[upto[1:]] - sums[upto[:-1]], ["".join(listed[x:y])[:-1] for x, y in zip(cuts, cuts[1:])], *linked


@cache
def _aligner(ranks: bytes, model: bytes) -> Aligner:
    return Aligner(ranks, model)


def align(
    docs: DataFrame, ranks_file: str, model_file: str, id_column: str = "doc_id", text_column: str = "text", pairs_at_a_time: int = PAIRS_AT_A_TIME,
) -> DataFrame:
    """Align a byte-level BPE with a piece model over every whole text.

    The first takes a space and the text, the second, which adds that space
    itself, the text. Returns, one row for each row given, the id column and

    * ``n_a``, ``n_b``, ``n_groups`` and ``n_links``: tokens of each, groups,
      and pairs of tokens in a group;
    * ``n_best``: links whose id pair is linked in as many documents as any
      pair with the same first id; ``count_sum``: these numbers of documents,
      added up over the links;
    * ``groups_sha256``: checksum of the groups, ``a1,a2|b1;a3|b2,b3``.

    Null and empty texts, and texts that a tokenizer doesn't give back, have
    no tokens: zeros and an empty string. Other columns are not read.
    """
    contents = []
    for name in (ranks_file, model_file):
        with open(name, "rb") as f:
            contents.append(f.read())
    shared = docs.sparkSession.sparkContext.broadcast(tuple(contents))  # two vocabularies: 1.5 MB
    numbers = ["n_a", "n_b", "n_groups", "n_links"]
    fields = {"row": pa.int64(), **dict.fromkeys(numbers, pa.int64()), "groups_sha256": pa.string(), "pairs": pa.binary(), "times": pa.binary(), "pair": pa.int64(), "n": pa.int64()}

    def rows(length: int, id_: pa.Array, **columns: pa.Array) -> pa.RecordBatch:
        return pa.record_batch([id_, *(columns.get(name, pa.nulls(length, type_)) for name, type_ in fields.items())], names=["id", *fields])

    def counted(seen: list[tuple[np.ndarray, np.ndarray]], kind: pa.DataType) -> Iterator[pa.RecordBatch]:
        pair, at = np.unique(np.concatenate([p for p, _ in seen]), return_inverse=True)
        n = np.bincount(at, np.concatenate([n for _, n in seen]), len(pair)).astype(np.int64)
        for k in range(0, len(pair), 1 << 16):
            some = slice(k, k + (1 << 16))
            yield rows(len(pair[some]), pa.nulls(len(pair[some]), kind), pair=pa.array(pair[some]), n=pa.array(n[some]))
        seen.clear()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, seen, held, kind = _aligner(*shared.value), [], 0, None
        row = TaskContext.get().partitionId() << 40  # tells rows apart whose ids are equal
        for chunk in text_chunks(batches):
            sums, listed, text, pair, times = aligner(texts_of(chunk))
            cuts = np.searchsorted(text, np.arange(chunk.num_rows + 1)).tolist()
            parts = [pa.array([v[x:y].tobytes() for x, y in zip(cuts, cuts[1:])], pa.binary()) for v in (pair, times)]
            digests = pa.array([sha256(t.encode()).hexdigest() if t else "" for t in listed])
            numbered = pa.array(np.arange(row, row + chunk.num_rows))
            row += chunk.num_rows
            yield rows(chunk.num_rows, chunk.column("id"), row=numbered, **dict(zip(numbers, map(pa.array, sums.T.copy()))), groups_sha256=digests, pairs=parts[0], times=parts[1])
            seen.append(np.unique(pair, return_counts=True))  # the texts that link them
            held, kind = held + len(seen[-1][0]), chunk.column("id").type
            if held > MOST_COUNTED:
                yield from counted(seen, kind)
                held = 0
        if held:
            yield from counted(seen, kind)

    steps = Steps(docs.sparkSession, "alignment")
    kind = docs.schema[id_column].dataType.simpleString()
    given = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    names = {pa.int64(): "bigint", pa.string(): "string", pa.binary(): "binary"}
    found = steps.store(given.mapInArrow(run, ", ".join([f"id {kind}", *(f"{name} {names[type_]}" for name, type_ in fields.items())])))
    texts = found.where("pair IS NULL").drop("pair", "n")

    wide = sentencepiece.SentencePieceProcessor(model_proto=contents[1]).get_piece_size()
    counts = found.where("pair IS NOT NULL").groupBy("pair").agg(F.sum("n").alias("n")).withColumn("a", F.expr(f"pair div {wide}"))
    most = counts.groupBy("a").agg(F.max("n").alias("most"))  # a row for each id of the first vocabulary at most
    counts = steps.store(counts.join(F.broadcast(most), "a").select("pair", "n", (F.col("n") == F.col("most")).alias("best")))

    def weighed(texts: DataFrame, part: DataFrame) -> DataFrame:
        """What the pairs of a part of the counts add to each text's sums."""
        known = part.orderBy("pair").toArrow()
        table = docs.sparkSession.sparkContext.broadcast(tuple(known[c].to_numpy() for c in ("pair", "n", "best")))  # about pairs_at_a_time

        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            pairs, n, best = table.value
            for batch in batches:
                pair, times = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.int64) for c in ("pairs", "times"))
                sizes = np.array([len(x) // 8 for x in batch.column("pairs").to_pylist()], np.int64)
                at = np.minimum(np.searchsorted(pairs, pair), max(len(pairs) - 1, 0))
                times = np.where(pairs[at] == pair, times, 0) if len(pairs) else times[:0]
                upto = _upto(sizes)
                sums = [np.diff(_upto(times * v[at])[upto]) if len(pairs) else np.zeros(len(sizes), np.int64) for v in (best, n)]
                kept = [c for c in batch.schema.names if c not in ("pairs", "times")]
                yield pa.record_batch([*(batch.column(c) for c in kept), *map(pa.array, sums)], names=[*kept, "n_best", "count_sum"])

        kept = [f for f in texts.schema.fields if f.name not in ("pairs", "times")]
        return texts.mapInArrow(run, ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in kept) + ", n_best bigint, count_sum bigint")

    columns = [F.col("id").alias(id_column), *numbers, "n_best", "count_sum", "groups_sha256"]
    parts = -(-counts.count() // pairs_at_a_time)
    if parts <= 1:
        return weighed(texts.drop("row"), counts).select(columns)
    # more pairs than fit a worker: take them in turns, and add up what each gives
    in_part = F.pmod(F.xxhash64("pair"), F.lit(parts))
    turns = [steps.store(weighed(texts.select("row", "pairs", "times"), counts.where(in_part == k))) for k in range(parts)]
    every = turns[0]
    for turn in turns[1:]:
        every = every.union(turn)
    sums = every.groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return texts.drop("pairs", "times").join(sums, "row").select(columns)
