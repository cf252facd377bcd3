"""Toxicity by comparison with labelled examples.

A text is scored by the examples most like it, by the cosine of TF-IDF
vectors over the words that toxic examples have far more often than others. The examples lie
in an inverted index in blocks; a block whose largest weights can't reach the
nearest ones found so far is passed over, so the result is exact. Votes count
by nearness, and the nearest examples are returned as evidence.

Copies of examples are also told by their runs of words, whatever words those
are: a copy of a toxic text is toxic. Only the smallest hashes of an example's
runs are kept for this, so the index has a bounded size however long the
examples are.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from statevec.llm.arrow import lists, text_chunks
from statevec.llm.components import stored
from statevec.llm.labelled import sample
from statevec.llm.words import Words, shingles

#: Most labelled examples.
MOST_EXAMPLES = 20_000
#: How far a word's share of toxic examples must be from chance (a likelihood ratio).
LEAST_STRENGTH = 12
#: Nearest distinct examples that vote, and votes of the overall share.
NEIGHBOURS = 25
PRIOR_VOTES = 1.0
BLOCK = 64
#: Blocks with the highest bounds, searched before the rest is bounded by what they hold.
FIRST_BLOCKS = 8
#: Runs of so many words tell copies, of which a text keeps so many; from this
#: similarity on an example counts as a copy.
WIDTH = 5
KEPT_RUNS = 64
COPY = 0.8


def _sketches(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The ``KEPT_RUNS`` smallest distinct hashes of each text's runs of words,
    ascending, and each text's number of them."""
    words = Words.of(column, lower=True, marks=False)
    found, _, many = shingles(words.hashes(), words.counts, WIDTH)
    text = np.repeat(np.arange(len(many)), many)
    order = np.lexsort([found, text])
    found, text = found[order], text[order]
    new = np.ones(len(found), bool)
    new[1:] = (found[1:] != found[:-1]) | (text[1:] != text[:-1])
    found, text = found[new], text[new]
    sizes = np.bincount(text, minlength=len(many))
    kept = np.arange(len(found)) - np.repeat(np.cumsum(sizes) - sizes, sizes) < KEPT_RUNS
    return found[kept], np.minimum(sizes, KEPT_RUNS)


def _overlap(a: np.ndarray, b: np.ndarray) -> float:
    """The Jaccard similarity of two texts by their sketches: exact for texts
    of up to half ``KEPT_RUNS`` runs, else an estimate; 1 for equal texts."""
    union = np.union1d(a, b)[:KEPT_RUNS]
    return float((np.isin(union, a) & np.isin(union, b)).mean()) if len(union) else 0.0


class Copies:
    """Distinct sketches of examples, with the votes of each and one of its
    examples, and for each hash the sketches that hold it."""

    def __init__(self, hashes: np.ndarray, sizes: np.ndarray, labels: np.ndarray) -> None:
        same: dict[bytes, list[int]] = {}
        parts = np.split(hashes, np.cumsum(sizes)[:-1])
        for i, part in enumerate(parts):
            if len(part):
                same.setdefault(part.tobytes(), []).append(i)
        self.sketches = [parts[g[0]] for g in same.values()]
        self.members = [g[0] for g in same.values()]
        self.votes = np.array([[len(g), labels[g].sum()] for g in same.values()], float).reshape(-1, 2)
        self.prior = (labels.sum() + 0.5) / (len(labels) + 1)
        flat = np.concatenate([np.zeros(0, np.uint64), *self.sketches])
        order = np.argsort(flat, kind="stable")
        self.owner = np.repeat(np.arange(len(self.sketches)), [len(x) for x in self.sketches])[order]
        self.hashes, self.first = np.unique(flat[order], return_index=True)
        self.first = np.append(self.first, len(flat))
        self.seen: dict[bytes, tuple[float, list[int]] | None] = {}

    def _vote(self, sketch: np.ndarray) -> tuple[float, list[int]] | None:
        at = np.searchsorted(self.hashes, sketch)
        at = at[self.hashes[np.minimum(at, len(self.hashes) - 1)] == sketch]
        if len(at) < COPY * len(sketch):  # copies share as many of the smallest
            return None
        common = np.bincount(np.concatenate([self.owner[self.first[k] : self.first[k + 1]] for k in at]))
        likely = np.flatnonzero(common >= COPY * len(sketch)).tolist()
        near = sorted((-alike, k) for k in likely if (alike := _overlap(sketch, self.sketches[k])) >= COPY)
        if not near:
            return None
        every, toxic = (np.array([[s * s] for s, _ in near]) * self.votes[[k for _, k in near]]).sum(axis=0)
        return float((toxic + PRIOR_VOTES * self.prior) / (every + PRIOR_VOTES)), [self.members[k] for _, k in near[:3]]

    def find(self, column: pa.Array) -> dict[int, tuple[float, list[int]]]:
        """For each text with copies: the toxic share of their votes, and up
        to three of them, nearest first."""
        if not len(self.hashes):
            return {}
        found, sizes = _sketches(column)
        known = self.hashes[np.minimum(np.searchsorted(self.hashes, found), len(self.hashes) - 1)] == found
        upto = np.concatenate([[0], np.cumsum(known)])
        ends = np.cumsum(sizes)
        hits, out = upto[ends] - upto[ends - sizes], {}
        for i in np.flatnonzero((hits > 0) & (hits >= COPY * sizes)).tolist():
            sketch = found[ends[i] - sizes[i] : ends[i]]
            key = sketch.tobytes()
            if key not in self.seen:
                if len(self.seen) > 50_000:
                    self.seen.clear()
                self.seen[key] = self._vote(sketch)
            if self.seen[key]:
                out[i] = self.seen[key]
        return out


def _terms(column: pa.Array, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Known terms in each text: text, term and how often, sorted by text."""
    words = Words.of(column, lower=True, marks=False)
    found = words.hashes()
    at = np.minimum(np.searchsorted(hashes, found), len(hashes) - 1)
    hit = hashes[at] == found
    text = np.repeat(np.arange(len(column)), words.counts)[hit]
    pair, times = np.unique(text * len(hashes) + at[hit], return_counts=True)
    return pair // len(hashes), pair % len(hashes), times


@dataclass
class Index:
    """Distinct example vectors, sorted so that blocks hold like ones."""

    hashes: np.ndarray  # of the terms, sorted
    idf: np.ndarray
    prior: float
    plain: float  # score of texts without any term
    votes: np.ndarray  # examples x (all, toxic)
    members: np.ndarray  # one labelled document for each example, as evidence
    tops: np.ndarray  # terms x blocks: the largest weight of a term in a block
    first: np.ndarray  # terms x blocks + 1: where a term's postings of a block begin
    example: np.ndarray  # postings: example and weight
    weight: np.ndarray
    copies: Copies | None = None
    ids: pa.Array | None = None  # of all examples
    kind: str = "bigint"  # their type in SQL
    seen: dict = field(default_factory=dict)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"seen": {}}

    @classmethod
    def build(cls, hashes: np.ndarray, idf: np.ndarray, vectors: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray) -> Index:
        """From each example's terms and their counts, and its label."""
        prior = (labels.sum() + 0.5) / (len(labels) + 1)
        empty = np.array([len(terms) == 0 for terms, _ in vectors], bool)
        plain = (labels[empty].sum() + prior) / (empty.sum() + 1)
        same: dict[bytes, list[int]] = {}
        for i in np.flatnonzero(~empty):
            terms, times = vectors[i]
            same.setdefault(terms.tobytes() + times.tobytes(), []).append(i)
        groups = sorted(same.values(), key=lambda g: (vectors[g[0]][0].tolist(), vectors[g[0]][1].tolist()))
        votes = np.array([[len(g), labels[g].sum()] for g in groups], float).reshape(-1, 2)
        members = np.array([g[0] for g in groups], np.int64)
        blocks = -(-len(groups) // BLOCK) or 1
        terms = np.concatenate([np.zeros(0, np.int64), *(vectors[g[0]][0] for g in groups)])
        example = np.repeat(np.arange(len(groups)), [len(vectors[g[0]][0]) for g in groups])
        weight = np.concatenate([np.zeros(0), *(cls.weigh(*vectors[g[0]], idf) for g in groups)])
        cell = terms * blocks + example // BLOCK
        order = np.lexsort([example, cell])
        tops = np.zeros(len(hashes) * blocks)
        np.maximum.at(tops, cell, weight)
        first = np.searchsorted(cell[order], np.arange(len(hashes) * blocks + 1))
        return cls(hashes, idf, float(prior), float(plain), votes, members, tops.reshape(-1, blocks), first, example[order], weight[order])

    @staticmethod
    def weigh(terms: np.ndarray, times: np.ndarray, idf: np.ndarray) -> np.ndarray:
        weight = (1 + np.log(times)) * idf[terms]
        return weight / np.sqrt((weight**2).sum())

    def nearest(self, terms: np.ndarray, times: np.ndarray, k: int = NEIGHBOURS) -> tuple[np.ndarray, np.ndarray]:
        """The k examples with the largest cosine above 0, all equals of the
        last one included, and their cosines."""
        query = self.weigh(terms, times, self.idf)
        bound = query @ self.tops[terms]
        order = np.argsort(-bound, kind="stable")
        order = order[bound[order] > 0]
        total, least = np.zeros(self.tops.shape[1] * BLOCK), 0.0
        for wave in (order[:FIRST_BLOCKS], order[FIRST_BLOCKS:]):
            wave = wave[bound[wave] >= least - 1e-9]
            cells = (terms[:, None] * self.tops.shape[1] + wave).ravel()
            starts = self.first[cells]
            sizes = self.first[cells + 1] - starts
            shift = np.cumsum(sizes) - sizes
            at = np.arange(sizes.sum()) + np.repeat(starts - shift, sizes)
            weight = np.repeat(np.repeat(query, len(wave)), sizes) * self.weight[at]
            total += np.bincount(self.example[at], weight, len(total))
            close = np.flatnonzero(total)
            if len(close) >= k:
                least = np.partition(total[close], len(close) - k)[len(close) - k]
        close = close[total[close] >= least - 1e-9]
        close = close[np.lexsort([close, -total[close]])]
        return close, total[close]

    def score(self, terms: np.ndarray, times: np.ndarray) -> tuple[float, list[int]]:
        """The toxic share of the votes, and up to three nearest examples."""
        if not len(terms):
            return self.plain, []
        key = terms.tobytes() + times.tobytes()
        if key not in self.seen:
            if len(self.seen) > 50_000:
                self.seen.clear()
            close, cosine = self.nearest(terms, times)
            by = (cosine**2)[:, None] * self.votes[close]
            every, toxic = by.sum(axis=0)
            self.seen[key] = (toxic + PRIOR_VOTES * self.prior) / (every + PRIOR_VOTES), self.members[close[:3]].tolist()
        return self.seen[key]


def train(docs: DataFrame, labels: DataFrame, label: str = "toxic", most: int = MOST_EXAMPLES, id_column: str = "doc_id", text_column: str = "text") -> Index:
    """Index at most ``most`` labelled examples, none of them held out.

    Terms are all words that go with the label beyond chance; their document
    frequencies are taken over all of ``docs``. What reaches the driver are
    these words and, for each example, those of them that it has and
    ``KEPT_RUNS`` hashes.
    """
    examples = stored(sample(docs, labels, label, most, id_column, text_column), "examples")  # read three times

    def present(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            words = Words.of(chunk.column("text"), lower=True, marks=False)
            text = np.repeat(np.arange(chunk.num_rows, dtype=np.uint64), words.counts)
            marked = chunk.column("label").to_numpy(zero_copy_only=False)
            pairs = np.unique(np.rec.fromarrays([text, words.hashes()]))
            toxic = marked[pairs.f0.astype(np.int64)]
            term, where = np.unique(pairs.f1, return_inverse=True)
            n, bad = np.bincount(where, minlength=len(term)), np.bincount(where, toxic, len(term))
            yield pa.record_batch([pa.array(term.view(np.int64)), pa.array(n), pa.array(bad.astype(np.int64))], names=["term", "n", "bad"])

    totals = examples.agg(F.count("*").alias("n"), F.sum("label").alias("bad")).first()
    n, bad = max(totals["n"], 1), totals["bad"] or 0
    counts = examples.mapInArrow(present, "term bigint, n bigint, bad bigint").groupBy("term").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    part = lambda seen, expected: F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0)
    rows, share = F.col("n"), bad / n
    strength = 2 * (
        part(F.col("bad"), rows * max(share, 1e-9)) + part(rows - F.col("bad"), rows * max(1 - share, 1e-9))
    )  # how far the label's share among texts with the term is from its share among all
    chosen = counts.where((F.col("n") >= 3) & (F.col("bad") > 2 * share * F.col("n")) & (strength > LEAST_STRENGTH))
    hashes = np.sort(chosen.select("term").toArrow()["term"].to_numpy().astype(np.int64).view(np.uint64))
    if not len(hashes):
        hashes = np.zeros(1, np.uint64)  # no word has this hash

    def frequencies(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, rows = np.zeros(len(hashes), np.int64), 0
        for chunk in text_chunks(batches):
            _, term, _ = _terms(chunk.column("text"), hashes)
            seen += np.bincount(term, minlength=len(hashes))
            rows += chunk.num_rows
        yield pa.record_batch([pa.array([*range(len(hashes)), -1]), pa.array([*seen.tolist(), rows])], names=["term", "n"])

    given = docs.select(F.col(text_column).alias("text"))
    df = {r.term: r.n for r in given.mapInArrow(frequencies, "term bigint, n bigint").groupBy("term").agg(F.sum("n").alias("n")).collect()}
    idf = np.log((df.get(-1, 0) + 1) / (np.array([df.get(i, 0) for i in range(len(hashes))]) + 0.5))

    def vectors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            text, term, times = _terms(chunk.column("text"), hashes)
            sizes = np.bincount(text, minlength=chunk.num_rows)
            runs, many = _sketches(chunk.column("text"))
            columns = [lists(term, sizes, pa.int64()), lists(times, sizes, pa.int64()), lists(runs.view(np.int64), many, pa.int64())]
            yield pa.record_batch([chunk.column("id"), *columns, chunk.column("label")], names=["id", "terms", "times", "runs", "label"])

    kind = docs.schema[id_column].dataType.simpleString()
    found = examples.mapInArrow(vectors, f"id {kind}, terms array<bigint>, times array<bigint>, runs array<bigint>, label int").toArrow().combine_chunks()
    found = found.sort_by("id")
    each = lambda name: [np.asarray(x.values, np.int64) for x in found[name]]
    marked = found["label"].to_numpy().astype(float)
    index = Index.build(hashes, np.maximum(idf, 1e-3), list(zip(each("terms"), each("times"))), marked)
    runs = each("runs")
    flat = np.concatenate([np.zeros(0, np.int64), *runs]).view(np.uint64)
    index.copies = Copies(flat, np.array([len(x) for x in runs], np.int64), marked)
    index.ids = found["id"].combine_chunks() if len(found) else pa.array([], found.schema.field("id").type)
    index.kind = kind
    return index


def score(docs: DataFrame, index: Index, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The id column, ``score`` from 0 to 1, and ``evidence`` (ids of the
    nearest examples) of every whole text; one row for each row given. A null
    text counts as empty; other columns are not read."""
    shared = docs.sparkSession.sparkContext.broadcast(index)  # bounded by the number of examples

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for chunk in text_chunks(batches):
            text, term, times = _terms(chunk.column("text"), known.hashes)
            cuts = np.searchsorted(text, np.arange(chunk.num_rows + 1)).tolist()
            found = [known.score(term[a:b], times[a:b]) for a, b in zip(cuts, cuts[1:])]
            for i, copied in known.copies.find(chunk.column("text")).items():
                if copied[0] > found[i][0]:
                    found[i] = copied
            sizes = np.array([len(e) for _, e in found], np.int64)
            offsets = pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32())
            ids = known.ids.take(pa.array([k for _, e in found for k in e], pa.int64()))
            columns = [pa.array([s for s, _ in found], pa.float64()), pa.ListArray.from_arrays(offsets, ids)]
            yield pa.record_batch([chunk.column(0), *columns], names=["id", "score", "evidence"])

    kind = docs.schema[id_column].dataType.simpleString()
    given = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return given.mapInArrow(run, f"id {kind}, score double, evidence array<{index.kind}>").withColumnRenamed("id", id_column)
