"""A quality classifier: gradient-boosted trees over document statistics.

Statistics are cut into histogram bins, so a split is found from sums per bin.
All trees are complete to the same depth and lie in flat arrays: a batch walks
down every tree at once by index arithmetic.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from statevec.llm.arrow import text_chunks
from statevec.llm.labelled import sample
from statevec.llm.quality_rules import MEASURES, measure

#: Most labelled documents that the trees are fitted to.
MOST_EXAMPLES = 20_000


def statistics(column: pa.Array) -> np.ndarray:
    """What the trees look at, a row for each text; null counts as empty."""
    m = dict(zip(MEASURES, (x.astype(np.float64) for x in measure(column))))
    words, chars, lines = np.maximum(m["n_words"], 1), np.maximum(m["word_chars"], 1), np.maximum(m["n_lines"], 1)
    return np.column_stack([
        m["n_words"], m["n_lines"], chars / words, m["n_symbols"] / words, m["n_repeat_words"] / words,
        m["n_dup_lines"] / lines, m["n_upper"] / chars, words / lines, m["n_digits"] / chars, m["n_marks"] / words,
    ])


@dataclass
class Forest:
    feature: np.ndarray  # trees x inner nodes
    cut: np.ndarray  # trees x inner nodes; greater values go right
    leaf: np.ndarray  # trees x leaves
    start: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        """The chance of label 1 for each row of statistics."""
        trees, inner = self.feature.shape
        node, tree = np.zeros((len(rows), trees), np.int64), np.arange(trees)
        for _ in range((inner + 1).bit_length() - 1):
            value = rows[np.arange(len(rows))[:, None], self.feature[tree, node]]
            node = 2 * node + 1 + (value > self.cut[tree, node])
        total = self.start + self.leaf[tree, node - inner].sum(axis=1)
        return 1 / (1 + np.exp(-total))


def fit(rows: np.ndarray, labels: np.ndarray, trees: int = 60, depth: int = 4, bins: int = 64, rate: float = 0.15, smooth: float = 5.0) -> Forest:
    """Boost trees on the logistic loss. Without examples of both labels,
    every score is the smoothed share of label 1."""
    start = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    inner = (1 << depth) - 1
    forest = Forest(np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1)), start)
    if len(np.unique(labels)) < 2:
        return forest
    cuts = [np.unique(np.quantile(x, np.linspace(0, 1, bins + 1)[1:-1], method="lower")) for x in rows.T]
    binned = [np.searchsorted(c, x, side="left") for c, x in zip(cuts, rows.T)]
    total = np.full(len(rows), start)
    for t in range(trees):
        chance = 1 / (1 + np.exp(-total))
        slope, bend = labels - chance, chance * (1 - chance)
        node = np.zeros(len(rows), np.int64)
        for level in range(depth):
            first, many = (1 << level) - 1, 1 << level
            gains = np.full((many, len(cuts)), 0.0)
            best = np.zeros((many, len(cuts)), np.int64)
            base = (node - first) * bins
            for f in range(len(cuts)):
                at = base + binned[f]
                g, h = (np.bincount(at, w, many * bins).reshape(many, bins).cumsum(axis=1) for w in (slope, bend))
                all_g, all_h = g[:, -1:], h[:, -1:]
                gain = g**2 / (h + smooth) + (all_g - g) ** 2 / (all_h - h + smooth) - all_g**2 / (all_h + smooth)
                gain = gain[:, : len(cuts[f])]
                if gain.shape[1]:
                    best[:, f], gains[:, f] = gain.argmax(axis=1), gain.max(axis=1)
            chosen = gains.argmax(axis=1)
            for k in np.flatnonzero(gains.max(axis=1) > 1e-9):
                f = chosen[k]
                forest.feature[t, first + k], forest.cut[t, first + k] = f, cuts[f][best[k, f]]
            value = rows[np.arange(len(rows)), forest.feature[t, node]]
            node = 2 * node + 1 + (value > forest.cut[t, node])
        leaf = node - inner
        g, h = np.bincount(leaf, slope, inner + 1), np.bincount(leaf, bend, inner + 1)
        forest.leaf[t] = rate * g / (h + smooth)
        total += forest.leaf[t, leaf]
    return forest


def train(docs: DataFrame, labels: DataFrame, label: str = "quality", most: int = MOST_EXAMPLES, id_column: str = "doc_id", text_column: str = "text") -> Forest:
    """Fit to at most ``most`` labelled documents, none of them held out.
    Statistics are taken on the executors; only they reach the driver."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            rows = pa.array(list(statistics(chunk.column("text"))), pa.list_(pa.float64()))
            yield pa.record_batch([rows, chunk.column("label")], names=["row", "label"])

    found = sample(docs, labels, label, most, id_column, text_column).mapInArrow(run, "row array<double>, label int").toArrow()
    rows = np.array(found["row"].to_pylist(), np.float64) if len(found) else np.zeros((0, 1))
    y = found["label"].to_numpy().astype(np.float64)
    order = np.lexsort([*rows.T, y])  # the same trees in whatever order rows come
    return fit(rows[order], y[order])


def score(docs: DataFrame, forest: Forest, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The id column and ``score``, from 0 to 1, of every whole text; one row
    for each row given. A null text counts as empty; other columns are not read."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            yield pa.record_batch([chunk.column(0), pa.array(forest.score(statistics(chunk.column("text"))))], names=["id", "score"])

    kind = docs.schema[id_column].dataType.simpleString()
    given = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return given.mapInArrow(run, f"id {kind}, score double").withColumnRenamed("id", id_column)
