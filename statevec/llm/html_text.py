"""The main text of web pages, by boosted trees over their nodes.

The trees say for each node of a page how likely it holds part of the article.
Alone, such answers contradict each other: a paragraph may seem to belong to
the article and the comments around it not to. So the choices for all nodes of
a page are made together: a node can only be kept inside a kept one, and of all
such choices the likeliest is taken.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from statevec.llm.arrow import text_chunks, texts_of
from statevec.llm.html_layouts import MARK, Layouts
from statevec.llm.html_tree import Page, features, parse
from statevec.llm.quality_model import Forest, fit

#: Most pages whose texts are used to learn from, layouts made of each, and
#: most nodes taken from a layout.
MOST_PAGES = 200
LAYOUTS = 4
MOST_NODES = 60


def examples(html: str, seed: object, layouts: int = LAYOUTS) -> tuple[np.ndarray, np.ndarray]:
    """Node features and labels from pages laid out around a page's texts; a
    node has label 1 if any text of the article is in it."""
    texts = [x.text for x in parse(html).nodes if x.text]
    if not texts:
        return features([]), np.zeros(0)
    made = Layouts(texts, seed)
    pages = [parse(made.page()) for _ in range(layouts)]
    labels = []
    for page in pages:
        label = np.zeros(len(page.nodes))
        for i in range(len(page.nodes) - 1, -1, -1):
            node = page.nodes[i]
            if MARK in node.text:
                label[i], node.text = 1, node.text.replace(MARK, "")
            if label[i] and i:
                label[node.parent] = 1
        labels.append(label)
    rows = features(pages)
    kept = np.concatenate([np.arange(len(x)) < MOST_NODES for x in labels])
    return rows[kept], np.concatenate(labels)[kept]


def choose(page: Page, chance: np.ndarray) -> np.ndarray:
    """The likeliest choice of nodes in which each kept one, but for the root,
    lies in a kept one. ``chance`` says how likely each is to be kept."""
    sure = np.clip(chance, 1e-6, 1 - 1e-6)
    keep, leave = np.log(sure).tolist(), np.log(1 - sure).tolist()  # of whole subtrees, in the end
    for i in range(len(page.nodes) - 1, 0, -1):
        above = page.nodes[i].parent
        keep[above] += max(keep[i], leave[i])
        leave[above] += leave[i]
    kept = np.zeros(len(page.nodes), bool)
    for i, node in enumerate(page.nodes):
        kept[i] = (i == 0 or kept[node.parent]) and keep[i] > leave[i]
    return kept


def main_texts(htmls: list[str], forest: Forest) -> list[str]:
    """The main text of each page: its kept blocks, with an empty line between."""
    pages = [parse(html) for html in htmls]
    chances = forest.score(features(pages))
    out, at = [], 0
    for page in pages:
        kept = choose(page, chances[at : at + len(page.nodes)])
        at += len(page.nodes)
        out.append("\n\n".join(x.text for x, k in zip(page.nodes, kept) if k and x.text))
    return out


def train(pages: DataFrame, most: int = MOST_PAGES, id_column: str = "page_id", html_column: str = "html") -> Forest:
    """Fit to layouts made around the texts of at most ``most`` pages. Which
    ones depends on their ids alone; pages without text teach nothing."""
    chosen = pages.where(F.col(id_column).isNotNull()).select(F.col(id_column).alias("id")).distinct().orderBy(F.xxhash64("id"), "id").limit(most)
    found = pages.select(F.col(id_column).alias("id"), F.col(html_column).alias("html")).join(F.broadcast(chosen), "id")  # at most so many ids
    found = found.groupBy("id").agg(F.min("html").alias("html"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches, "html"):
            made = [examples(html, id_) for id_, html in zip(chunk.column("id").to_pylist(), texts_of(chunk, "html"))]
            columns = [pa.array([x[k].astype(np.float32).tobytes() for x in made], pa.binary()) for k in (0, 1)]
            yield pa.record_batch([chunk.column("id"), *columns], names=["id", "rows", "labels"])

    kind = pages.schema[id_column].dataType.simpleString()
    made = found.mapInArrow(run, f"id {kind}, rows binary, labels binary").orderBy("id").toArrow()
    labels = np.frombuffer(b"".join(made["labels"].to_pylist()), np.float32).astype(np.float64)
    rows = np.frombuffer(b"".join(made["rows"].to_pylist()), np.float32).astype(np.float64).reshape(-1, features([]).shape[1])
    return fit(rows, labels, trees=100, depth=5, rate=0.2)


def extract(pages: DataFrame, forest: Forest, id_column: str = "page_id", html_column: str = "html") -> DataFrame:
    """The pages with their main ``text`` in place of the markup.

    White space in a block becomes one space, and blocks are joined by an empty
    line. One row for each row given; null, empty and textless pages give an
    empty text. Other columns stay, except one that is itself called ``text``.
    """
    shared = pages.sparkSession.sparkContext.broadcast(forest)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches, html_column):
            at = chunk.schema.get_field_index(html_column)
            columns = [c for i, c in enumerate(chunk.columns) if i != at]
            names = [n for i, n in enumerate(chunk.schema.names) if i != at]
            yield pa.record_batch([*columns, pa.array(main_texts(texts_of(chunk, html_column), shared.value), pa.string())], names=[*names, "text"])

    kept = [f for f in pages.schema.fields if f.name not in (html_column, "text")]
    given = pages.select(*(F.col(f"`{f.name}`") for f in kept), F.col(html_column))
    return given.mapInArrow(run, ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept), "text string"]))
