"""Labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F


def held_out(id_column: str = "doc_id") -> Column:
    """Whether a document is kept apart to measure a classifier: about a
    quarter of all, by a checksum of the id. Null ids are held out."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % 4 == 2, F.lit(True))


def sample(docs: DataFrame, labels: DataFrame, label: str, most: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """At most ``most`` labelled documents that aren't held out: columns ``id``,
    ``text`` and ``label``. Which ones depends on their ids alone. Null labels
    are left out. An id with several labels takes the greatest, one with
    several texts the smallest, so a repeated id counts once."""
    chosen = (
        labels.where(~held_out(id_column) & F.col(label).isNotNull())
        .groupBy(F.col(id_column).alias("id")).agg(F.max(F.col(label).cast("int")).alias("label"))
        .orderBy(F.xxhash64("id"), "id")
        .limit(most)
    )
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    found = texts.join(F.broadcast(chosen), "id")  # at most so many ids; the texts stay where they are
    return found.groupBy("id", "label").agg(F.min("text").alias("text")).select("id", "text", "label")
