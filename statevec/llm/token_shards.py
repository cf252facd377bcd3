"""Tokenised corpora as shards that can be searched without unpacking.

Documents are sorted by id and encoded; each shard is one row of a compressed
Parquet file and holds the ids of a stretch of documents as a wavelet matrix
(see ``wavelet``), with each document's place in it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache
from itertools import chain, compress

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from tokenizers import Tokenizer

from statevec.llm.arrow import lists, text_chunks
from statevec.llm.words import Words, per_text

#: Token ids after which a shard is closed; a longer document has its own.
SHARD_TOKENS = 1 << 20
#: Words whose ids a worker keeps before it starts afresh (about 80 MB).
KEPT_WORDS = 400_000
#: What marks a token that ends a word, and how many words are encoded at once.
WORD_END = "</w>"
JOINED = 2000

_LETTER = np.zeros(256, bool)
_LETTER[[*range(ord("a"), ord("z") + 1), *range(ord("A"), ord("Z") + 1)]] = True
_MARK = np.zeros(256, bool)
_MARK[list(b".,;:!?")] = True


class WordEncoder:
    """Encodes texts word by word, keeping the ids of the words it has met.

    For tokenizers that drop white space and never join characters across it,
    nor a letter and the punctuation mark that ends a word.
    """

    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        vocabulary = self.tokenizer.get_vocab()
        self.bits = max(vocabulary.values()).bit_length()
        self.final = np.zeros(1 << self.bits, bool)  # tokens that end a word
        self.final[[i for token, i in vocabulary.items() if token.endswith(WORD_END)]] = True
        self._forget()

    def _forget(self) -> None:
        self.known, self.entry = np.zeros(0, np.uint64), np.zeros(0, np.int64)  # hashes in order, and whose ids are whose
        self.ids, self.ends = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _learn(self, words: list[str], at_once: int) -> None:
        """Keep the ids of some words. Those of letters alone are encoded
        ``JOINED`` at a time, as the ends of words can be told by their tokens."""
        texts = [" ".join(words[k : k + at_once]) for k in range(0, len(words), at_once)]
        found = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        ids = np.fromiter(chain.from_iterable(found), np.uint32)
        ends = np.flatnonzero(self.final[ids]) + 1 if at_once > 1 else np.cumsum([len(f) for f in found], dtype=np.int64)
        if len(ends) != len(words):  # this tokenizer doesn't mark them
            return self._learn(words, 1)
        self.ids = np.concatenate([self.ids, ids])
        self.ends = np.concatenate([self.ends, self.ends[-1] + ends])

    def __call__(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All texts' ids joined, and each text's number of ids."""
        if len(self.known) > KEPT_WORDS:
            self._forget()
        words = Words.of(column)
        last = words.letters[words.ends - 1], words.letters[words.ends - 2]
        marked = np.flatnonzero(_MARK[last[0]] & _LETTER[last[1]] & (words.ends - words.starts > 1))
        words.counts = words.counts + per_text(np.bincount(marked, minlength=len(words.starts)), np.concatenate([[0], np.cumsum(words.counts)]))
        marks = words.ends[marked] - 1
        words.ends[marked] = marks
        words.starts, words.ends = np.insert(words.starts, marked + 1, marks), np.insert(words.ends, marked + 1, marks + 1)
        distinct, first, which = np.unique(words.hashes(), return_index=True, return_inverse=True)
        new = np.flatnonzero(~np.isin(distinct, self.known, assume_unique=True))
        if len(new):
            starts, ends = words.starts[first[new]], words.ends[first[new]]
            data = words.letters.tobytes()
            texts = [data[a:b].decode() for a, b in zip(starts.tolist(), ends.tolist())]
            plain = np.fromiter(map(str.isalpha, texts), bool, len(texts))
            for some, at_once in ((plain, JOINED), (~plain, 1)):
                if some.any():
                    place = np.searchsorted(self.known, distinct[new[some]])
                    self.entry = np.insert(self.entry, place, len(self.entry) + np.arange(len(place)))
                    self.known = np.insert(self.known, place, distinct[new[some]])
                    self._learn(list(compress(texts, some)), at_once)
        at = self.entry[np.searchsorted(self.known, distinct)][which]
        sizes = self.ends[at + 1] - self.ends[at]
        upto = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.ids[np.arange(upto[-1]) + np.repeat(self.ends[at] - upto[:-1], sizes)]
        return ids, np.diff(upto[np.concatenate([[0], np.cumsum(words.counts)])])


@cache
def _encoder(definition: str) -> WordEncoder:
    return WordEncoder(definition)


def write_shards(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> None:
    """Encode every whole text, append ``end_id`` to each, and write the ids
    to ``folder`` in ascending order of the id column, null first.

    Repeated rows are all written; rows with one id are ordered by a hash of
    their text. A null or empty text has only the end id. No documents give a
    folder without shards. ``tokenizer_file`` is a definition of the
    tokenizers library that the driver can open.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())  # a vocabulary: a few MB

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from statevec.llm.wavelet import WaveletMatrix

        encoder = _encoder(shared.value)
        part, block = TaskContext.get().partitionId(), 0
        names: list[pa.Array] = []
        ids: list[np.ndarray] = []
        counts: list[np.ndarray] = []

        def shard() -> pa.RecordBatch:
            sizes = np.concatenate(counts)
            matrix = WaveletMatrix.build(np.concatenate(ids), encoder.bits)
            one = np.ones(1, np.int64)
            return pa.record_batch(
                [
                    pa.array([part], pa.int32()), pa.array([block], pa.int32()), pa.array([matrix.n], pa.int64()),
                    pa.array([pa.concat_arrays(names).to_pylist()], pa.list_(names[0].type)),
                    lists(np.cumsum(sizes), one * len(sizes), pa.int64()),
                    pa.array([matrix.zeros], pa.list_(pa.int32())), pa.array([matrix.packed], pa.list_(pa.binary())),
                ],
                names=["part", "block", "n_tokens", "ids", "ends", "zeros", "planes"],
            )

        for chunk in text_chunks(batches):
            found, sizes = encoder(chunk.column("text"))
            names.append(chunk.column("id"))
            ids.append(np.insert(found, np.cumsum(sizes), end_id))
            counts.append(sizes + 1)
            if sum(map(len, ids)) >= SHARD_TOKENS:
                yield shard()
                block += 1
                names, ids, counts = [], [], []
        if names:
            yield shard()

    kind = docs.schema[id_column].dataType.simpleString()
    given = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.xxhash64(text_column).alias("tie"))
    ordered = given.repartitionByRange("id", "tie").sortWithinPartitions("id", "tie").select("id", "text")
    ordered.mapInArrow(
        run, f"part int, block int, n_tokens bigint, ids array<{kind}>, ends array<bigint>, zeros array<int>, planes array<binary>"
    ).write.option("compression", "zstd").parquet(folder)


def read_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shards' rows: ``part`` and ``block`` order them."""
    return spark.read.parquet(folder)


def shard_starts(shards: DataFrame) -> DataFrame:
    """How many ids stand before each shard. Only the shards' sizes are read,
    first added up within the parts that one task wrote."""
    sizes = shards.select("part", "block", "n_tokens")
    parts = sizes.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    before = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    within = F.sum("n_tokens").over(Window.partitionBy("part").orderBy("block")) - F.col("n_tokens")
    return sizes.withColumn("within", within).join(before, "part").select("part", "block", (F.col("before") + F.col("within")).alias("shard_start"))


def read_documents(shards: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Every document of some shards: its id, shard, place in it, and its ids
    as little-endian 32-bit integers in ``tokens``."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from statevec.llm.wavelet import WaveletMatrix

        for batch in batches:
            for row in range(batch.num_rows):
                one = {name: batch.column(name)[row] for name in batch.schema.names}
                matrix = WaveletMatrix(one["n_tokens"].as_py(), one["zeros"].as_py(), one["planes"].as_py())
                data = matrix.ids().astype("<u4").tobytes()
                names, ends = one["ids"].values, one["ends"].values.to_numpy()
                starts = np.concatenate([[0], ends[:-1]])
                for k in range(0, len(names), 512):
                    some = slice(k, k + 512)
                    tokens = [data[4 * a : 4 * b] for a, b in zip(starts[some].tolist(), ends[some].tolist())]
                    n = len(tokens)
                    yield pa.record_batch(
                        [
                            names[some], pa.array([one["part"].as_py()] * n, pa.int32()), pa.array([one["block"].as_py()] * n, pa.int32()),
                            pa.array(starts[some]), pa.array(ends[some] - starts[some]), pa.array(tokens, pa.binary()),
                        ],
                        names=["id", "part", "block", "place", "n_tokens", "tokens"],
                    )

    kind = shards.schema["ids"].dataType.elementType.simpleString()
    rows = shards.select("part", "block", "n_tokens", "ids", "ends", "zeros", "planes").mapInArrow(
        run, f"id {kind}, part int, block int, place bigint, n_tokens bigint, tokens binary"
    )
    return rows.withColumnRenamed("id", id_column)
