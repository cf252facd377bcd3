"""Turn the raw documents into clean, distinct, tokenised training text.

Each stage takes the documents that the one before it kept and returns those
that it keeps; the last returns their tokens.
"""

from __future__ import annotations

import os
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession, functions as F

from statevec.llm import benchmark_leaks, byte_bpe, near_copies, pii, toxicity
from statevec.llm.queries import BYTE_RANKS
from statevec.sources.tables import work_root

#: Documents that score as much or more are dropped as toxic.
TOXIC = 0.3


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that labelled examples show to be toxic."""
    index = toxicity.train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    toxic = toxicity.score(docs, index).where(F.col("score") >= TOXIC).select("doc_id")
    return docs.join(toxic, "doc_id", "left_anti").select(docs.columns)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, the one with the smallest id, of each group of near copies."""
    groups = near_copies.near_copies(docs, width=5, percent=80)
    copies = groups.where("doc_id != component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_leaked(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    leaks = benchmark_leaks.find_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")).select("doc_id")
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def blank_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data, and words that give it away."""
    return pii.sanitise(docs).withColumn("n_chars", F.length("text").cast("long"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and where each token starts."""
    return byte_bpe.encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], BYTE_RANKS))


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", keep_one_copy),
    ("benchmark decontamination", drop_leaked),
    ("personal data", blank_personal_data),
    ("byte-level BPE", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each stored before the next reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = f"{work_root(spark)}/corpus-{uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
