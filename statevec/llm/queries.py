"""Jobs over stored tables: each takes a session and the folder that holds
``documents``, ``labels``, ``benchmark``, ``embeddings`` and ``pages``, and returns a DataFrame.

Jobs that tokenise take the tokenizers' folder from ``tokenizers``, which
defaults to the environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

import hashlib
import os
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession, functions as F

from statevec.llm import alignment, benchmark_leaks, byte_bpe, clusters, html_text, licenses, near_copies, pii, quality_model, quality_rules, token_counts, token_shards, toxicity
from statevec.llm.components import stored
from statevec.llm.labelled import held_out
from statevec.sources.tables import work_root

BYTE_RANKS = "byte_bpe_50k.tiktoken"
WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def _read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def _tokenizer(name: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def byte_tokens(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Encode every document with byte-level BPE and decode it again: number
    of tokens, and checksums of the ids and of the decoded bytes."""
    ranks = _tokenizer(BYTE_RANKS, tokenizers)
    decoded = byte_bpe.decode(byte_bpe.encode(_read(spark, tables_dir, "documents"), ranks), ranks)
    ids = F.array_join(F.col("ids").cast("array<string>"), " ")
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document for toxicity against labelled examples."""
    docs = _read(spark, tables_dir, "documents")
    scored = toxicity.score(docs, toxicity.train(docs, _read(spark, tables_dir, "labels")))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find personal data, and words that give it away, in every document."""
    of = lambda kind: F.filter("spans", lambda s: s["kind"] == kind)
    kinds = pii.KINDS[:4]
    base = F.filter("spans", lambda s: s["kind"].isin(*kinds))
    return pii.find(_read(spark, tables_dir, "documents")).select(
        "doc_id", *(F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        F.sha2(pii.listed(base), 256).alias("base_sha256"), pii.listed(F.col("spans")).alias("spans"),
    )


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document for quality by boosted trees."""
    docs = _read(spark, tables_dir, "documents")
    scored = quality_model.score(docs, quality_model.train(docs, _read(spark, tables_dir, "labels")))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def unigram_token_counts(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Count every document's tokens and words under a unigram model."""
    return token_counts.count_tokens(_read(spark, tables_dir, "documents"), _tokenizer(BYTE_RANKS, tokenizers))


def near_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group documents that share nine tenths of their three-word shingles."""
    return near_copies.near_copies(_read(spark, tables_dir, "documents"), width=3, percent=90)


def quality_rule_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure every document, note the rules it breaks, and apply the
    current policy."""
    rows = quality_rules.ledger(_read(spark, tables_dir, "documents"))
    return rows.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~quality_rules.passes("base")).alias("base_failed"), quality_rules.passes("v1").alias("kept"), "failed",
    )


def searchable_token_shards(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Write every document's token ids to shards in order of doc_id, and read
    them back: each document's place among all ids, its length and a checksum."""
    folder = f"{work_root(spark)}/token-shards-{uuid4().hex}"
    token_shards.write_shards(_read(spark, tables_dir, "documents"), folder, _tokenizer(WORD_TOKENIZER, tokenizers), end_id=1)
    shards = token_shards.read_shards(spark, folder)
    docs = token_shards.read_documents(shards).select("doc_id", "part", "block", "place", "n_tokens", F.crc32("tokens").alias("ids_crc32"))
    return docs.join(token_shards.shard_starts(shards), ["part", "block"]).select("doc_id", (F.col("shard_start") + F.col("place")).alias("start"), "n_tokens", "ids_crc32")


def leaked_benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and its place."""
    return benchmark_leaks.find_leaks(_read(spark, tables_dir, "documents"), _read(spark, tables_dir, "benchmark"))


def licence_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices in every document, by signature rules."""
    return licenses.scan(_read(spark, tables_dir, "documents")).drop("detections")


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster all embeddings: each vector's cluster and squared distance, the
    distances summed over its cluster and over all, and its centroid's checksum."""
    rows, centroids = clusters.cluster(_read(spark, tables_dir, "embeddings"))
    rows = stored(rows, "clustered")  # read for the sums and for the rows
    sums = rows.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    named = spark.createDataFrame([(i, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for i, c in enumerate(centroids.tolist())], "cluster int, centroid_sha256 string")
    each = sums.join(named, "cluster").crossJoin(sums.agg(F.sum("cluster_inertia").alias("inertia")))  # one row
    return rows.join(F.broadcast(each), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")  # a row for each cluster


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = _read(spark, tables_dir, "pages")
    texts = html_text.extract(pages, html_text.train(pages))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def aligned_tokens(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Align the tokens of a byte-level BPE and a piece model in every document."""
    return alignment.align(_read(spark, tables_dir, "documents"), _tokenizer(BYTE_RANKS, tokenizers), _tokenizer(PIECE_MODEL, tokenizers))
