"""Intermediate tables, and connected components of a graph given as links."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession, functions as F

from statevec.sources.tables import work_root

#: Lets Spark remove a query's shuffle files when the query has ended.
_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Steps:
    """Intermediate tables of one run, in a new folder under the session's
    shared work folder. Storing a step cuts its lineage, so it survives lost
    executors; what led to it is no longer needed on disk."""

    def __init__(self, spark: SparkSession, name: str) -> None:
        self.spark = spark
        self.folder = f"{work_root(spark)}/{name}-{uuid4().hex}"
        self.made: list[tuple[DataFrame, str]] = []

    def store(self, rows: DataFrame) -> DataFrame:
        """Write rows and read them back."""
        path = f"{self.folder}/{uuid4().hex}"
        before = self.spark.conf.get(_CLEANUP)
        self.spark.conf.set(_CLEANUP, "true")
        try:
            rows.write.parquet(path)
        finally:
            self.spark.conf.set(_CLEANUP, before)
        kept = self.spark.read.schema(rows.schema).parquet(path)
        self.made.append((kept, path))
        return kept

    def drop(self, *steps: DataFrame) -> None:
        """Remove steps that this run has stored and nothing reads any more."""
        context = self.spark.sparkContext
        for made in [m for m in self.made if any(m[0] is step for step in steps)]:
            path = context._jvm.org.apache.hadoop.fs.Path(made[1])
            path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)
            self.made.remove(made)


def stored(rows: DataFrame, name: str) -> DataFrame:
    """Write rows to the shared work folder and read them back."""
    return Steps(rows.sparkSession, name).store(rows)


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach.

    ``links`` has columns ``a`` and ``b``, in either direction, repeated or
    not; the result has ``node`` and ``root``, without nodes that have no
    link. In turn, larger neighbours of every node and then smaller ones are
    tied to the smallest, until nothing changes: each component ends as a
    star, in a number of turns that grows with the logarithm of its width.
    Smallest neighbours come from a grouping that adds up before it shuffles
    and are joined back, so a node with very many links is no single task.
    """
    steps = Steps(links.sparkSession, "components")
    known = steps.store(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    size = None
    while True:
        both = known.union(known.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
        larger = known.select(F.col("b").alias("a"), F.col("a").alias("b")).join(least, "a")  # each node with its larger neighbours
        starred = steps.store(larger.select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())
        smallest = starred.groupBy("a").agg(F.min("b").alias("least"))
        tied = starred.join(smallest, "a").select(F.inline(F.array(
            F.struct(F.col("a"), F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b"))
        ))).where("a != b").distinct()
        before, known = known, steps.store(tied)
        steps.drop(before, starred)
        # unchanged links have the same number and checksum
        now = known.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == size:
            return known.select(F.col("a").alias("node"), F.col("b").alias("root")).union(known.select("b", "b").distinct())
        size = now
