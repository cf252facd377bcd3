"""K-means over vectors of whole numbers, exact and without a shuffle.

Vectors lie in blocks, and a block keeps a heap for each cluster. A heap orders
the cluster's vectors by their gap: how much farther the second nearest
centroid was than the nearest when the vector was last looked at. Centroids
eat up gaps as they move, all those of a cluster alike, so gaps are offset by
the movement added up until then and never rewritten. In each round only the
vectors whose gap has run out are popped and compared with all centroids; the
others can't have changed their cluster.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from statevec.llm.components import Steps

#: Vectors in a block.
BLOCK = 4096
#: Scaled components are held within this, so that squared distances are exact.
LARGEST = 1 << 27
#: Products of numbers up to this add up exactly in double precision.
_EXACT = 1 << 22


def scaled(rows: np.ndarray, scale: float) -> np.ndarray:
    """Whole numbers: each component times ``scale``, rounded down."""
    return np.clip(np.floor(rows.astype(np.float64) * scale), -LARGEST, LARGEST).astype(np.int64)


def squared_distances(rows: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances of all rows to all centroids."""
    largest = max(np.abs(rows).max(initial=0), np.abs(centroids).max(initial=0))
    kind = np.float64 if largest <= _EXACT else np.int64
    a, b = rows.astype(kind), centroids.astype(kind)
    return ((a**2).sum(axis=1)[:, None] - 2 * (a @ b.T) + (b**2).sum(axis=1)).astype(np.int64)


#: A block as a row, and how a task's blocks have changed counts and sums.
FIELDS = {
    "width": pa.int32(), "vectors": pa.binary(), "clusters": pa.binary(), "sizes": pa.list_(pa.int32()), "gaps": pa.binary(), "members": pa.binary(),
    "counts": pa.list_(pa.int64()), "sums": pa.list_(pa.int64()),
}
_SQL = "width int, vectors binary, clusters binary, sizes array<int>, gaps binary, members binary, counts array<bigint>, sums array<bigint>"


def _row(ids: pa.Array, *values) -> pa.RecordBatch:
    """One row: a list of ids, and the values of ``FIELDS``."""
    listed = pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids)
    return pa.record_batch([listed, *(pa.array([v], t) for v, t in zip(values, FIELDS.values()))], names=["ids", *FIELDS])


class Block:
    """Some vectors with their clusters, and each cluster's heap of them."""

    def __init__(self, rows: np.ndarray, cluster: np.ndarray, heaps: list[list[tuple[float, int]]]) -> None:
        self.rows, self.cluster, self.heaps = rows, cluster, heaps

    @classmethod
    def new(cls, rows: np.ndarray, k: int) -> Block:
        """Vectors without a cluster yet, to be looked at in the first round."""
        return cls(rows, np.full(len(rows), -1), [[(-np.inf, i) for i in range(len(rows))], *([] for _ in range(k - 1))])

    def assign(self, centroids: np.ndarray, moved: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Bring the clusters up to date with the centroids. ``moved`` is how
        much of a gap each cluster has eaten up since the start. Returns the
        vectors whose cluster has changed, with the old one and the new one."""
        expired = []
        for heap, used in zip(self.heaps, moved.tolist()):
            while heap and heap[0][0] <= used:
                expired.append(heapq.heappop(heap)[1])
        at = np.array(expired, np.int64)
        if not len(at):
            return at, at, at
        distance = squared_distances(self.rows[at], centroids)
        new = distance.argmin(axis=1)  # the first of equals
        nearest = np.sqrt(distance[np.arange(len(at)), new])
        distance[np.arange(len(at)), new] = np.iinfo(np.int64).max
        # a little less than the gap, so that rounding can't hide a change
        gap = (np.sqrt(distance.min(axis=1)) - nearest) * (1 - 1e-9) - 1e-6
        for key, row, home in zip((gap + moved[new]).tolist(), expired, new.tolist()):
            heapq.heappush(self.heaps[home], (key, row))
        old = self.cluster[at].copy()
        self.cluster[at] = new
        changed = old != new
        return at[changed], old[changed], new[changed]

    def packed(self) -> list:
        """The block's columns, in the smallest type that holds its vectors."""
        small = next(t for t in (np.int8, np.int16, np.int32) if np.abs(self.rows).max(initial=0) <= np.iinfo(t).max)
        gaps, members = (np.array([e[i] for heap in self.heaps for e in heap], t) for i, t in ((0, np.float64), (1, np.int32)))
        return [np.dtype(small).itemsize, self.rows.astype(small).tobytes(), self.cluster.astype(np.int32).tobytes(), list(map(len, self.heaps)), gaps.tobytes(), members.tobytes()]

    @classmethod
    def unpacked(cls, width: int, vectors: bytes, clusters: bytes, sizes: list[int], gaps: bytes, members: bytes) -> Block:
        cluster = np.frombuffer(clusters, np.int32).astype(np.int64)
        rows = np.frombuffer(vectors, np.dtype(f"i{width}")).reshape(len(cluster), -1).astype(np.int64)
        entries = list(zip(np.frombuffer(gaps).tolist(), np.frombuffer(members, np.int32).tolist()))
        cuts = np.cumsum([0, *sizes]).tolist()
        return cls(rows, cluster, [entries[a:b] for a, b in zip(cuts, cuts[1:])])  # still in heap order


def drift(old: np.ndarray, new: np.ndarray) -> np.ndarray:
    """How much of its vectors' gaps each cluster loses when centroids move:
    its own way, and the longest of the others'."""
    way = np.sqrt(((new - old).astype(np.float64) ** 2).sum(axis=1))
    others = np.array([np.delete(way, i).max(initial=0) for i in range(len(way))])
    return way + others


def cluster(
    vectors: DataFrame, k: int = 16, rounds: int = 3, dimension: int = 64, scale: float = 64, seed: int = 1,
    id_column: str = "vec_id", vector_column: str = "embedding",
) -> tuple[DataFrame, np.ndarray]:
    """Cluster all vectors that have ``dimension`` finite components.

    Components become whole numbers, ``scale`` times as large and rounded down
    (at most ``LARGEST``). The first centroids are the ``k`` vectors with the
    smallest SHA-256 of ``seed:id``; equal ids are ordered by their vectors and
    null ids come last. In each round every vector goes to its nearest
    centroid, the first of equals, and centroids become the rounded-down means
    of their vectors; those without vectors stay. Then vectors are assigned
    once more. Fewer than ``k`` vectors give as many clusters as vectors.

    Returns a row for each kept vector, repeated ones too, with the id column,
    ``cluster`` and ``distance`` (squared, to the final centroid), and the
    final centroids. Other columns are not read. Only centroids and their sums
    reach the driver.
    """
    steps = Steps(vectors.sparkSession, "clusters")
    kind = vectors.schema[id_column].dataType.simpleString()
    given = vectors.select(F.col(id_column).alias("id"), F.col(vector_column).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    kept = given.where((F.size("vector") == dimension) & finite)

    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = kept.orderBy(F.asc_nulls_last(order), "vector").limit(k).collect()
    if not first:
        return kept.select(F.col("id").alias(id_column), F.lit(0).alias("cluster"), F.lit(0).cast("bigint").alias("distance")), np.zeros((0, dimension), np.int64)
    centroids = scaled(np.array([r.vector for r in first]), scale)
    k = len(centroids)
    def blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.Array, Block]]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK):
                part = batch.slice(start, BLOCK)
                rows = part.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(-1, dimension)
                yield part.column("id"), Block.new(scaled(rows, scale), k)

    def reopened(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.Array, Block]]:
        for batch in batches:
            for i in range(batch.num_rows):
                yield batch.column("ids")[i].values, Block.unpacked(*(batch.column(c)[i].as_py() for c in list(FIELDS)[:6]))

    def assigned(source: DataFrame, opened, centroids: np.ndarray, moved: np.ndarray) -> DataFrame:
        """All blocks brought up to date, and for each task a row of changes."""

        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            counts, sums, none = np.zeros(k, np.int64), np.zeros((k, dimension), np.int64), None
            for ids, block in opened(batches):
                at, old, new = block.assign(centroids, moved)
                for c in range(k):
                    come, go = at[new == c], at[old == c]
                    counts[c] += len(come) - len(go)
                    sums[c] += block.rows[come].sum(axis=0) - block.rows[go].sum(axis=0)
                none = ids.slice(0, 0)
                yield _row(ids, *block.packed(), None, None)
            if none is not None:
                yield _row(none, *[None] * 6, counts.tolist(), sums.ravel().tolist())

        return source.mapInArrow(run, f"ids array<{kind}>, {_SQL}")

    counts, sums, moved = np.zeros(k, np.int64), np.zeros((k, dimension), np.int64), np.zeros(k)
    source, opened, before = kept, blocks, []
    for _ in range(rounds):
        done = steps.store(assigned(source, opened, centroids, moved))
        steps.drop(*before)
        source, opened, before = done.where("counts IS NULL"), reopened, [done]
        for column, total in (("counts", counts), ("sums", sums)):
            change = done.where("counts IS NOT NULL").select(F.posexplode(column).alias("place", "n")).groupBy("place").agg(F.sum("n").alias("n"))
            for row in change.collect():  # as many as the centroids have components
                total.ravel()[row.place] += row.n
        new = np.where(counts[:, None] > 0, sums // np.maximum(counts, 1)[:, None], centroids)
        moved = moved + drift(centroids, new)
        centroids = new

    def final(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, block in opened(batches):
            block.assign(centroids, moved)
            apart = ((block.rows - centroids[block.cluster]) ** 2).sum(axis=1)
            yield pa.record_batch([ids, pa.array(block.cluster.astype(np.int32)), pa.array(apart)], names=["id", "cluster", "distance"])

    return source.mapInArrow(final, f"id {kind}, cluster int, distance bigint").withColumnRenamed("id", id_column), centroids
