"""Near copies of documents: an exact Jaccard join of word shingles.

Sets are dealt into bands by size. In a band, the hashes of shingles are cut
into ranges, a few more than there can be shingles that two similar sets don't
have in common: so similar sets agree wholly on some range, which is their
tile, while texts that merely share a passage hardly ever do. Shingles that are
found everywhere are left out of this comparison, which can only make similar
sets agree on more ranges. Where that leaves a set with too few, it also gets
tiles by its rarest shingles, of which similar sets share one.

Each set is then compared with the one that it meets most often, and then
only with those that could still be linked and aren't connected yet. A
comparison counts common bits of two hashed bitmaps, which bounds the overlap
from above, before it intersects the sorted shingles.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from statevec.llm.arrow import text_chunks
from statevec.llm.components import Steps, components
from statevec.llm.hashing import mix
from statevec.llm.words import Words, shingles

#: Bits of the bitmap that stands for a set before it is looked at itself.
BITMAP = 1024
#: Shingles are counted in so many buckets (as a power of two), and a task
#: reports those that it has met often.
BUCKET_BITS = 21
OFTEN = 2
#: Sets of a tile that are compared with as many others at a time.
BLOCK = 256
#: Tiles by which a pair of sets is known to meet elsewhere too.
FIRST_TILES = 16
#: Where each band of sizes begins: every second one doubles the size.
BANDS = np.unique(np.ceil(2 ** (np.arange(62) / 2)).astype(np.int64))


def shingle_sets(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's distinct shingles by hash, ascending; their number; and a
    hash of the set. Words are compared with A-Z as a-z."""
    words = Words.of(column, lower=True)
    found, _, many = shingles(words.hashes(), words.counts, width)
    text = np.repeat(np.arange(len(many)), many)
    order = np.lexsort([found, text])
    found = found[order]
    new = np.ones(len(found), bool)
    new[1:] = (found[1:] != found[:-1]) | (text[1:] != text[:-1])  # text is sorted as it is
    found, sizes = found[new], np.bincount(text[new], minlength=len(many))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(found), dtype=np.uint64)])
    ends = np.cumsum(sizes)
    return found, sizes, mix(sums[ends] - sums[ends - sizes] + sizes.astype(np.uint64)).view(np.int64)


def _tiles(found: np.ndarray, sizes: np.ndarray, percent: int, seen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The tiles of all sets, and the set that each is of. ``seen`` says how
    frequent the shingles of each bucket are; 0 stands for rare ones."""
    text = np.repeat(np.arange(len(sizes)), sizes)
    often = seen[_bucket(found)]
    rare = (often == 0).astype(np.int64)
    value = np.where(rare, mix(found), np.uint64(0))
    band = np.searchsorted(BANDS, sizes, side="right")
    last = np.searchsorted(BANDS, sizes * 100 // percent, side="right")  # of the largest partner
    keys, owners, short = [], [], np.zeros(len(sizes), bool)
    for step in range(int((last - band).max(initial=0)) + 1):
        here = np.minimum(band + step, len(BANDS) - 1)
        apart = 2 * (BANDS[here] - 1) * (100 - percent) // (100 + percent)  # shingles that similar sets don't share
        some = (band + step <= last) & (apart > 0) & (sizes > 0)  # else only equal sets are similar
        inside = np.flatnonzero(some[text])
        if not len(inside):
            continue
        owner = text[inside]
        ranges = apart + 2 + apart // 6
        part = ((found[inside] >> np.uint64(32)) * ranges[owner].astype(np.uint64)) >> np.uint64(32)
        edge = np.flatnonzero(np.append(True, (part[1:] != part[:-1]) | (owner[1:] != owner[:-1])))
        filled = np.add.reduceat(rare[inside], edge) > 0
        total, edge = np.add.reduceat(value[inside], edge)[filled], edge[filled]
        keys.append(mix(total + mix(part[edge] * np.uint64(len(BANDS)) + here[owner[edge]].astype(np.uint64))))
        owners.append(owner[edge])
        short |= some & (np.bincount(owner[edge], minlength=len(sizes)) <= apart)
    if short.any():
        inside = np.flatnonzero(short[text])
        inside = inside[np.lexsort([found[inside], often[inside], text[inside]])]
        many = np.where(short, sizes, 0)
        first = np.where(short, sizes + (-sizes * percent // 100) + 1, 0)  # the others are too few to be similar
        at = np.arange(first.sum()) + np.repeat(np.cumsum(many) - many - (np.cumsum(first) - first), first)
        shingle, owner = found[inside[at]], np.repeat(np.arange(len(sizes)), first)
        for step in range(int((last - band)[short].max()) + 1):
            some = band[owner] + step <= last[owner]
            keys.append(mix(shingle[some] ^ mix((band[owner[some]] + step + len(BANDS)).astype(np.uint64))))
            owners.append(owner[some])
    keys, owners = np.concatenate([np.zeros(0, np.uint64), *keys]), np.concatenate([np.zeros(0, np.int64), *owners])
    return keys.view(np.int64), owners


def _bucket(found: np.ndarray) -> np.ndarray:
    return (found >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def _similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two ascending sets reach the similarity."""
    both = np.concatenate([a, b])
    both.sort(kind="stable")
    common = int((both[1:] == both[:-1]).sum())
    return 100 * common >= percent * (len(a) + len(b) - common)


def _bitmap(found: np.ndarray) -> bytes:
    bits = np.zeros(BITMAP, bool)
    bits[(found >> np.uint64(8)) % np.uint64(BITMAP)] = True
    return np.packbits(bits).tobytes()


def _possible(pairs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs of sets whose bitmaps leave the similarity possible."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                maps = [np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint64).reshape(batch.num_rows, -1) for c in ("a_map", "b_map")]
                sizes = [batch.column(c).to_numpy() for c in ("a_size", "b_size")]
                # a bit set on one side only is a shingle that the other lacks
                only = [np.bitwise_count(maps[i] & ~maps[1 - i]).sum(axis=1).astype(np.int64) for i in (0, 1)]
                most = np.minimum(sizes[0] - only[0], sizes[1] - only[1])
                yield batch.select(["a", "b"]).filter(pa.array(100 * most >= percent * (sizes[0] + sizes[1] - most)))

    side = lambda s: sketches.select(F.col("node").alias(s), F.col("size").alias(f"{s}_size"), F.col("map").alias(f"{s}_map"))
    return pairs.join(side("a"), "a").join(side("b"), "b").mapInArrow(run, "a bigint, b bigint")


def _survivors(a: list[np.ndarray], b: list[np.ndarray], percent: int, tile: int, same: bool) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of one block's sets with another's, of different components, whose
    bitmaps leave the similarity possible and that haven't met in an earlier
    tile. A block has its sets' nodes, components, sizes, bitmaps and first
    tiles; ``same`` says that both are one block."""
    (nodes_a, roots_a, sizes_a, maps_a, first_a), (nodes_b, roots_b, sizes_b, maps_b, first_b) = a, b
    both = np.bitwise_count(maps_a[:, None] & maps_b[None]).sum(axis=2, dtype=np.int64)
    bits_a, bits_b = (np.bitwise_count(m).sum(axis=1, dtype=np.int64) for m in (maps_a, maps_b))
    most = np.minimum((sizes_a - bits_a)[:, None] + both, (sizes_b - bits_b)[None] + both)
    open_ = 100 * most >= percent * (sizes_a[:, None] + sizes_b[None] - most)
    open_ &= roots_a[:, None] != roots_b[None]
    if same:
        open_ &= nodes_a[:, None] > nodes_b[None]
    i, j = np.nonzero(open_)
    new = ~_met_before(first_a[i], first_b[j], tile)
    i, j = i[new], j[new]
    return np.maximum(nodes_a[i], nodes_b[j]), np.minimum(nodes_a[i], nodes_b[j])


def _met_before(a: np.ndarray, b: np.ndarray, tile: int) -> np.ndarray:
    """Whether each pair of sets also shares a tile of a smaller number, as far
    as the first tiles of both tell. No pair has met before in its first one."""
    met = np.zeros(len(a), bool)
    for column in range(b.shape[1]):
        met |= ((a == b[:, column, None]) & (a < tile)).any(axis=1)
    return met


def _open_pairs(members: DataFrame, percent: int, steps: Steps) -> DataFrame:
    """Pairs of sets that share a tile, lie in different components and could
    be similar by their bitmaps. Members have ``tile``, ``node``, ``root``,
    ``size`` and ``map``.

    Tiles are cut into blocks of about ``BLOCK`` sets, and a task compares two
    blocks at a time: it holds no more than these, however large a tile is,
    and passes on only the pairs that the bitmaps leave. Similar sets share many
    tiles, so each set brings its first ones along, and a pair is left to the
    first tile that both name. Few pairs come more than once, and none is lost.
    """
    columns = ("node", "root", "size", "map", "first")
    first = members.groupBy("node").agg(F.slice(F.sort_array(F.collect_set("tile")), 1, FIRST_TILES).alias("first"))
    many = members.groupBy("tile").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    dealt = members.join(first, "node").join(many, "tile").withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
    blocks = steps.store(dealt.groupBy("tile", "block").agg(F.collect_list(F.struct(*columns)).alias("sets")))
    side = lambda s: blocks.select("tile", F.col("block").alias(f"{s}_block"), F.col("sets").alias(f"{s}_sets"))

    def opened(sets: pa.Scalar) -> list[np.ndarray]:
        *numbers, maps, first = (sets.values.field(c) for c in columns)
        tiles = np.full((len(first), FIRST_TILES), np.iinfo(np.int64).max)  # the largest number precedes no tile
        many = first.value_lengths().to_numpy()
        tiles[np.arange(FIRST_TILES) < many[:, None]] = first.flatten().to_numpy()
        return [*(n.to_numpy() for n in numbers), np.frombuffer(b"".join(maps.to_pylist()), np.uint64).reshape(len(maps), -1), tiles]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tile, same, a, b in zip(batch.column("tile").to_pylist(), batch.column("same").to_pylist(), batch.column("a_sets"), batch.column("b_sets")):
                yield pa.record_batch([*map(pa.array, _survivors(opened(a), opened(b), percent, tile, same))], names=["a", "b"])

    compared = side("a").join(side("b"), "tile").where("a_block <= b_block").selectExpr("tile", "a_block = b_block AS same", "a_sets", "b_sets")
    return compared.mapInArrow(run, "a bigint, b bigint")


def _alike(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs of sets that reach the similarity."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            each = zip(*([np.frombuffer(s.as_buffer(), np.uint64) for s in batch.column(c)] for c in ("a_set", "b_set")))
            yield batch.select(["a", "b"]).filter(pa.array([_similar(a, b, percent) for a, b in each], pa.bool_()))

    side = lambda s: sets.select(F.col("node").alias(s), F.col("shingles").alias(f"{s}_set"))
    return pairs.join(side("a"), "a").join(side("b"), "b").mapInArrow(run, "a bigint, b bigint")


def near_copies(docs: DataFrame, width: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Group documents whose shingle sets are alike, directly or by links.

    Two documents link when the Jaccard similarity of their distinct runs of
    ``width`` words is ``percent`` or more; a text with fewer words has its
    whole sequence as one run. Returns the id column, ``n_shingles`` and
    ``component_id``, the smallest id of the group, one row for each row given.
    Null and wordless texts have no shingles and stay alone. No link between
    different texts is left out; equal sets are handled as one.
    """

    def measured(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, id_ = np.zeros(1 << BUCKET_BITS, np.int32), pa.null()
        for chunk in text_chunks(batches):
            found, sizes, nodes = shingle_sets(chunk.column("text"), width)
            bucket, more = np.unique(_bucket(found), return_counts=True)
            n[bucket] += more
            id_ = chunk.column("id").type
            maps = pa.array(map(_bitmap, np.split(found, np.cumsum(sizes)[:-1])), pa.binary())
            none = pa.nulls(chunk.num_rows, pa.int64())
            yield pa.record_batch([chunk.column("id"), pa.array(sizes), pa.array(nodes, mask=sizes == 0), maps, none, none], names=columns)
        often = np.flatnonzero(n >= OFTEN + 4 * n.mean())
        if len(often):
            none = lambda type_: pa.nulls(len(often), type_)
            yield pa.record_batch([none(id_), none(pa.int64()), none(pa.int64()), none(pa.binary()), pa.array(often), pa.array(n[often].astype(np.int64))], names=columns)

    def tiled(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, often = set(), shared.value
        for chunk in text_chunks(batches):
            found, sizes, nodes = shingle_sets(chunk.column("text"), width)
            tiles, owners = _tiles(found, sizes, percent, often)
            new = np.fromiter((not (n in seen or seen.add(n)) for n in nodes.tolist()), bool, len(nodes))[owners]  # a task names a set once
            yield pa.record_batch([pa.array(tiles[new]), pa.array(nodes[owners[new]])], names=["tile", "node"])

    def listed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            found, sizes, nodes = shingle_sets(chunk.column("text"), width)
            each = np.split(found, np.cumsum(sizes)[:-1])
            yield pa.record_batch([pa.array(nodes), pa.array([s.tobytes() for s in each], pa.binary())], names=["node", "shingles"])

    steps = Steps(docs.sparkSession, "near-copies")
    columns = ["id", "n_shingles", "node", "map", "bucket", "n"]
    kind = docs.schema[id_column].dataType.simpleString()
    given = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    all_ = steps.store(given.mapInArrow(measured, f"id {kind}, n_shingles bigint, node bigint, map binary, bucket bigint, n bigint"))
    rows = all_.where("bucket IS NULL").drop("bucket", "n")

    # any choice of frequent shingles gives the same links; this one gives few comparisons
    frequent = all_.where("bucket IS NOT NULL").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    often = np.zeros(1 << BUCKET_BITS, np.int32)
    often[frequent["bucket"].to_numpy()] = np.minimum(frequent["n"].to_numpy(), (1 << 31) - 1)
    shared = docs.sparkSession.sparkContext.broadcast(often)  # 8 MB, whatever the input

    tiles = steps.store(given.select("text").mapInArrow(tiled, "tile bigint, node bigint"))
    busy = steps.store(tiles.groupBy("tile").agg(F.min("node").alias("first"), F.max("node").alias("last")).where("first < last").drop("last"))
    members = steps.store(tiles.join(busy, "tile").distinct())
    steps.drop(tiles, busy)

    met = rows.join(members.select("node").distinct(), "node", "left_semi")
    sketches = steps.store(met.groupBy("node").agg(F.min_by(F.struct("id", F.col("n_shingles").alias("size"), "map"), "id").alias("one")).select("node", "one.*"))

    def linked(near: DataFrame) -> DataFrame:
        """Those of the pairs that link. Shingles are taken from the texts
        again, for the few sets that the bitmaps leave."""
        near = steps.store(near)
        nodes = steps.store(near.select("a").union(near.select("b")).distinct().withColumnRenamed("a", "node"))
        # stored, so that Spark knows the size and broadcasts ids rather than shuffle texts
        owners = steps.store(sketches.join(nodes, "node", "left_semi").select("id").distinct())
        sets = given.join(owners, "id", "left_semi").select("text").mapInArrow(listed, "node bigint, shingles binary")
        sets = steps.store(sets.join(nodes, "node", "left_semi").dropDuplicates(["node"]))
        links = steps.store(_alike(near, sets, percent))
        steps.drop(near, nodes, owners, sets)
        return links

    # each set against the first of its tiles, and then what that leaves open
    often_met = members.where("node != first").groupBy("node", "first").agg(F.count("*").alias("n"))
    nearest = often_met.groupBy("node").agg(F.max_by("first", F.struct("n", "first")).alias("b")).select(F.col("node").alias("a"), "b")
    links = linked(_possible(nearest, sketches, percent))

    def apart(links: DataFrame) -> DataFrame:
        """Members of tiles that hold more than one component, with the
        smallest component of the tile and one of its members."""
        rooted = steps.store(members.join(components(links), "node", "left").select("tile", "node", F.coalesce("root", "node").alias("root")))
        split = rooted.groupBy("tile").agg(F.min("root").alias("least"), F.max("root").alias("most"), F.min(F.struct("root", "node"))["node"].alias("head"))
        found = steps.store(rooted.join(split.where("least < most").drop("most"), "tile"))
        steps.drop(rooted)
        return found

    # one of each component against one of another, so that halves of a large
    # group are joined before any of their members would meet in pairs
    heads = apart(links).where("root != least").groupBy("tile", "root", "head").agg(F.min("node").alias("a"))
    pairs = heads.select("a", F.col("head").alias("b")).distinct()
    links = links.union(linked(_possible(pairs, sketches, percent)))
    left = apart(links).select("tile", "node", "root").join(sketches.drop("id"), "node")
    roots = components(links.union(linked(_open_pairs(left, percent, steps).distinct())))

    classed = rows.where("node IS NOT NULL").join(roots, "node", "left").select("id", "n_shingles", F.coalesce("root", "node").alias("class"))
    least = classed.groupBy("class").agg(F.min("id").alias("component_id"))
    alone = rows.where("node IS NULL").select("id", "n_shingles", F.col("id").alias("component_id"))
    return classed.join(least, "class").select("id", "n_shingles", "component_id").union(alone).withColumnRenamed("id", id_column)
