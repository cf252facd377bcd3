"""Personal data in texts: entities, and words that give them away.

Email addresses, IP addresses, card and phone numbers are found by their form.
When they are blanked out, other words of a text may still tell whom or what
they named. How much a word tells is estimated from all documents: the more of
the documents with the word hold one particular entity, compared with that
entity's share of all documents, the more bits it discloses. Words beyond a
threshold are generalised wherever they stand in texts with that entity, and
removed beyond a higher one.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from uuid import uuid4

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from statevec.llm.arrow import text_chunks, texts_of
from statevec.llm.words import Words, shingles
from statevec.sources.tables import work_root

#: Kinds in the order in which spans are listed. ``term`` are generalised
#: words, ``name`` removed ones.
KINDS = ("email", "ip", "card", "phone", "term", "name")

#: How many times as many texts must hold word and entity together as come from
#: any one source, a text and its copies.
LEAST_SUPPORT = 3
#: Bits a word discloses, and the share of its documents that hold the entity.
LEAST_BITS = 5.0
GENERALISE_SHARE, REMOVE_SHARE = 0.5, 0.8
#: Words a task counts before it passes the counts on.
MOST_COUNTED = 400_000
#: Words in a run by which copies of a text are told from other texts.
WIDTH = 5

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match can't begin inside a run of digits: the match before would have taken it.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGITS = re.compile(r"[0-9]{2}|[0-9][ .-][0-9]")
_WORD = re.compile(r"[^\W_]+")


def _luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    free, at = 0, text.find("@")  # from where a match may begin
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            free = domain.end()
            yield start, free
        at = text.find("@", max(at + 1, free))


def entities(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end of every entity, by kind and place."""
    found = [("email", a, b) for a, b in _emails(text)]
    if _DIGITS.search(text):
        for m in _IP.finditer(text):
            # leading zeros go first: a part can have thousands of them
            if all(len(part) <= 3 and int(part or 0) <= 255 for part in (p.lstrip("0") for p in m[0].split("."))):
                found.append(("ip", *m.span()))
        for m in _CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 16 <= len(digits) <= 19 and _luhn(digits):
                found.append(("card", *m.span()))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 8 <= sum(c.isdigit() for c in m[0]) <= 15:
                found.append(("phone", *m.span()))
    return found


def _hashed(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text) - (1 << 63)


def _places(text: str, found: list[tuple[str, int, int]]) -> dict[str, list[tuple[int, int]]]:
    """Where each word stands, in small letters, unless it is part of an entity."""
    spans = sorted((a, b) for _, a, b in found)
    places: dict[str, list[tuple[int, int]]] = {}
    at = behind = 0  # entities that start before the word's end, and the last end of them
    for m in _WORD.finditer(text):
        while at < len(spans) and spans[at][0] < m.end():
            behind = max(behind, spans[at][1])
            at += 1
        if behind <= m.start():
            places.setdefault(m[0].lower(), []).append(m.span())
    return places


def _sources(texts: list[str]) -> list[int]:
    """The least shingle of each text: most copies of a text share it, also
    with some words changed, and other texts don't."""
    words = Words.of(pa.array(texts, pa.string()), lower=True, marks=False)
    found, _, many = shingles(words.hashes(), words.counts, WIDTH)
    return [int(part.min()) - (1 << 63) if len(part) else 0 for part in np.split(found, np.cumsum(many)[:-1])]


_SPAN = "struct<kind:string,start:int,end:int>"
_PLACES = "array<struct<start:int,end:int>>"
_SCANNED = f"text_key bigint, again boolean, entities array<{_SPAN}>, held array<bigint>, source bigint, words array<struct<term:bigint,places:{_PLACES}>>, term bigint, n bigint"


def _scan(docs: DataFrame, repeated: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Entities of every text, and for texts that hold any, hashes of them
    (``held``) and all other words with their places. ``text_key`` tells
    different texts under one id apart; ``again`` marks repetitions of a text.

    Further rows, those with a ``term``, say in how many different texts each
    word stands; a word has several of them, which add up.
    """
    span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
    places = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
    words = pa.struct([("term", pa.int64()), ("places", places)])
    kinds = {"text_key": pa.int64(), "again": pa.bool_(), "entities": pa.list_(span), "held": pa.list_(pa.int64()), "source": pa.int64(), "words": pa.list_(words), "term": pa.int64(), "n": pa.int64()}

    def rows(id_: pa.DataType, length: int, **columns: pa.Array) -> pa.RecordBatch:
        return pa.record_batch([columns.get(name, pa.nulls(length, type_)) for name, type_ in {"id": id_, **kinds}.items()], names=["id", *kinds])

    def counted(id_: pa.DataType, counts: Counter) -> Iterator[pa.RecordBatch]:
        terms, n = pa.array([_hashed(w) for w in counts], pa.int64()), pa.array(list(counts.values()), pa.int64())
        for start in range(0, len(terms), 1 << 16):
            some = terms.slice(start, 1 << 16)
            yield rows(id_, len(some), term=some, n=n.slice(start, 1 << 16))
        counts.clear()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, id_ = Counter(), pa.null()
        for chunk in text_chunks(batches):
            id_, texts, again = chunk.column("id").type, texts_of(chunk), chunk.column("again").to_pylist()
            found = [entities(t) for t in texts]
            stands = [_places(t, f) if f else {} for t, f in zip(texts, found)]
            for text, some, where, known in zip(texts, found, stands, again):
                if not known:
                    counts.update(where.keys() if some else set(map(str.lower, set(_WORD.findall(text)))))
            holders = [i for i, f in enumerate(found) if f]
            source = dict(zip(holders, _sources([texts[i] for i in holders]) if holders else []))
            yield rows(
                id_, len(texts), id=chunk.column("id"), text_key=chunk.column("text_key"), again=chunk.column("again"),
                entities=pa.array([[dict(zip(("kind", "start", "end"), f)) for f in all_] for all_ in found], kinds["entities"]),
                held=pa.array([list({_hashed(f"{kind}:{t[a:b].lower()}") for kind, a, b in f}) for t, f in zip(texts, found)], kinds["held"]),
                source=pa.array([source.get(i) for i in range(len(texts))], pa.int64()),
                words=pa.array([[{"term": _hashed(w), "places": [{"start": a, "end": b} for a, b in at]} for w, at in where.items()] for where in stands], kinds["words"]),
            )
            if len(counts) > MOST_COUNTED:
                yield from counted(id_, counts)
        if counts:
            yield from counted(id_, counts)

    kind = docs.schema[id_column].dataType.simpleString()
    given = docs.select(F.col(id_column).alias("id"), F.xxhash64(text_column).alias("text_key"), F.col(text_column).alias("text"))
    again = F.coalesce(F.col("id") != F.col("first"), F.lit(False)).alias("again")
    return given.join(repeated, "text_key", "left").select("id", "text_key", "text", again).mapInArrow(run, f"id {kind}, {_SCANNED}")


def disclosures(together: DataFrame, counts: DataFrame, every: DataFrame) -> DataFrame:
    """How strongly words disclose entities: ``entity``, ``term``, ``bits``
    and ``share``, for pairs beyond the thresholds.

    ``together`` has a row for each different text, entity and word in it,
    with the text's ``source`` and the number of texts ``with_entity``;
    ``counts`` the texts with each word, in parts ``n``; ``every`` the number
    of all. Copies of one text prove nothing, however many there are.
    """
    by_source = together.groupBy("entity", "with_entity", "term", "source").agg(F.count("*").alias("n"))
    pairs = by_source.groupBy("entity", "with_entity", "term").agg(F.sum("n").alias("both"), F.max("n").alias("most"))
    terms = counts.groupBy("term").agg(F.sum("n").alias("with_term"))
    share = F.col("both") / F.col("with_term")
    return (
        pairs.where(F.col("both") >= LEAST_SUPPORT * F.col("most")).join(terms, "term").join(F.broadcast(every))  # one row
        .select("entity", "term", share.alias("share"), F.log2(share * F.col("every") / F.col("with_entity")).alias("bits"))
        .where((F.col("bits") >= LEAST_BITS) & (F.col("share") >= GENERALISE_SHARE))
    )


def find(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Personal data in every whole text.

    Returns the id column, ``text_key`` (a hash of the text) and ``spans``:
    kind, start and end in code points, by ``KINDS`` and place. One row for
    each row given; a null or empty text has none. Other columns are not read.
    """
    folder = f"{work_root(docs.sparkSession)}/pii-{uuid4().hex}"

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")  # read more than once, and joined by its true size
        return docs.sparkSession.read.schema(rows.schema).parquet(f"{folder}/{name}")

    keys = docs.groupBy(F.xxhash64(text_column).alias("text_key")).agg(F.count("*").alias("n"), F.min(id_column).alias("first"))
    repeated = stored(keys.where("n > 1").select("text_key", "first"), "repeated")
    scanned = stored(_scan(docs, repeated, id_column, text_column), "texts")
    texts, counts = scanned.where("term IS NULL"), scanned.where("term IS NOT NULL").select("term", "n")

    same = F.col("a.id").eqNullSafe(F.col("b.id")) & F.col("a.text_key").eqNullSafe(F.col("b.text_key"))
    held = texts.where(F.size("held") > 0).select("id", "text_key", "again", F.explode("held").alias("entity"))
    often = held.where("NOT again").groupBy("entity").agg(F.count("*").alias("with_entity")).where(F.col("with_entity") >= LEAST_SUPPORT)
    holders = stored(held.join(often, "entity").distinct(), "holders")
    together = texts.alias("a").join(holders.alias("b"), same).select("a.id", "a.text_key", "a.again", "source", "entity", "with_entity", F.inline("words"))
    telling = disclosures(together.where("NOT again"), counts, texts.where("NOT again").agg(F.count("*").alias("every")))
    more = (
        together.join(telling, ["entity", "term"]).select("id", "text_key", "share", F.inline("places"))
        .groupBy("id", "text_key", "start", "end").agg(F.max("share").alias("share"))
        .groupBy("id", "text_key")
        .agg(F.collect_list(F.struct(F.when(F.col("share") >= REMOVE_SHARE, "name").otherwise("term").alias("kind"), "start", "end")).alias("more"))
    )
    kinds = F.array(*map(F.lit, KINDS))
    ranked = lambda s: F.struct(F.array_position(kinds, s["kind"]).alias("rank"), s["start"].alias("start"), s["end"].alias("end"))
    spans = F.concat("a.entities", F.coalesce("b.more", F.array().cast(f"array<{_SPAN}>")))
    in_order = F.transform(F.array_sort(F.transform(spans, ranked)), lambda s: F.struct(F.get(kinds, (s["rank"] - 1).cast("int")).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return texts.alias("a").join(more.alias("b"), same, "left").select(F.col("a.id").alias(id_column), "a.text_key", in_order.alias("spans"))


def listed(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def sanitise(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents with personal data replaced by its kind in brackets,
    generalised words by ``[TERM]``, and removed words by nothing. All columns
    and rows stay as they are otherwise; a null text stays null."""
    spans = find(docs, id_column, text_column).where(F.size("spans") > 0).select(F.col(id_column).alias("id"), "text_key", "spans").dropDuplicates(["id", "text_key"])
    same = F.col(f"d.{id_column}").eqNullSafe(F.col("s.id")) & (F.xxhash64(f"d.{text_column}") == F.col("s.text_key"))
    given = F.col(f"d.{text_column}")
    by_place = F.array_sort(F.transform("s.spans", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    mark = lambda s: F.when(s["kind"] == "name", "").otherwise(F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]")))

    def replace(done: Column, s: Column) -> Column:
        # spans of different kinds can overlap: what is already gone stays gone
        before = F.substring(given, done["at"] + 1, F.greatest(s["start"] - done["at"], F.lit(0)))
        text = F.when(s["end"] > done["at"], F.concat(done["text"], before, F.when(s["start"] >= done["at"], mark(s)).otherwise(""))).otherwise(done["text"])
        return F.struct(text.alias("text"), F.greatest(done["at"], s["end"]).alias("at"))

    start = F.struct(F.lit("").alias("text"), F.lit(0).alias("at"))
    clean = F.aggregate(by_place, start, replace, lambda done: F.concat(done["text"], F.substring(given, done["at"] + 1, F.length(given))))
    columns = [F.when(F.col("s.spans").isNull(), given).otherwise(clean).alias(c) if c == text_column else F.col(f"d.`{c}`") for c in docs.columns]
    return docs.alias("d").join(spans.alias("s"), same, "left").select(*columns)
