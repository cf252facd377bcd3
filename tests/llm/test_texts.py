"""The text operators on small made-up texts, against plain versions."""

import itertools
import os
import random
import re
import zlib

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from statevec.llm import benchmark_leaks, byte_bpe, licenses, near_copies, pii, quality_model, quality_rules, token_counts, token_shards, toxicity
from statevec.llm.components import Steps, components
from statevec.llm.labelled import held_out
from statevec.llm.wavelet import WaveletMatrix

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
WORD = r"[^\x20\x09-\x0D]+"
LOWER = {c: c + 32 for c in range(65, 91)}


def _texts() -> list[str | None]:
    """Made-up texts: empty, null, repeated, long, and random characters."""
    pick = random.Random(7)
    letters = list("  \n\t''stmdrevlxa19!.é中#\U0001F600")
    odd = ["".join(pick.choice(letters) for _ in range(pick.randrange(40))) for _ in range(200)]
    return [None, "", " ", "It's we'll 'tis  so\n\n", "same text", "same text", "a" * 3000, "word " * 5000, *odd]


@pytest.fixture(scope="module")
def docs(spark):
    # columns whose names the operators use themselves
    rows = [(i, t, 0, "x", 1.5) for i, t in enumerate(_texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, id int, ids string, score double").repartition(4)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


def _file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_byte_bpe_equals_tiktoken_and_round_trips(docs, empty):
    ranks = _file("byte_bpe_50k.tiktoken")
    with open(ranks, "rb") as f:
        known = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=byte_bpe.parse_ranks(f.read()), special_tokens={})
    texts = _texts()
    rows = byte_bpe.decode(byte_bpe.encode(docs, ranks), ranks).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id] or ""
        assert row.ids == known.encode_ordinary(text)
        assert bytes(row.decoded) == text.encode()
    assert byte_bpe.encode(empty, ranks).count() == 0


def test_byte_bpe_works_on_one_stored_group_of_rows_in_many_tasks(spark, docs):
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")  # so few rows would be put together again
    try:
        tokens = byte_bpe.encode(docs.coalesce(1), _file("byte_bpe_50k.tiktoken"))
        tasks = tokens.select(F.spark_partition_id().alias("task")).distinct().count()
    finally:
        spark.conf.set(setting, before)
    assert tasks > 4


def test_token_counts_equal_a_plain_search(docs):
    ranks = _file("byte_bpe_50k.tiktoken")
    with open(ranks, "rb") as f:
        counter = token_counts.Counter(token_counts.piece_costs(byte_bpe.parse_ranks(f.read())))
    words = [w.encode() for w in {" " + w for t in _texts() if t for w in t.split()[:50]}]
    assert counter.count_all(words) == [counter.count(w) for w in words]
    rows = {r.doc_id: r for r in token_counts.count_tokens(docs, ranks).collect()}
    assert (rows[0].n_tokens, rows[1].n_tokens) == (0, 0) and rows[4].n_tokens == rows[5].n_tokens


def test_wavelet_matrix():
    pick = random.Random(3)
    ids = [min(int(pick.paretovariate(0.6)), 49_000) for _ in range(5000)]
    matrix = WaveletMatrix.build(np.array(ids), 16)
    assert matrix.ids().tolist() == ids
    assert matrix.access(np.arange(0, 5000, 7)).tolist() == ids[::7]
    for token in (1, 2, 49_000, 48_999, 70_000):
        assert matrix.count(token, 10, 3000) == ids[10:3000].count(token)
        assert matrix.places(token).tolist() == [i for i, t in enumerate(ids) if t == token]


def test_token_shards_hold_every_document_in_order(spark, docs, empty, scratch):
    token_shards.write_shards(docs, f"{scratch}/shards", _file("word_bpe_49k.json"), end_id=1)
    shards = token_shards.read_shards(spark, f"{scratch}/shards")
    rows = token_shards.read_documents(shards).join(token_shards.shard_starts(shards), ["part", "block"]).orderBy("doc_id").collect()
    tokenizer, start = Tokenizer.from_file(_file("word_bpe_49k.json")), 0
    for row, text in zip(rows, _texts(), strict=True):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert zlib.crc32(bytes(row.tokens)) == zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids))
        assert (row.shard_start + row.place, row.n_tokens) == (start, len(ids))
        start += len(ids)
    token_shards.write_shards(empty, f"{scratch}/none", _file("word_bpe_49k.json"), end_id=1)
    assert token_shards.read_documents(token_shards.read_shards(spark, f"{scratch}/none")).count() == 0


def test_quality_rules(docs, empty):
    rows = {r.doc_id: r for r in quality_rules.ledger(docs).collect()}
    for i, text in enumerate(_texts()):
        words = re.findall(WORD, text or "")
        runs = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        again = {k + j for k, run in enumerate(runs) if runs.count(run) > 1 for j in range(3)} if len(runs) < 1000 else set(range(len(words)))
        lines = [line for line in (text or "").split("\n") if re.search(WORD, line)]
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(again))
        assert (rows[i].n_words, rows[i].word_chars, rows[i].n_symbols, rows[i].n_dup_lines, rows[i].n_repeat_words) == want
    ledger = quality_rules.ledger(docs)
    few = next(r for r in quality_rules.ablations(ledger, "base").collect() if r.rule == "few_words")
    assert few.broken == sum(r.n_words < 50 for r in rows.values())
    assert quality_rules.ledger(empty).count() == 0


def test_near_copies_equal_all_pairs(spark, empty):
    pick, texts = random.Random(5), [None, "", " ", "a", "A", "É b c", "é b c"]
    for size in [3, 5, 12, 20, 40, 120] * 4:
        base = [pick.choice("abcdefghij") + str(pick.randrange(30)) for _ in range(size)]
        for _ in range(pick.randrange(1, 7)):
            copy = list(base)
            for _ in range(pick.randrange(1 + size // 25)):
                copy[pick.randrange(size)] = f"z{pick.randrange(999)}"
            texts.append(" ".join(copy))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    words = [re.findall(WORD, (t or "").translate(LOWER)) for t in texts]
    sets = [{tuple(w[k : k + 3]) for k in range(max(len(w) - 2, 1))} if w else set() for w in words]
    root = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]):
            low, high = sorted((root[a], root[b]))
            root = [low if r == high else r for r in root]
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_copies.near_copies(docs, 3, 90).collect()}
    assert found == {i: (len(s), root[i]) for i, s in enumerate(sets)}
    assert near_copies.near_copies(empty).count() == 0


def test_tiles_bring_similar_sets_together_and_few_others():
    """Similar sets share a tile whichever shingles count as frequent, at all
    sizes; texts that only share stock sentences hardly ever meet."""
    draw = np.random.default_rng(6)
    for percent in (80, 90):
        for size in [*range(1, 40), 64, 100, 101, 300, 1000]:
            base = draw.integers(1, 1 << 63, 2 * size, np.uint64) * np.uint64(2)
            left = int(2 * size * (100 - percent) / (100 + percent))  # not shared by sets of about this size
            for _ in range(4):
                gone, new = draw.integers(0, left // 2 + 1, 2)
                a, b = np.sort(base[:size]), np.sort(base[gone : size + new])
                common = len(np.intersect1d(a, b))
                if 100 * common < percent * (len(a) + len(b) - common) or np.array_equal(a, b):
                    continue
                often = draw.integers(0, 3, 1 << near_copies.BUCKET_BITS) * draw.integers(0, 2)
                tiles, owners = near_copies._tiles(np.concatenate([a, b]), np.array([len(a), len(b)]), percent, often)
                assert set(tiles[owners == 0]) & set(tiles[owners == 1]), (percent, len(a), len(b), common)
    stock = [draw.integers(1, 1 << 63, 12, np.uint64) for _ in range(20)]
    texts = [np.unique(np.concatenate([*(stock[k] for k in draw.integers(0, 20, 5)), draw.integers(1, 1 << 63, 60, np.uint64)])) for _ in range(2000)]
    often = np.zeros(1 << near_copies.BUCKET_BITS, np.int64)
    often[near_copies._bucket(np.concatenate(stock))] = 9
    tiles, _ = near_copies._tiles(np.concatenate(texts), np.array([len(t) for t in texts]), 80, often)
    _, many = np.unique(tiles, return_counts=True)
    assert (many * (many - 1) // 2).sum() < 200


def test_sets_that_share_many_tiles_are_passed_on_once(spark, monkeypatch):
    # made-up sets with equal bitmaps: 1 to 4 share forty tiles, 5 and 6 only the last one with them
    rows = [(tile, node, node, 100, b"\1" * 128) for tile in range(-20, 20) for node in range(1, 7) if node < 5 or tile == 19]
    members = spark.createDataFrame(rows, "tile long, node long, root long, size long, map binary")
    for block in (256, 2):  # also where a tile is cut into blocks
        monkeypatch.setattr(near_copies, "BLOCK", block)
        pairs = near_copies._open_pairs(members, 80, Steps(spark, "near-copies-test")).collect()
        assert sorted((p.b, p.a) for p in pairs) == list(itertools.combinations(range(1, 7), 2))


def test_components(spark):
    links = [(k, k + 1) for k in range(40)] + [(101, 100), (100, 101), (7, 7)]
    found = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {k: 0 for k in range(41)} | {100: 100, 101: 100}


def test_personal_data(spark, docs):
    # made-up addresses and numbers
    text = "Write anna.b@mail.example.com or +44 (20) 7946-0999; host 10.0.0.255, not 10.0.0.256; card 4111 1111 1111 1111."
    rows = [(1, text), (2, None), (3, ""), (1, text)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: [(s.kind, text[s.start : s.end]) for s in r.spans] for r in pii.find(frame).collect()}
    assert found == {2: [], 3: [], 1: [("email", "anna.b@mail.example.com"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111"), ("phone", "+44 (20) 7946-0999")]}
    clean = [r.text for r in pii.sanitise(frame).orderBy("doc_id").collect()]
    assert clean[0] == clean[1] == "Write [EMAIL] or [PHONE]; host [IP], not 10.0.0.256; card [CARD]." and clean[2:] == [None, ""]
    assert pii.sanitise(docs).columns == docs.columns and pii.sanitise(docs).count() == docs.count()


def _spans_by_scanning(text: str) -> set[tuple[str, int, int]]:
    """Personal data by one plain pattern a kind, each match checked afterwards."""
    luhn = lambda d: sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(d))) % 10 == 0
    small = lambda part: len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or "0") <= 255
    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(map(small, m.split(".")))),
        "card": (r"[0-9]([ -]?[0-9])+", lambda m: 16 <= len(d := re.sub("[ -]", "", m)) <= 19 and luhn(d)),
        "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 8 <= len(re.sub("[^0-9]", "", m)) <= 15),
    }
    return {(kind, *m.span()) for kind, (pattern, holds) in rules.items() for m in re.finditer(pattern, text) if holds(m[0])}


def test_entities_equal_a_plain_scan_of_random_texts():
    pick = random.Random(11)
    parts = ["0", "1", "4", "25", "255", "256", "4111", ".", ".", "-", " ", "@", "+", "(", ")", "a", "b.c", "é", "4111111111111111", "\n", "0" * 300, "9" * 300]
    for _ in range(3000):
        text = "".join(pick.choice(parts[:-2] if pick.random() < 0.99 else parts) for _ in range(pick.randrange(30)))
        assert set(pii.entities(text)) == _spans_by_scanning(text), text
    long = f"{'0' * 5000}10.0.0.{'0' * 4400}1 and 1.2.3.{'7' * 5000}"
    assert pii.entities(long) == [("ip", 0, long.index(" "))]


def test_words_that_give_an_entity_away(spark):
    # a made-up nickname that always stands beside one made-up address
    rows = [(i, f"w{i} u{i} v{i} zorro a@b.example x{i} y{i} z{i}") for i in range(6)]
    rows += [(100 + i, f"p{i} q{i} r{i} common c{i}@d.example") for i in range(400)]
    found = pii.find(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    named = {r.doc_id for r in found if any(s.kind == "name" for s in r.spans)}
    assert named == set(range(6))


def test_telling_words_are_judged_and_marked_over_whole_documents(spark):
    # made-up words and addresses
    filler = lambda k, n: " ".join(f"w{k}x{i}" for i in range(n))
    rows = [f"Zorro {filler(i, 9)}. {filler(i + 20, 9)} plain a@b.example {filler(i + 50, 9)} zorro" for i in range(1, 7)]
    rows += [f"{filler(i, 4)} plain {filler(i, 3)}" for i in range(100, 500)]
    rows += [f"{filler(0, 60)} edited{i} c@d.example" for i in range(6)] + [rows[0]]  # near copies, and an exact one
    found = pii.find(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")).collect()
    marked = {r.doc_id: [rows[r.doc_id][s.start : s.end] for s in r.spans if s.kind in ("term", "name")] for r in found}
    assert len(found) == len(rows)
    assert {i: m for i, m in marked.items() if m} == {i: ["Zorro", "zorro"] for i in [*range(6), len(rows) - 1]}


def test_benchmark_leaks(spark, empty):
    pick = random.Random(9)
    words = lambda n: " ".join(pick.choice("abcdefghij") + str(pick.randrange(500)) for _ in range(n))
    items = [words(n) for n in (6, 20, 37, 60)]
    texts = [f"{words(k)} {item.upper()}, {words(50)}" for k, item in enumerate(items)] + [words(300), None, "", items[2]]
    frame = lambda rows, name: spark.createDataFrame(list(enumerate(rows)), f"{name} long, text string")
    found = benchmark_leaks.find_leaks(frame(texts, "doc_id"), frame([*items, None, ""], "item_id")).collect()
    assert {(r.doc_id, r.item_id, r.first_word) for r in found} == {(0, 0, 0), (1, 1, 1), (2, 2, 2), (3, 3, 3), (7, 2, 0)}
    assert benchmark_leaks.find_leaks(empty, frame(items, "item_id")).count() == 0


def test_licence_notices(spark, docs):
    texts = ["Under the MIT license. CC BY-NC cc by nc", None, "", "Licensed under the GNU General Public License v3", "accc by nc"]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = licenses.scan(frame).orderBy("doc_id").collect()
    assert [(r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in rows[:3]] == [(10, 3, 0, 7, "cc-by-nc,mit"), (0, 0, None, None, ""), (0, 0, None, None, "")]
    assert rows[3].labels == "gpl-3" and rows[4].labels == ""
    assert licenses.scan(docs).count() == docs.count()


def test_benchmark_leaks_in_capitals_of_any_alphabet(spark):
    # made-up words
    bases = ["señal église über straße", "λόγος θάλασσα ουρανός", "море небо ёлка"]
    items = [" ".join(f"{w}{i}" if i % 3 else w for i in range(8) for w in base.split()) for base in bases]
    frame = lambda rows, name: spark.createDataFrame(list(enumerate(rows)), f"{name} long, text string")
    found = benchmark_leaks.find_leaks(frame([f"x {item.upper()} y" for item in items], "doc_id"), frame(items, "item_id")).collect()
    assert sorted((r.doc_id, r.item_id, r.similarity, r.first_word) for r in found) == [(i, i, 1.0, 1) for i in range(3)]


def _examples(pattern: str) -> list[str]:
    """What a pattern of words matches, once for each of its alternatives."""
    if group := re.search(r"\(\?:([^()]*)\)(\??)", pattern):
        options = [*group[1].split("|"), *([""] if group[2] else [])]
        return [e for o in options for e in _examples(pattern[: group.start()] + o + pattern[group.end() :])]
    return [re.sub(r"(.)\?", r"\1", pattern.replace("[1-4]", "4"))]


def test_every_licence_rule_finds_its_examples(spark):
    rules = {(label, name) for label, _, name in licenses.LICENCES}
    wordings = [_examples(wording.replace("{}", "NAME")) for _, wording, _ in licenses.WORDINGS]
    texts = [(label, some[k].replace("NAME", name).replace(" ", gap).upper()) for label, pattern in sorted(rules) for name in _examples(pattern) for some in wordings for k, gap in ((0, "\n"), (-1, " \""))]
    frame = spark.createDataFrame([(i, t) for i, (_, t) in enumerate(texts)], "doc_id long, text string").repartition(4)
    missed = [texts[r.doc_id] for r in licenses.scan(frame).collect() if texts[r.doc_id][0] not in r.labels.split(",")]
    assert not missed


def test_licence_texts_are_found_without_a_name(spark):
    mit = "Permission is hereby granted, free of charge, to any person obtaining a copy\n * of this software, to permit persons to whom the Software is furnished to do so"
    bsd = "# Redistribution and use in source and binary forms, with or without\n# modification, are permitted provided that the following conditions are met:"
    isc = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"
    gnu = "under the terms of the GNU {}General Public License as published by\nthe Free Software Foundation, either version {} of the License"
    texts = {
        f"{mit}, subject to the following conditions": "mit", f"{mit}. THE SOFTWARE IS PROVIDED": "mit-0", bsd: "bsd-2-clause",
        f"{bsd} Neither the name of the owner may be used to endorse or promote products": "bsd-3-clause",
        f"{bsd} All advertising materials mentioning features; endorse or promote products": "bsd-4-clause",
        f"{isc}, provided that": "isc", f"{isc}. THE SOFTWARE IS PROVIDED": "0bsd", gnu.format("", 2): "gpl-2", gnu.format("Lesser ", "2.1"): "lgpl-2.1",
        "This is free and unencumbered software released into the public domain.": "unlicense",
        "https://creativecommons.org/licenses/by-nc-sa/4.0/": "cc-by-nc-sa", "use copy modify": "",
    }
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r.labels for r in licenses.scan(frame).orderBy("doc_id").collect()] == list(texts.values())
    plain = [re.sub(r"\(\?[=!].*", "", pattern) for *_, pattern, _ in licenses.TEXTS]
    assert max(len(e) for p in plain for e in _examples(p)) <= licenses._LONGEST


def test_copies_of_toxic_examples_are_toxic_whatever_their_words(spark):
    # made-up texts; no word goes with the toxic ones
    text = lambda k: " ".join(f"w{(k * 7 + i * i) % 97} u{k}x{i}" for i in range(30))
    rows = [(k, text(k % 200)) for k in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    labels = spark.createDataFrame([(k, int(k % 20 == 0)) for k in range(200)], "doc_id long, toxic int")
    known = {r.doc_id for r in labels.where(~held_out()).collect()}
    scores = {r.doc_id: r.score for r in toxicity.score(docs, toxicity.train(docs, labels)).collect()}
    assert {k for k, score in scores.items() if score >= 0.3} == {k for k in range(400) if k % 20 == 0 and k % 200 in known}


def test_nearest_examples_equal_a_full_search():
    draw = np.random.default_rng(4)
    vectors = []
    for _ in range(900):  # more than a few blocks, with ties and repeated vectors
        terms = np.unique(draw.zipf(1.3, draw.integers(0, 12)) % 60)
        vectors.append((terms, draw.integers(1, 4, len(terms))))
    idf = draw.uniform(0.1, 5, 60)
    index = toxicity.Index.build(np.arange(60, dtype=np.uint64), idf, vectors, draw.integers(0, 2, 900).astype(float))
    dense = np.zeros((len(index.members), 60))
    for row, member in enumerate(index.members):
        dense[row, vectors[member][0]] = index.weigh(*vectors[member], idf)
    for terms, times in vectors[:200]:
        if len(terms):
            every = dense[:, terms] @ index.weigh(terms, times, idf)
            least = np.sort(every[every > 0])[::-1][: toxicity.NEIGHBOURS][-1]
            close, cosine = index.nearest(terms, times)
            assert set(np.flatnonzero(every >= least + 1e-8)) <= set(close) <= set(np.flatnonzero(every >= least - 1e-8))
            assert np.allclose(cosine, every[close]) and (np.diff(cosine) <= 0).all()


def test_toxicity_is_calibrated_on_held_out_documents(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.1/{name}.parquet") for name in ("documents", "labels"))
    scored = toxicity.score(docs, toxicity.train(docs, labels)).join(labels, "doc_id").where(held_out())
    bins = scored.groupBy(F.floor(F.col("score") * 5)).agg(F.count("*").alias("n"), F.avg("score").alias("said"), F.avg("toxic").alias("true")).collect()
    assert sum(b.n * abs(b.said - b.true) for b in bins) / sum(b.n for b in bins) < 0.05


@pytest.mark.parametrize("model, label, least", [(toxicity, "toxic", 0.6), (quality_model, "quality", 0.9)])
def test_classifiers_on_held_out_documents(spark, data_root, docs, model, label, least):
    read = lambda name: spark.read.parquet(f"{data_root}/sf0.1/{name}.parquet")
    fitted = model.train(read("documents"), read("labels"))
    scored = model.score(read("documents"), fitted).join(read("labels"), "doc_id").where(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2)
    rows = scored.select(label, "score").collect()
    good = [r.score >= 0.5 for r in rows if r[label] == 1]
    clean = [r.score < 0.5 for r in rows if r[label] == 0]
    assert sum(good) / len(good) >= least and sum(clean) / len(clean) >= 0.9
    assert all(0 <= r.score <= 1 for r in model.score(docs, fitted).collect())
    assert model.score(docs, model.train(docs, read("labels").limit(0))).count() == docs.count()
