"""Token alignment against a plain version that compares every pair."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from statevec.llm import alignment


def test_merge_pieces_give_the_same_groups():
    draw = np.random.default_rng(5)
    for _ in range(300):
        last = int(draw.integers(1, 200))
        a, b = (np.append(np.flatnonzero(draw.random(last - 1) < p) + 1, last) for p in draw.random(2))
        both = np.intersect1d(a, b)
        for piece in (1, 2, 3, 7, 1000):
            of_a, of_b = alignment.groups(a, b, piece)
            assert of_a.tolist() == np.searchsorted(both, a).tolist() and of_b.tolist() == np.searchsorted(both, b).tolist()
            i, j = alignment.diagonals(a, b, piece)
            assert (np.diff(i + j) <= piece + 1).all()
    assert [len(x) for x in alignment.groups(np.zeros(0, np.int64), np.zeros(0, np.int64))] == [0, 0]


def _texts() -> list[str | None]:
    """Made-up texts, some of which the piece model doesn't give back."""
    pick = random.Random(12)
    parts = ["tokens", "unalignable", "Straße", "é ", " ", "  ", "\n", "\t", " ", "　", "▁", "中文", "1234", "it's", "<s>", "<|endoftext|>", "<0x41>", "\U0001F600", ".", ", ", "a", "the "]
    return [None, "", " ", "  ", "x ", "same text here", "same text here", "a" * 2000, "word and " * 300, *("".join(pick.choices(parts, k=pick.randrange(1, 14))) for _ in range(400))]


def _plain(texts: list[str | None], folder: str) -> list[tuple]:
    a = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    # the printable characters that stand for bytes in the byte-level vocabulary
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(c): c for c in plain} | {chr(256 + i): c for i, c in enumerate(c for c in range(256) if c not in plain)}
    piece = lambda i: bytes([int(b.id_to_piece(i)[3:-1], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
    found = []
    for text in texts:
        ids = (a.encode(f" {text}", add_special_tokens=False).ids, b.encode(text)) if text else ([], [])
        spelt = [[bytes(byte_of[c] for c in a.id_to_token(i)) for i in ids[0]], [piece(i) for i in ids[1]]]
        if any(b"".join(s) != f" {text}".encode() for s in spelt):
            ids = spelt = ([], [])
        ends = [np.cumsum([len(t) for t in s]).tolist() for s in spelt]
        both = sorted(set(ends[0]) & set(ends[1]))
        in_group = lambda side, low, high: [i for i, e in zip(ids[side], ends[side]) if low < e <= high]
        found.append([(in_group(0, low, high), in_group(1, low, high)) for low, high in zip([0, *both], both)])
    links = [[(x, y) for xs, ys in groups for x in xs for y in ys] for groups in found]
    count = Counter(pair for some in links for pair in set(some))
    most = Counter()
    for (x, _), n in count.items():
        most[x] = max(most[x], n)
    listed = [";".join(",".join(map(str, xs)) + "|" + ",".join(map(str, ys)) for xs, ys in groups) for groups in found]
    return [
        (sum(len(x) for x, _ in g), sum(len(y) for _, y in g), len(g), len(k), sum(count[p] == most[p[0]] for p in k), sum(count[p] for p in k), hashlib.sha256(t.encode()).hexdigest() if t else "")
        for g, k, t in zip(found, links, listed)
    ]


@pytest.mark.parametrize("at_a_time", [alignment.PAIRS_AT_A_TIME, 300])
def test_alignment_equals_a_plain_version(spark, at_a_time):
    folder, texts = os.environ["TOKENIZER_DIR"], _texts()
    frame = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)], "doc_id long, text string, n long, pair string").repartition(3)
    found = alignment.align(frame, f"{folder}/byte_bpe_50k.tiktoken", f"{folder}/piece_bpe_32k.model", pairs_at_a_time=at_a_time)
    assert found.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    rows = {r[0]: tuple(r[1:]) for r in found.collect()}
    assert rows == dict(enumerate(_plain(texts, folder)))
    assert alignment.align(frame.limit(0), f"{folder}/byte_bpe_50k.tiktoken", f"{folder}/piece_bpe_32k.model").count() == 0
