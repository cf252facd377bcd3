"""Where byte-level BPE splits a text, found without regular expressions.

The split is the one of

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

Every code point maps to one of a dozen symbols, and every symbol is a
function from the splitter's state before a character to its state after it.
Functions compose associatively, so the states of all characters come from a
prefix scan over composed functions, taken in strides by numpy. A character
starts a new slice depending only on the state before it, its symbol and the
symbol after it.
"""

from __future__ import annotations

import unicodedata
from functools import cache

import numpy as np
import regex
import tiktoken

from statevec.llm.hashing import slice_hashes

# Symbols. START stands before each text; single-letter endings of
# contractions, and the letters of the two-letter ones, are told apart.
START, SPACE, BLANK, QUOTE, NUMBER, OTHER, LETTER, ENDING, R, V, L, E = range(12)
# States after a character: nothing read, after a space, after other white
# space, inside a run of letters, numbers or others, after a quote that opens
# a slice, after that quote and r, v or l, after a whole contraction.
NONE, ON_SPACE, ON_BLANK, ON_LETTER, ON_NUMBER, ON_OTHER, ON_QUOTE, ON_R, ON_V, ON_L, DONE = range(11)

WHITE_SPACE = [*range(0x9, 0xE), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]

_BLOCK = 128


@cache
def symbol_table() -> np.ndarray:
    """The symbol of every code point."""
    table = np.full(0x110000, OTHER, np.uint8)
    every = "".join(map(chr, range(0x110000)))
    for members, kind, symbol in ((r"\p{L}", "L", LETTER), (r"\p{N}", "N", NUMBER)):
        newer = np.zeros(0x110000, bool)
        newer[[ord(c) for c in regex.findall(members, every)]] = True
        older = np.fromiter((unicodedata.category(c)[0] == kind for c in every), bool, 0x110000)
        table[newer & older] = symbol
        disputed = np.flatnonzero(newer != older)
        table[disputed[[_joins("a" if kind == "L" else "1", chr(c)) for c in disputed.tolist()]]] = symbol
    table[WHITE_SPACE] = BLANK
    table[ord(" ")] = SPACE
    table[ord("'")] = QUOTE
    table[[ord(c) for c in "stmd"]] = ENDING
    for letter, symbol in zip("rvle", (R, V, L, E)):
        table[ord(letter)] = symbol
    return table


@cache
def _probe() -> tiktoken.Encoding:
    """Joins ``a`` or ``1`` with the first byte of a character in one slice."""
    tokens = [bytes([b]) for b in range(256)] + [c + bytes([b]) for c in (b"a", b"1") for b in range(0xC2, 0xF5)]
    return tiktoken.Encoding("probe", pat_str=r"\p{L}+|\p{N}+|[^\p{L}\p{N}]+", mergeable_ranks=dict(zip(tokens, range(len(tokens)))), special_tokens={})


def _joins(known: str, other: str) -> bool:
    """Whether a character is of the class of a known one. Libraries follow
    different versions of Unicode; where they disagree, tiktoken's decides."""
    return len(_probe().encode_ordinary(known + other)) == len(other.encode())


def _next_state(state: int, symbol: int) -> int:
    if symbol == START:
        return NONE
    if symbol == SPACE:
        return ON_SPACE
    if symbol == BLANK:
        return ON_BLANK
    if symbol == NUMBER:
        return ON_NUMBER
    if symbol == OTHER:
        return ON_OTHER
    if symbol == QUOTE:
        return ON_OTHER if state in (ON_OTHER, ON_QUOTE, ON_SPACE) else ON_QUOTE
    if state == ON_QUOTE:
        return {ENDING: DONE, R: ON_R, V: ON_V, L: ON_L}.get(symbol, ON_LETTER)
    if (state, symbol) in ((ON_R, E), (ON_V, E), (ON_L, L)):
        return DONE
    return ON_LETTER


@cache
def _functions() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The functions that symbols generate: for each, its state after every
    state; the function of each symbol; and, flat, the composition of any two.
    The composition of f and g stands at ``f * len(images) + g``."""
    of_symbol = [tuple(_next_state(s, x) for s in range(11)) for x in range(12)]
    known = dict.fromkeys(of_symbol)
    queue = list(known)
    for f in queue:
        for g in of_symbol:
            h = tuple(g[s] for s in f)
            if h not in known:
                known[h] = None
                queue.append(h)
    ids = {f: i for i, f in enumerate(known)}
    images = np.array(list(known), np.uint8)
    then = np.array([ids[tuple(g[s] for s in f)] for f in known for g in known], np.uint16)
    return images, np.array([ids[f] for f in of_symbol], np.uint16), then


def _states(symbols: np.ndarray) -> np.ndarray:
    """The state after every symbol, starting from ``NONE``."""
    images, of_symbol, then = _functions()
    many = np.uint16(len(images))
    n = len(symbols)
    width = -(-n // _BLOCK)
    padded = np.zeros(width * _BLOCK, np.uint8)
    padded[:n] = symbols
    scan = of_symbol.take(padded.reshape(width, _BLOCK).T)  # row k: the k-th symbol of each block
    for k in range(1, _BLOCK):
        then.take(scan[k - 1] * many + scan[k], out=scan[k], mode="clip")
    before = scan[-1].copy()
    step = 1
    while step < width:  # what each block and all before it compose to
        before[step:] = then.take(before[:-step] * many + before[step:])
        step *= 2
    entry = np.concatenate([[NONE], images[before[:-1], NONE]])
    flat = images.reshape(-1).take(scan * np.uint16(images.shape[1]) + entry.astype(np.uint16))
    return flat.T.reshape(-1)[:n]


@cache
def _opens() -> np.ndarray:
    """Whether a character that isn't white space opens a slice, by the state
    before it and its symbol."""
    table = np.ones((11, 12), bool)
    letters = [LETTER, ENDING, R, V, L, E]
    for state in (ON_LETTER, ON_SPACE, ON_R, ON_V, ON_L):
        table[state, letters] = False
    table[[ON_NUMBER, ON_SPACE], NUMBER] = False
    for state in (ON_OTHER, ON_QUOTE, ON_SPACE):
        table[state, [OTHER, QUOTE]] = False
    return table


def split_points(texts: list[str]) -> tuple[bytes, np.ndarray, np.ndarray]:
    """All texts' UTF-8 bytes joined, the byte offset where each slice starts
    (with the total length at the end), and each text's number of slices."""
    joined = "\0".join(["", *texts, ""])  # a START before each text and after the last
    codes = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    marks = np.concatenate([[0], np.cumsum(lengths + 1)])
    symbols = symbol_table()[codes]
    symbols[marks] = START
    states = _states(symbols)
    starts = np.zeros(len(codes), bool)
    starts[1:] = _opens().reshape(-1).take(states[:-1] * np.uint8(12) + symbols[1:])
    done = np.flatnonzero(states == DONE)
    starts[done] = False  # the last letter of a contraction
    starts[done[states[done - 1] != ON_QUOTE] - 1] = False  # and the first of two
    blank = (symbols == SPACE) | (symbols == BLANK)
    at = np.flatnonzero(blank)
    follows = blank[at - 1]
    last = ~blank[at + 1] & (symbols[at + 1] != START)
    starts[at] = ~follows | last
    starts[marks] = False
    width = (codes > 0x7F).view(np.uint8) + (codes > 0x7FF) + (codes > 0xFFFF) + np.uint8(1)
    width[marks] = 0
    offset = np.cumsum(width, dtype=np.int64) - width
    counts = np.add.reduceat(starts, marks[:-1], dtype=np.int64) if texts else np.zeros(0, np.int64)
    return "".join(texts).encode(), np.append(offset[starts], offset[-1]), counts


def distinct_slices(texts: list[str]) -> tuple[np.ndarray, list[bytes], np.ndarray, np.ndarray]:
    """The texts' distinct slices, by hash and as bytes; which of them each
    slice in order is; and each text's number of slices."""
    joined, offsets, counts = split_points(texts)
    hashes = slice_hashes(np.frombuffer(joined, np.uint8), offsets[:-1], offsets[1:])
    distinct, first, which = np.unique(hashes, return_index=True, return_inverse=True)
    pieces = [joined[a:b] for a, b in zip(offsets[first].tolist(), offsets[first + 1].tolist())]
    return distinct, pieces, which, counts
