"""Quality rules kept as a ledger: every rule is evaluated once.

A text is measured once; each rule that it breaks sets a bit in ``failed``.
Policies are sets of rules under a version, so a new policy, or the question
what one rule alone removes, is bit arithmetic over the ledger and never
touches the texts again.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from statevec.llm.arrow import text_chunks
from statevec.llm.hashing import mix, slice_hashes
from statevec.llm.words import Words, per_text, shingles

#: Rules by bit: the n-th rule sets the n-th lowest bit of ``failed``. Only
#: ever append, so that stored ledgers keep their meaning.
RULES: dict[str, str] = {
    "few_words": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "symbols": "n_symbols > 1.5 * n_words",
    "repeated_lines": "n_lines >= 4 AND 2 * n_dup_lines > n_lines",
    "short_words": "word_chars < 2 * n_words",
    "long_words": "word_chars > 25 * n_words",
    "shouting": "2 * n_upper > word_chars",
}
#: The rules that each version of the policy applies.
POLICIES: dict[str, tuple[str, ...]] = {
    "base": ("few_words", "repeated_words"),
    "v1": tuple(RULES),
}

MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_upper", "n_digits", "n_marks")

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_UPPER = np.zeros(256, bool)
_UPPER[ord("A") : ord("Z") + 1] = True
_DIGIT = np.zeros(256, bool)
_DIGIT[list(b"0123456789")] = True
_MARK = np.zeros(256, bool)
_MARK[list(b".,;:!?")] = True


def _repeats(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For each key, how often its text has it."""
    text = np.repeat(np.arange(len(counts), dtype=np.uint64), counts)
    _, which, n = np.unique(mix(keys + mix(text + np.uint64(1))), return_inverse=True, return_counts=True)
    return n[which]


def measure(column: pa.Array) -> list[np.ndarray]:
    """Each of ``MEASURES`` for every text."""
    words = Words.of(column)
    letters, offsets = words.letters, words.offsets
    sizes = np.where((letters & 0xC0) != 0x80, 1, 0)
    upto = np.concatenate([[0], np.cumsum(sizes)])  # code points before each byte
    in_words = np.concatenate([[0], np.cumsum(upto[words.ends] - upto[words.starts])])
    by_text = np.concatenate([[0], np.cumsum(words.counts)])

    breaks = np.flatnonzero(letters == 0x0A)
    line_starts = np.sort(np.concatenate([offsets[:-1], breaks + 1]))
    line_ends = np.sort(np.concatenate([offsets[1:], breaks]))
    full = np.searchsorted(words.starts, line_ends) > np.searchsorted(words.starts, line_starts)
    line_starts, line_ends = line_starts[full], line_ends[full]
    lines = np.diff(np.searchsorted(line_starts, offsets))
    line = slice_hashes(letters, line_starts, line_ends)
    text = np.repeat(np.arange(len(lines), dtype=np.uint64), lines)
    _, first = np.unique(mix(line + mix(text + np.uint64(1))), return_index=True)
    distinct = np.bincount(text[first].astype(np.int64), minlength=len(lines))

    windows, starts, many = shingles(words.hashes(), words.counts, 3)
    again = starts[(_repeats(windows, many) > 1)]
    repeated = np.zeros(len(words.starts) + 3, bool)
    for k in range(3):
        repeated[again + k] = True
    return [
        words.counts,
        np.diff(in_words[by_text]),
        per_text(_SYMBOL.take(letters), offsets),
        lines,
        lines - distinct,
        per_text(repeated[: len(words.starts)], by_text),
        per_text(_UPPER.take(letters), offsets),
        per_text(_DIGIT.take(letters), offsets),
        per_text(_MARK.take(letters), offsets),
    ]


def ledger(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Measure every whole text and evaluate every rule once.

    Returns the id column, the measurements and ``failed``, a bit for each
    broken rule in the order of ``RULES``; one row for each row given. A null
    text counts as empty: all measurements are 0. Measurements: words, code
    points in them, symbols ``#*$%&|<>``, lines with a word, such lines equal
    to an earlier one, words inside a run of three that the text has more than
    once, letters A-Z, digits 0-9, and marks ``.,;:!?``.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            columns = [pa.array(m, pa.int64()) for m in measure(chunk.column("text"))]
            yield pa.record_batch([chunk.column(0), *columns], names=["id", *MEASURES])

    kind = docs.schema[id_column].dataType.simpleString()
    given = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    measured = given.mapInArrow(run, f"id {kind}, " + ", ".join(f"{m} bigint" for m in MEASURES))
    failed = " | ".join(f"if({rule}, {1 << bit}, 0)" for bit, rule in enumerate(RULES.values()))
    return measured.withColumn("failed", F.expr(failed).cast("long")).withColumnRenamed("id", id_column)


def policy_mask(version: str) -> int:
    """The bits of the rules that a policy applies."""
    names = list(RULES)
    return sum(1 << names.index(rule) for rule in POLICIES[version])


def passes(version: str, failed: str = "failed") -> Column:
    """Whether a ledger row breaks none of a policy's rules."""
    return F.col(failed).bitwiseAND(F.lit(policy_mask(version))) == 0


def ablations(rows: DataFrame, version: str) -> DataFrame:
    """For each rule of a policy: texts that break it, and texts that would
    be kept without it, in one aggregation over the ledger."""
    names, mask = list(RULES), policy_mask(version)
    broken = F.col("failed").bitwiseAND(F.lit(mask))
    bits = {rule: 1 << names.index(rule) for rule in POLICIES[version]}
    counts = rows.agg(*(
        F.struct(
            F.count_if(broken.bitwiseAND(F.lit(bit)) != 0).alias("broken"),
            F.count_if(broken == bit).alias("only_this"),
        ).alias(rule)
        for rule, bit in bits.items()
    ))
    each = (F.struct(F.lit(rule).alias("rule"), f"{rule}.broken", f"{rule}.only_this") for rule in bits)
    return counts.select(F.inline(F.array(*each)))
