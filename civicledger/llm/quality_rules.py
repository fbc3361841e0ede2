"""Quality rules for texts, as a short-circuit cascade.

Every text gets its basic counts. Texts that pass the base rules go through
further rules one after another; a text that one rule rejects is not shown to
the next. On a sample, each rule's time and share of rejections are measured,
and rules run in order of rejections for their time. The order changes the
cost, never the result: a text is kept if no rule rejects it.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicledger.llm.text_batch import ASCII_LETTER, SPACE, TextBytes, map_texts, mix, slices, windows

FEWEST_WORDS = 50
#: Percentage of words in repeated three-word windows beyond which a text fails.
MOST_REPEATED = 50
#: Texts on which the rules' times and rejections are measured, about.
SAMPLE_TEXTS = 2000


def _members(characters: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters)] = True
    return table


SYMBOLS = _members(b"#*$%&|<>")
UPPER = _members(bytes(range(0x41, 0x5B)))
WIDE = np.arange(256) >= 0x80
NOT_FIRST_BYTE = (np.arange(256) & 0xC0) == 0x80


def _of_text(offsets: np.ndarray) -> np.ndarray:
    """For each part of a text, the number of the text."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def basic_counts(text: TextBytes) -> dict[str, np.ndarray]:
    """n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of each text."""
    hashes = text.hasher()
    starts, ends, words = text.words()
    own = _of_text(words)
    first, last, lines = text.spans(_members(b"\n"))
    filled = np.searchsorted(starts, last) > np.searchsorted(starts, first)  # lines with a word
    line_text = _of_text(lines)[filled]
    distinct = np.unique(mix(hashes(first[filled], last[filled]) + mix(line_text.astype(np.uint64))), return_index=True)[1]
    count = lambda of: np.bincount(of, minlength=len(text)).astype(np.int64)
    repeated = np.zeros(len(starts), bool)
    if len(starts) >= 3:
        window = mix(windows(hashes(starts, ends), 3) + mix(own[:-2].astype(np.uint64)))
        inside = np.flatnonzero(own[:-2] == own[2:])
        order = inside[np.argsort(window[inside], kind="stable")]
        same = window[order][1:] == window[order][:-1]
        again = np.unique(np.concatenate([order[1:][same], order[:-1][same]]))
        for k in range(3):
            repeated[again + k] = True
    return {
        "n_words": np.diff(words),
        "word_chars": text.count(~SPACE & ~NOT_FIRST_BYTE),
        "n_symbols": text.count(SYMBOLS),
        "n_dup_lines": count(line_text) - count(line_text[distinct]),
        "n_repeat_words": count(own[repeated]),
    }


def fails_base(counts: dict[str, np.ndarray]) -> np.ndarray:
    return (counts["n_words"] < FEWEST_WORDS) | (100 * counts["n_repeat_words"] > MOST_REPEATED * counts["n_words"])


def many_symbols(text: TextBytes) -> np.ndarray:
    """More than one of #*$%&|<> for ten words."""
    return 10 * text.count(SYMBOLS) > np.diff(text.words()[2])


def odd_word_length(text: TextBytes) -> np.ndarray:
    """Words of fewer than 2 or more than 15 characters on average."""
    n, size = np.diff(text.words()[2]), text.count(~SPACE & ~NOT_FIRST_BYTE)
    return (size < 2 * n) | (size > 15 * n)


def few_lettered_words(text: TextBytes) -> np.ndarray:
    """Fewer than 80% of the words hold a letter; characters beyond ASCII count as letters."""
    starts, ends, words = text.words()
    letters = np.concatenate([[0], np.cumsum((ASCII_LETTER | WIDE)[text.data])])
    lettered = np.bincount(_of_text(words)[letters[ends] > letters[starts]], minlength=len(text))
    return 10 * lettered < 8 * np.diff(words)


def shouting(text: TextBytes) -> np.ndarray:
    """More than 30% of the ASCII letters are capitals."""
    return 10 * text.count(UPPER) > 3 * text.count(ASCII_LETTER)


def repeated_lines(text: TextBytes) -> np.ndarray:
    """More than half of the lines with a word are copies of earlier ones."""
    first, last, lines = text.spans(_members(b"\n"))
    starts = text.words()[0]
    filled = np.searchsorted(starts, last) > np.searchsorted(starts, first)
    return 2 * basic_counts(text)["n_dup_lines"] > np.bincount(_of_text(lines)[filled], minlength=len(text))


RULES: dict[str, Callable[[TextBytes], np.ndarray]] = {
    f.__name__: f for f in (many_symbols, odd_word_length, few_lettered_words, shouting, repeated_lines)
}


def rule_order(docs: DataFrame, text: str = "text", sample_texts: int = SAMPLE_TEXTS) -> list[str]:
    """Names of the rules, most rejections for their time first, measured on about `sample_texts` random texts in one task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spent, rejected = dict.fromkeys(RULES, 1e-9), dict.fromkeys(RULES, 0)
        for batch in batches:
            for _, part in slices(batch.column(0)):
                part = part.take(np.flatnonzero(~fails_base(basic_counts(part))))
                for name, rule in RULES.items():
                    began = time.perf_counter()
                    rejected[name] += int(rule(part).sum())
                    spent[name] += time.perf_counter() - began
        names = sorted(RULES, key=lambda n: (-rejected[n] / spent[n], spent[n]))
        yield pa.RecordBatch.from_pydict({"place": list(range(len(names))), "name": names})

    share = min(1.0, sample_texts / max(docs.count(), 1))
    sample = docs.select(F.col(f"`{text}`").cast("string").alias("text")).sample(share, seed=11).repartition(1)
    return [row["name"] for row in sorted(sample.mapInArrow(run, "place long, name string").collect())] or list(RULES)


def apply_rules(docs: DataFrame, text: str = "text", carry: Sequence[str] | None = None, order: Sequence[str] | None = None) -> DataFrame:
    """Add the basic counts of every whole text, base_failed and kept.

    n_words: runs without white space; word_chars: characters in them; n_symbols:
    characters out of #*$%&|<>; n_dup_lines: lines with a word that equal an
    earlier line; n_repeat_words: words in three-word windows that the text
    holds more than once. base_failed: under 50 words, or over half of them in
    repeated windows. kept: neither the base nor any rule rejects the text.

    A null or empty text has counts of 0 and fails. Repeated rows are treated
    alike; an input column with the name of a new one is left out.
    """
    order = list(order if order is not None else rule_order(docs, text))

    def compute(part: TextBytes) -> dict[str, np.ndarray]:
        counts = basic_counts(part)
        failed = fails_base(counts)
        alive = np.flatnonzero(~failed)
        left = part.take(alive)
        for name in order:
            rejected = RULES[name](left)
            if rejected.any():
                alive, left = alive[~rejected], left.take(np.flatnonzero(~rejected))
        kept = np.zeros(len(part), bool)
        kept[alive] = True
        return counts | {"base_failed": failed, "kept": kept}

    added = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, kept boolean"
    return map_texts(docs, compute, added, text, carry)
