"""Counts of the quality rules against plain loops, and verdicts on made-up texts."""

import re
from collections import Counter

import numpy as np
import pytest

from civicledger.llm.quality_rules import RULES, apply_rules, basic_counts
from civicledger.llm.text_batch import TextBytes

# Invented for the test.
PROSE = " ".join(f"word{i} follows another" for i in range(30))
TEXTS = [
    None, "", " \n\t ", "one", "a b c a b c", "a a a a a", "x\ny\nx\n\n \nx ", "#|< é ñandú 日本 %%",
    "line one\r\nline one\r\nline one", "\n".join(["same line here"] * 40), PROSE, PROSE.upper(), PROSE.replace(" ", "&&& "), "w" * 5000 + " end",
]
# Equal for sums of powers modulo 2^64: a Thue-Morse sequence in two letters, and with these swapped.
MORSE = "".join("ab"[bin(i).count("1") % 2] for i in range(1024))
TEXTS.append(MORSE + "\n" + MORSE.translate({97: "b", 98: "a"}))


def by_loop(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)]


def test_counts_match_a_plain_loop():
    rng = np.random.default_rng(1)
    made = ["".join(rng.choice(list("ab \n#é"), rng.integers(0, 60))) for _ in range(300)]
    texts = TEXTS + made
    found = np.stack(list(basic_counts(TextBytes.of(texts)).values()), 1)
    assert found.tolist() == [by_loop(t or "") for t in texts]


def test_verdicts_do_not_depend_on_the_order(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, kept string")
    results = [apply_rules(docs, order=order).orderBy("doc_id").collect() for order in (None, list(RULES), list(RULES)[::-1])]
    assert results[0] == results[1] == results[2]
    assert [r.doc_id for r in results[0] if r.kept] == [TEXTS.index(PROSE)]
    assert not results[0][TEXTS.index(PROSE.upper())].base_failed
    assert apply_rules(docs.limit(0)).count() == 0


@pytest.mark.parametrize("text", [None, ""])
def test_text_without_words_fails(spark, text):
    row = apply_rules(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert (row.n_words, row.base_failed, row.kept) == (0, True, False)
