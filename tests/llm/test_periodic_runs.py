"""Runs and collapsed texts against a search of all starts and periods."""

import re

import numpy as np

from civicledger.llm.periodic_runs import collapse_runs, find_runs, run_report


def all_runs(words):
    """Every longest stretch with period q, found word by word; kept if q is its smallest period."""
    found, n = [], len(words)
    for q in range(1, n // 4 + 1):
        at = 0
        while at + q < n:
            end = at
            while end + q < n and words[end] == words[end + q]:
                end += 1
            if end > at and end + q - at >= max(6, 4 * q):
                stretch = words[at : end + q]
                if not any(stretch[d:] == stretch[:-d] for d in range(1, q)):
                    found.append((at, end + q - at, q))
            at = max(end, at) + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def made_words(rng):
    """Invented words with planted repetitions, also of nested and neighbouring ones."""
    words = []
    for _ in range(rng.integers(1, 6)):
        unit = rng.choice(["a", "b", "c", "dd"], rng.integers(1, 9)).tolist()
        words += unit * int(rng.integers(1, 8)) + rng.choice(["a", "b", "x%d" % rng.integers(99)], rng.integers(0, 5)).tolist()
    return words[: rng.integers(1, len(words) + 1)]


def test_runs_match_a_search_of_all_periods():
    rng = np.random.default_rng(6)
    texts = [made_words(rng) for _ in range(1500)] + [[]] + [["a"] * n for n in (5, 6, 7, 64)]
    ends = np.cumsum([0, *map(len, texts)])
    names = np.unique([w for t in texts for w in t], return_inverse=True)[1]
    found = [tuple(r) for r in find_runs(names, ends).tolist()]
    assert found == [(a + s, n, q) for a, t in zip(ends.tolist(), texts) for s, n, q in all_runs(t)]


def test_collapsed_texts_and_report(spark):
    rng = np.random.default_rng(7)
    texts = [" \n"[i % 2].join(made_words(rng)) for i in range(200)] + [None, "", " \t ", "é  é é\né é é é", "no runs here"]
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[0], (None, "a a a a a a", "x")], "doc_id long, text string, runs string").repartition(4)
    found = collapse_runs(docs, carry=["doc_id", "runs"]).collect()
    assert len(found) == len(rows) + 2
    report = {r.doc_id: r for r in run_report(docs).collect()}
    for row in found:
        words = re.findall(r"[^\x20\x09-\x0D]+", "a a a a a a" if row.doc_id is None else texts[row.doc_id] or "")
        runs = all_runs(words)
        dropped = {i for s, n, q in runs for i in range(s + q, s + n)}
        assert [tuple(r) for r in row.runs] == runs
        assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)
        best = min(runs, key=lambda r: (-r[1] / r[2], r[0], r[2])) if runs else (None,) * 3
        line = report[row.doc_id]
        assert (line.n_runs, line.start, line.length, line.period) == (len(runs), *best)
        assert line.exponent_milli == (1000 * best[1] // best[2] if runs else None)


def test_no_documents(spark):
    assert run_report(spark.createDataFrame([], "doc_id long, text string")).count() == 0
