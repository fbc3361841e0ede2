"""Groups of near-duplicates against a comparison of all pairs."""

import re

import numpy as np

from civicledger.llm.near_duplicates import near_duplicates
from corpus_pipeline import one_of_each_group


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(words) < 5:
        return {tuple(words)} if words else set()
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def by_brute_force(rows, percent=75):
    sets = {i: shingles(t) for i, t in rows if i is not None}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in sets:
        for j in sets:
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: (len(s), find(i)) for i, s in sets.items()}


def made_texts():
    """Made-up texts: copies, chains of small edits, shared passages and odd ones."""
    rng = np.random.default_rng(4)
    words = [f"w{i}" for i in range(4000)]
    passage = list(rng.choice(words, 60))
    texts = []
    for _ in range(12):
        text = list(rng.choice(words, rng.integers(40, 300)))
        for _ in range(rng.integers(1, 14)):
            texts.append(" ".join(text))
            if rng.random() < 0.7:
                text = text.copy()
                text[rng.integers(len(text))] = "edited"
    texts += [" ".join([*passage, *rng.choice(words, 40)]) for _ in range(25)]
    base = list(rng.choice(words, 200))
    for _ in range(60):  # a large group whose members differ from each other more than from the base
        text = base.copy()
        for k in rng.integers(0, 200, 4):
            text[k] = "changed%d" % rng.integers(99)
        texts.append(" ".join(text))
    texts += [None, "", " \n", "two words", "Two  WORDS", "É one", "é one", "x " * 3000, "x " * 2000]
    return [(int(i) * 3 + 1, t) for i, t in enumerate(rng.permutation(np.array(texts, object)))]


def test_groups_match_a_comparison_of_all_pairs(spark):
    rows = made_texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in [*rows, (None, "two words")]], "doc_id long, text string, kept string")
    found = near_duplicates(docs).collect()
    assert len(found) == len(rows) + 1
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found if r.doc_id is not None} == by_brute_force(rows)
    assert all(r.kept == (r.component_id == r.doc_id) for r in found if r.doc_id is not None)
    assert [(r.component_id, r.kept) for r in found if r.doc_id is None] == [(None, True)]


def test_no_documents_and_repeated_rows(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicates(empty).count() == 0
    twice = spark.createDataFrame([(5, "a b c"), (5, "a b c"), (7, "A b c")], "doc_id long, text string")
    assert sorted((r.doc_id, r.component_id, r.kept) for r in near_duplicates(twice).collect()) == [(5, 5, True), (5, 5, True), (7, 5, False)]


def test_one_row_of_each_group_stays(spark):
    rows = [(7, "a b c"), (5, "a b c"), (5, "a b c"), (None, "A b c"), (None, "no id"), (None, "no id"), (9, "alone")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    left = [tuple(r) for r in one_of_each_group(spark, docs, "").collect()]
    assert sorted(left, key=str) == [(5, "a b c"), (9, "alone"), (None, "no id")]
