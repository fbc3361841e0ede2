"""Each stage of the corpus pipeline keeps whole rows, whatever ids and further columns they have."""

from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from corpus_pipeline import good_quality, known_language, mixture, one_of_each_group

SCHEMA = "doc_id long, text string, source string, times long, score string, row int, doc string, lang_accepted boolean"


@pytest.fixture(scope="module")
def docs(spark):
    """Invented documents: two sources, some rows repeated, some without an id or text."""
    rng = np.random.default_rng(8)
    words = [f"{a}{b}" for a in ("ta", "lo", "mi", "se", "pu") for b in ("ra", "ne", "vo", "ki")]
    rows = [(i if i % 5 else None, " ".join(rng.choice(words, 40)), "ab"[i % 2], i, "own", -i, "d", None) for i in range(60)]
    rows += rows[:4] + [(7, None, None, 1, None, None, None, True), (8, "", "a", 1, None, None, None, True)]
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


def as_counts(df):
    return Counter(map(tuple, df.collect()))


def test_mixture_takes_each_row_up_to_twice(spark, docs):
    found, given = as_counts(mixture(spark, docs, "")), as_counts(docs)
    assert all(n <= 2 * given[row] for row, n in found.items())
    words = {s: sum(n for row, n in given.items() if row[2] == s) * 40 for s in "ab"}
    taken = {s: sum(40 * n for row, n in found.items() if row[2] == s and row[1]) for s in "ab"}
    assert abs(taken["a"] - min(2 * words["a"], 1.5 * sum(words.values()) * 5 / 7)) < 200
    assert abs(sum(taken.values()) - 1.5 * sum(words.values())) < 300


def test_one_row_of_each_group_stays(spark, docs):
    found, given = as_counts(one_of_each_group(spark, docs, "")), as_counts(docs)
    assert set(found) == set(given) and set(found.values()) == {1}


@pytest.mark.parametrize("stage, model", [(known_language, "language_model"), (good_quality, "quality_model")])
def test_filters_keep_whole_rows(spark, docs, monkeypatch, stage, model):
    from civicledger.llm.language_id import train_language_model
    from civicledger.llm.quality_classifier import train_quality_model

    labels = docs.selectExpr("doc_id", "1 as quality").where("doc_id is not null")
    learned = train_language_model(docs, label="doc") if stage is known_language else train_quality_model(docs, labels)
    monkeypatch.setattr(corpus_pipeline, model, lambda *_: learned)
    found, given = as_counts(stage(spark, docs, "")), as_counts(docs)
    assert not found - given and len(found) >= 55


def test_no_documents(spark, docs):
    for stage in (mixture, one_of_each_group):
        empty = stage(spark, docs.limit(0), "")
        assert empty.count() == 0 and empty.columns == docs.columns
