"""Search, shards, mixture and classifiers on made-up rows."""

import base64
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from civicledger.llm import language_id, vector_search
from civicledger.llm.language_id import identify_language, train_language_model
from civicledger.llm.mixing import mix_sources, word_count
from civicledger.llm.near_duplicates import _links_in_blocks
from civicledger.llm.quality_classifier import score_quality, train_quality_model
from civicledger.llm.sharding import cut_evenly, interleave_shards


def test_search_matches_all_scores(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK_VECTORS", 100)
    rng = np.random.default_rng(0)
    vectors = rng.integers(-6, 7, (400, 5))
    vectors[50:120] = vectors[50]  # ties
    rows = [(i * 2, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1, None), (3, [1, None, 2]), (5, []), (7, [9]), (None, [1, 2, 3, 4, 5])]
    held = spark.createDataFrame(rows + odd, "vec_id long, embedding array<long>")
    found = vector_search.top_k(held, held.where("vec_id % 20 = 0 or vec_id = 5"), 7).collect()
    full = {i: np.array([*v, *[0] * (5 - len(v))]) for i, v in rows + odd[2:4]}
    for query in [i for i in full if i % 20 == 0 or i == 5]:
        best = sorted((-int(full[query] @ v), i) for i, v in full.items() if i != query)[:7]
        assert sorted((r["rank"], r.vec_id, r.score) for r in found if r.query_id == query) == [(k + 1, i, -s) for k, (s, i) in enumerate(best)]
    assert vector_search.top_k(held.limit(0), held, 3).count() == 0


def test_shards_are_even_and_match_the_mixture(spark):
    rows = [(i, "big" if i % 3 else None if i % 5 == 0 else f"s{i % 4}", "x") for i in range(1000)] + [(7, "big", "x")] * 3
    docs = spark.createDataFrame(rows, "doc_id long, source string, slot string")
    shards = interleave_shards(docs, 24).toPandas()
    sizes = shards.groupby("shard").size()
    assert len(shards) == 1003 and len(sizes) == 24 and sizes.max() - sizes.min() <= 1
    assert all(sorted(own) == list(range(len(own))) for _, own in shards.groupby("shard")["slot"])
    of_source = shards.groupby(["source", "shard"], dropna=False).size().unstack(fill_value=0)
    spread = of_source.max(axis=1) - of_source.min(axis=1)
    assert spread.drop("big").max() <= 1 and spread["big"] <= 5  # it fills up what five others round
    assert interleave_shards(docs.limit(0), 24).count() == 0
    assert interleave_shards(docs.limit(3), 24).select("shard").distinct().count() == 3


def test_shards_of_more_rows_than_32_bits_count(spark):
    n = 3_000_000_000 // 24
    places = [1, n // 24, n // 24 + 2, n - 1, n]
    found = cut_evenly(spark.createDataFrame([(p,) for p in places], "_place long"), n, 24).collect()
    for row in found:
        shard = (row._place - 1) * 24 // n
        assert (row.shard, row.slot) == (shard, row._place - 1 - -(-shard * n // 24))


def targets_by_steps(sizes, weights, share, repeats):
    """Share out, cut sources at their most and share the excess again, until none is above."""
    budget, full = share * sum(sizes), {}
    while True:
        rest = [i for i in range(len(sizes)) if i not in full]
        level = (budget - sum(full.values())) / sum(weights[i] for i in rest) if rest else 0
        above = {i: repeats * sizes[i] for i in rest if weights[i] * level > repeats * sizes[i] + 1e-9}
        if not above:
            return [full.get(i, weights[i] * level) for i in range(len(sizes))]
        full |= above


def test_mixture_comes_near_its_targets(spark):
    rng = np.random.default_rng(3)
    names = ["a", "b", "é", "z", None]
    rows = [(i, names[min(int(rng.exponential(1.2)), 4)], int(rng.integers(0, 40))) for i in range(4000)]
    docs = spark.createDataFrame([*rows, (9999, "a", None)], "doc_id long, source string, size long")
    mixed = mix_sources(docs, "size").toPandas()
    own = mixed.assign(taken=mixed["size"] * mixed.times, source=mixed.source.fillna("~~")).groupby("source").agg(
        size=("size", "sum"), source_size=("source_size", "first"), target=("target", "first"), taken=("taken", "sum"))
    assert (own["size"] == own.source_size).all()
    own = own.loc[["a", "b", "z", "é", "~~"]]
    assert own.target.tolist() == pytest.approx(targets_by_steps(own["size"].tolist(), [5, 2, 1, 5, 2], 1.5, 2), rel=1e-6)
    assert (own.taken - own.target).abs().max() <= 80
    assert own.taken.sum() <= 1.5 * own["size"].sum() and set(mixed.times) <= {0, 1, 2}
    assert mix_sources(docs.limit(0), "size").count() == 0


def test_word_count(spark):
    texts = [(None, 0), ("", 0), (" \x0b\x0c\r\n", 0), (" a b  c\td ", 3)]
    for row in spark.createDataFrame(texts, "text string, n long").select(word_count("text").alias("found"), "n").collect():
        assert row.found == row.n


def test_large_open_buckets_are_joined_in_blocks(spark):
    sets = spark.createDataFrame([(i, list(range(i, i + 40))) for i in range(0, 700)], "id long, shingles array<long>")
    placed = sets.select(F.lit(1).alias("bucket"), F.lit(700).alias("size"), "id", F.col("id").alias("root"))
    links = _links_in_blocks(placed, sets).collect()
    assert len(links) < 4 * 700 and all(abs(r.a - r.b) <= 5 for r in links)  # 35 of 45 shingles are shared at a distance of 5
    reached = {0}
    for _ in range(700):
        grown = reached | {r.a for r in links if r.b in reached} | {r.b for r in links if r.a in reached}
        if grown == reached:
            break
        reached = grown
    assert reached == set(range(700))


def made_text(rng, syllables):
    return " ".join("".join(rng.choice(syllables, rng.integers(1, 4))) for _ in range(rng.integers(3, 60)))


def test_languages(spark):
    rng = np.random.default_rng(6)
    kinds = {"aa": ["ka", "to", "ri", "mé"], "bb": ["sch", "ung", "ein", "ü"], None: ["x"]}
    rows = [(i, made_text(rng, syllables), lang) for i in range(300) for lang, syllables in kinds.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = train_language_model(docs)
    odd = spark.createDataFrame([(-1, None, "aa"), (-2, "12 -- 3", "aa"), (-3, "", "aa")], docs.schema)
    test = spark.createDataFrame([(i, made_text(rng, kinds[lang]), lang) for i in range(100) for lang in ("aa", "bb")], docs.schema)
    found = identify_language(test.union(odd), model).collect()
    assert [(r.lang_pred, r.score, r.lang_accepted) for r in found if r.doc_id < 0] == [("und", 0.0, False)] * 3
    known = [r for r in found if r.doc_id >= 0]
    assert sum(r.lang_pred == r.lang for r in known) >= 198 and all(0 <= r.score <= 1 for r in known)
    untaught = identify_language(test, train_language_model(docs.limit(0)))
    assert {r.lang_pred for r in untaught.select("lang_pred").collect()} == {"und"}


def test_unlearned_languages_and_noise_are_rejected(spark):
    rng = np.random.default_rng(9)
    kinds = {"aa": ["ka", "to", "ri", "mé"], "bb": ["sch", "ung", "ein", "ü"], "cc": ["ñol", "gwy", "fa", "dd"], "dd": ["hva", "øj", "pli", "zu"]}
    # Made up for the test: a language that isn't learned, encoded bytes and random letters.
    odd = [made_text(rng, ["бо", "ла", "жи"]) for _ in range(50)] + [made_text(rng, ["wex", "qip", "jub"]) for _ in range(50)]
    odd += [base64.b64encode(rng.bytes(200)).decode() for _ in range(50)] + ["".join(rng.choice(list("abcdefghijklmnopqrstuvwxyz "), 200)) for _ in range(50)]
    for languages in (["aa", "bb"], [*kinds]):
        make = lambda n: [(i, made_text(rng, kinds[lang]), lang) for i in range(n) for lang in languages]
        docs = spark.createDataFrame(make(300), "doc_id long, text string, lang string")
        test = spark.createDataFrame(make(500) + [(-1, text, None) for text in odd], docs.schema)
        found = identify_language(test, train_language_model(docs)).collect()
        clean = [r.lang_accepted for r in found if r.lang]
        assert sum(clean) >= 0.99 * len(clean)
        assert sum(r.lang_accepted for r in found if not r.lang) <= 0.05 * len(odd)


def test_quality(spark):
    rng = np.random.default_rng(8)
    syllables = ["ka", "to", "ri", "me", "lo"]
    spoil = [str.upper, lambda t: t.replace(" ", "&& "), lambda t: t.split()[0].join("  ") * 30]
    make = lambda i: spoil[i % 3](made_text(rng, syllables)) if i % 4 == 0 else made_text(rng, syllables)
    docs = spark.createDataFrame([(i, make(i // 2 * 2)) for i in range(1600)], "doc_id long, text string")
    labels = spark.range(1600).selectExpr("id doc_id", "int(id div 2 * 2 % 4 != 0) quality")
    model = train_quality_model(docs.where("doc_id < 1200"), labels)
    scored = score_quality(docs.where("doc_id >= 1200"), model).join(labels, "doc_id").collect()
    assert sum((r.score >= 0.3) == (r.quality == 1) for r in scored) >= 0.95 * len(scored)
    odd = score_quality(spark.createDataFrame([(1, None), (2, "")], docs.schema), model).collect()
    assert odd[0].score == odd[1].score and 0 <= odd[0].score <= 1
    assert score_quality(docs, train_quality_model(docs.limit(0), labels)).count() == 1600


def test_language_training_needs_little_memory():
    texts = pa.array([" ".join(f"word{i * k % 997}" for k in range(60_000)) for i in range(1, 21)])
    assert texts.nbytes > 8 << 20
    tracemalloc.start()
    try:
        language_id.fit(texts, ["a", "b"] * 10)
        assert tracemalloc.get_traced_memory()[1] < 120 << 20
    finally:
        tracemalloc.stop()
