"""Groups of the shingle join and links of signature trees against a comparison of all pairs."""

import numpy as np
import pytest
from test_near_duplicates import by_brute_force, made_texts

from civicledger.llm import shingle_join
from civicledger.llm.shingle_join import similar_documents
from civicledger.llm.signature_trees import plausible_links, similar_links, sketches


def found_groups(docs):
    return {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(docs).collect() if r.doc_id is not None}


@pytest.mark.parametrize("tree_shingles", [1 << 18, 2000])
def test_groups_match_a_comparison_of_all_pairs(spark, monkeypatch, tree_shingles):
    monkeypatch.setattr(shingle_join, "TREE_SHINGLES", tree_shingles)
    rows = made_texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in [*rows, (None, "two words")]], "doc_id long, text string, root string")
    assert found_groups(docs) == by_brute_force(rows, 80)


def test_no_documents_repeated_rows_and_lost_ids(spark):
    assert similar_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    rows = [(5, "a b c"), (5, "a b c"), (7, "A b c"), (None, "a b c"), (8, None), (9, "")]
    found = similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, found), key=str) == sorted([(5, 1, 5), (5, 1, 5), (7, 1, 5), (None, 1, None), (8, 0, 8), (9, 0, 9)], key=str)


def test_texts_made_to_share_a_weak_hash_stay_apart(spark):
    """A Thue-Morse sequence in two letters, and with these swapped: equal for sums of powers modulo 2^64."""
    bits = [bin(i).count("1") % 2 for i in range(1024)]
    rows = [(1, "".join("ab"[b] for b in bits)), (2, "".join("ba"[b] for b in bits))]
    assert found_groups(spark.createDataFrame(rows, "doc_id long, text string")) == {1: (1, 1), 2: (1, 2)}


def components_of(root, links):
    root = list(root)
    for i, j in links:
        a, b = root[i], root[j]
        root = [a if r == b else r for r in root]
    names = {}
    return [names.setdefault(r, len(names)) for r in root]


def test_trees_lose_no_link():
    rng = np.random.default_rng(0)
    for _ in range(150):
        sets = []
        for _ in range(rng.integers(1, 60)):
            made = set(rng.integers(0, 1 << (40 if rng.random() < 0.7 else 5), rng.integers(0, 50)).tolist())
            if sets and rng.random() < 0.6:
                made = set(sets[rng.integers(len(sets))])
                for _ in range(rng.integers(4)):
                    made = made - {min(made)} if made and rng.random() < 0.5 else made | {int(rng.integers(1 << 40))}
            sets.append(made)
        root = rng.integers(0, 2 * len(sets), len(sets))
        values = np.array([v for s in sets for v in sorted(s)], np.uint64)
        found = similar_links(values, np.concatenate([[0], np.cumsum([len(s) for s in sets])]), root, 80)
        ends = np.concatenate([[0], np.cumsum([len(s) for s in sets])])
        bits, begins = sketches(values, ends)
        full = np.flatnonzero(np.diff(ends))
        plausible = plausible_links([bits[begins[i] : begins[i + 1]] for i in full], np.diff(ends)[full], root[full], 80)
        circle = dict(zip(full.tolist(), components_of(range(len(full)), plausible)))
        pairs = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i]) if a and b and 100 * len(a & b) >= 80 * len(a | b)]
        assert components_of(root, found) == components_of(root, pairs)
        assert all(circle[i] == circle[j] for i, j in pairs if root[i] != root[j])
        assert len(found) == len(set(root)) - len(set(components_of(root, pairs)))


def test_rare_shingles_are_sent_once(spark, monkeypatch):
    plans, stage = [], shingle_join.cut_lineage

    def noted(df):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return stage(df)

    monkeypatch.setattr(shingle_join, "cut_lineage", noted)
    similar_documents(spark.createDataFrame(made_texts(), "doc_id long, text string"))
    assert sum(p.count("Generate explode(meetings") for p in plans) == 1


def test_large_circles_send_whole_sets_of_plausible_documents_alone(spark, monkeypatch):
    """Forty documents meet at a shingle that they share; only two of them are similar."""
    asked, links = [], shingle_join._links

    def watched(members, sets, every_pair):
        asked.append(sorted(r.id for r in members.select("id").distinct().collect()))
        return links(members, sets, every_pair)

    monkeypatch.setattr(shingle_join, "_links", watched)
    rng = np.random.default_rng(4)
    values = [np.unique(np.append(rng.integers(1, 1 << 62, 63), 7)).astype(np.uint64) for _ in range(40)]
    values[31] = np.unique(np.append(values[12][:60], np.uint64(9)))
    rows = [(i, v.tolist(), sketches(v, np.array([0, len(v)]))[0].view(np.int64).tolist()) for i, v in enumerate(values)]
    sets = spark.createDataFrame(rows, "id long, shingles array<long>, sketch array<long>")
    members = sets.selectExpr("7L meeting", "40L size", "id", "cast(size(shingles) as long) n")
    found = {tuple(sorted(r)) for r in shingle_join._links_of_large_circles(members, sets).collect()}
    assert found == {(12, 31)}
    assert asked[0] == [12, 31]
