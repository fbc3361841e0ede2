"""Codebooks and codes against plain k-means on integers."""

import numpy as np
import pytest

from civicledger.llm.queries import compressed_vectors
from civicledger.llm.vector_codes import PartTree, encode_vectors, learn_codebooks, squared_distances


def plain_codebooks(vectors, parts, entries, rounds):
    books = []
    for points in np.split(np.array(vectors), parts, axis=1):
        book = points[:entries].copy()
        for _ in range(rounds):
            nearest = squared_distances(points, book).argmin(1)
            for i in set(nearest.tolist()):
                book[i] = points[nearest == i].sum(0) // (nearest == i).sum()
        books.append((book, squared_distances(points, book)))
    return books


def test_trees_assign_every_part_to_its_nearest_entry():
    rng = np.random.default_rng(1)
    for turn in range(200):
        n, length, k, reach = (int(rng.integers(1, most)) for most in (300, 9, 20, 3000))
        points = rng.integers(-reach, reach, (n, length)) // (1 if turn % 2 else 1000)
        entries = points[rng.integers(0, n, k)] if turn % 3 else rng.integers(-reach, reach, (k, length))
        tree, order = PartTree.of(points)
        nearest, sums, counts = tree.assign(entries)
        assert nearest.tolist() == squared_distances(points[order], entries).argmin(1).tolist()
        assert counts.tolist() == np.bincount(nearest, minlength=k).tolist()
        assert all((sums[i] == points[order][nearest == i].sum(0)).all() for i in range(k))


@pytest.mark.parametrize("n", [1, 11, 700])
def test_codes_match_plain_k_means(spark, n):
    rng = np.random.default_rng(n)
    centres = rng.integers(-4000, 4000, (30, 16))
    vectors = centres[rng.integers(0, 30, n)] + rng.integers(-200, 200, (n, 16))
    vectors[n // 2 :] = vectors[: n - n // 2]  # ties
    rows = [(i, v.tolist(), "x", "y") for i, v in enumerate(vectors)]
    table = spark.createDataFrame(rows, "id long, v array<long>, error string, label string").repartition(5)
    books = learn_codebooks(table, "v", "id", parts=4, entries=12, rounds=3)
    want = plain_codebooks(vectors, 4, 12, 3)
    assert all((book == right).all() for book, (right, _) in zip(books, want))
    found = {r.id: (r.codes, r.error, r.label) for r in encode_vectors(table, books, "v", ["id", "label", "error"]).collect()}
    for i in range(n):
        assert found[i] == ([int(d[i].argmin()) for _, d in want], sum(int(d[i].min()) for _, d in want), "y")


def test_query_leaves_out_unusable_vectors(spark, tmp_path):
    vector = [0.1 * i for i in range(16)]
    odd = [None, [*vector[1:], None], [*vector[1:], float("nan")], [*vector[1:], float("-inf")]]
    rows = [(1, vector, None), (2, vector, None), (3, vector, 7), *((4 + i, v, 7) for i, v in enumerate(odd)), (None, vector[::-1], 7)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").write.parquet(f"{tmp_path}/embeddings.parquet")
    found = {r.vec_id: r for r in compressed_vectors(spark, str(tmp_path)).collect()}
    assert set(found) == {1, 2, 3, None}
    assert all(len(r.code) == 16 and r.error == 0 and r.label_error == 0 for r in found.values())
    (tmp_path / "none").mkdir()
    spark.createDataFrame(rows[3:4], "vec_id long, embedding array<float>, label int").write.parquet(f"{tmp_path}/none/embeddings.parquet")
    assert compressed_vectors(spark, f"{tmp_path}/none").count() == 0
