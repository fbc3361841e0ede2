"""Exact top-k search by inner product with the threshold algorithm."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Vectors and queries that meet in one task.
BLOCK_VECTORS, BLOCK_QUERIES = 8192, 2048
#: List entries read per dimension before the first look at the bound; doubled each time.
FIRST_DEPTH = 32


class SortedLists:
    """For each dimension, the vectors of a block in the order of their value there."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        by_id = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[by_id], vectors[by_id]
        self.lists = np.argsort(self.vectors, axis=0, kind="stable")

    def search(self, query: np.ndarray, own: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best vectors but those with the id `own`; ties go to smaller ids.

        Every list is read from the end that scores best for the query. A vector
        met for the first time is scored in full. No unseen vector can beat the
        sum of what the lists show at the depth reached, so the search stops
        when that bound is below the kth score.
        """
        n = len(self.ids)
        used = np.flatnonzero(query)
        rising = query[used] < 0
        unseen = self.ids != own
        rows, scores = np.empty(0, np.int64), np.empty(0, self.vectors.dtype)
        done, depth = 0, FIRST_DEPTH
        while done < n:
            depth = min(depth, n) if len(used) else n
            places = np.arange(done, depth)[:, None]
            met = np.unique(self.lists[np.where(rising, places, n - 1 - places), used]) if len(used) else np.arange(n)
            met = met[unseen[met]]
            unseen[met] = False
            rows = np.concatenate([rows, met])
            scores = np.concatenate([scores, self.vectors[met] @ query])
            best = np.lexsort((rows, -scores))[:k]
            rows, scores = rows[best], scores[best]
            last = self.lists[np.where(rising, depth - 1, n - depth), used]
            if len(rows) == k and (self.vectors[last, used] * query[used]).sum() < scores[-1] or not unseen.any():
                break
            done, depth = depth, 2 * depth
        return self.ids[rows], scores


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows; a short one is filled up with zeros."""
    vectors = vectors.combine_chunks()
    lengths = np.asarray(vectors.value_lengths())
    out = np.zeros((len(vectors), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = np.asarray(vectors.flatten())
    return out


def top_k(vectors: DataFrame, queries: DataFrame, k: int, vector_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """For each query, the k vectors with the highest inner product: query_id, rank (from 1), vec_id, score.

    Both tables hold an id and an array of whole numbers. A query doesn't find
    rows with its own id. Ties go to the smaller id; a query finds fewer than k
    if there are no more. Rows with a null id, a null vector or a null inside
    take no part. Shorter vectors count as filled up with zeros. Queries with
    the same id must be equal, as repeated rows are; they are answered once.
    Other columns are ignored. Sums must fit 64 bits.

    Vectors and queries are dealt into blocks of bounded size; each pair of
    blocks is searched in one task, and the best of all blocks are merged.
    """

    def usable(df: DataFrame) -> DataFrame:
        held = df.select(F.col(f"`{vector_id}`").cast("long").alias("id"), F.col(f"`{vector}`").cast("array<long>").alias("vector"))
        return held.where(F.col("id").isNotNull() & F.col("vector").isNotNull() & ~F.exists("vector", lambda x: x.isNull()))

    vectors, queries = usable(vectors), usable(queries).dropDuplicates(["id"])
    n_blocks = -(-max(vectors.count(), 1) // BLOCK_VECTORS)
    n_query_blocks = -(-max(queries.count(), 1) // BLOCK_QUERIES)
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dealt = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    left = vectors.select("*", dealt(n_blocks).alias("block"), every(n_query_blocks).alias("query_block"))
    right = queries.select("*", every(n_blocks).alias("block"), dealt(n_query_blocks).alias("query_block"))

    def search(held: pa.Table, asked: pa.Table) -> pa.Table:
        out: dict[str, list[np.ndarray]] = {"query_id": [], "vec_id": [], "score": []}
        if len(held) and len(asked):
            width = max(np.asarray(t["vector"].combine_chunks().value_lengths()).max() for t in (held, asked))
            matrix, questions = _matrix(held["vector"], width), _matrix(asked["vector"], width)
            if float(np.abs(matrix).max(initial=0)) * float(np.abs(questions).max(initial=0)) * width < 2.0**53:
                matrix, questions = matrix.astype(float), questions.astype(float)  # still exact, and much faster
            lists = SortedLists(held["id"].to_numpy(), matrix)
            for own, query in zip(asked["id"].to_pylist(), questions, strict=True):
                ids, scores = lists.search(query, own, k)
                for name, values in zip(out, (np.full(len(ids), own), ids, scores.astype(np.int64)), strict=True):
                    out[name].append(values)
        return pa.table({name: pa.array(np.concatenate(v) if v else [], pa.int64()) for name, v in out.items()})

    keys = ["block", "query_block"]
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(search, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
