"""Compress integer vectors to a few small codes, with codebooks learned by dual-tree k-means.

A vector is cut into equal parts, and each part is replaced by the index of the
nearest entry in the codebook of its place. Codebooks are learned by Lloyd's
rounds: assign every part to its nearest entry, then move each entry to the mean
of its parts. The parts of a block of vectors form a tree of boxes, and so do the
entries. Distances between boxes rule out entries for whole nodes; a node left
with one entry is assigned at once by its cached sum. Only parts in leaves that
stay uncertain are compared one by one. All arithmetic is on integers, so results
don't depend on how vectors are dealt into blocks.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType

from civicledger.session import cut_lineage

#: A node is split while its halves keep this many parts.
LEAF = 8
#: Entries of a node of the codebook's tree.
FAN_OUT = 4


def _halved(points: np.ndarray, depth: int) -> np.ndarray:
    """An order of the points in which every node of a balanced tree is one stretch: split in halves along the widest side, `depth` times."""
    order = np.arange(len(points))
    for level in range(depth):
        bounds = _bounds(len(points), level)
        own = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        placed = points[order]
        widest = (np.maximum.reduceat(placed, bounds[:-1]) - np.minimum.reduceat(placed, bounds[:-1])).argmax(1)
        order = order[np.lexsort((placed[np.arange(len(order)), widest[own]], own))]
    return order


def _bounds(n: int, level: int) -> np.ndarray:
    """Where the 2^level nodes of a level begin among n points, and n."""
    bounds = np.array([0, n])
    for _ in range(level):
        bounds = np.insert(bounds, np.arange(1, len(bounds)), (bounds[:-1] + bounds[1:]) // 2)
    return bounds


def _depth(n: int) -> int:
    return max(0, int(n // LEAF).bit_length() - 1)


class PartTree:
    """Parts in tree order, and for each node its lowest and highest corner and the sum of its parts."""

    def __init__(self, points: np.ndarray, nodes: np.ndarray):
        self.points, self.nodes = points, nodes

    @classmethod
    def of(cls, points: np.ndarray) -> tuple[PartTree, np.ndarray]:
        """The tree of these parts, and their order in it."""
        order = _halved(points, _depth(len(points)))
        points = points[order]
        levels = []
        for level in range(_depth(len(points)) + 1):
            first = _bounds(len(points), level)[:-1]
            levels.append(np.stack([f.reduceat(points, first) for f in (np.minimum, np.maximum, np.add)], 1))
        return cls(points, np.concatenate(levels)), order

    def assign(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Nearest entry of each part in tree order, and the sum and count of the parts of each entry."""
        nearest = np.full(len(self.points), -1, np.int64)
        sums, counts = np.zeros(entries.shape, np.int64), np.zeros(len(entries), np.int64)
        place, boxes = _entry_boxes(entries)
        node, other, height = np.zeros(1, np.int64), np.zeros(1, np.int64), 0
        for level in range(_depth(len(self.points)) + 1):
            bounds, begin = _bounds(len(self.points), level), (1 << level) - 1
            while True:
                low, high = self.nodes[begin + node, 0], self.nodes[begin + node, 1]
                low_e, high_e = boxes[height][0][other], boxes[height][1][other]
                gap = np.maximum(np.maximum(low_e - high, low - high_e), 0)
                reach = np.maximum(high - low_e, high_e - low)
                closest, farthest = (gap * gap).sum(1), (reach * reach).sum(1)
                starts = np.flatnonzero(np.diff(node, prepend=-1))
                limit = np.repeat(np.minimum.reduceat(farthest, starts), np.diff(starts, append=len(node)))
                node, other = node[closest <= limit], other[closest <= limit]
                if height == len(boxes) - 1:
                    break
                height += 1
                children = other[:, None] * FAN_OUT + np.arange(FAN_OUT)
                inside = children < len(boxes[height][0])
                node, other = np.broadcast_to(node[:, None], children.shape)[inside], children[inside]
            starts = np.flatnonzero(np.diff(node, prepend=-1))
            choices = np.diff(starts, append=len(node))
            sure = starts[choices == 1]
            entry, whole = place[other[sure]], node[sure]
            np.add.at(sums, entry, self.nodes[begin + whole, 2])
            np.add.at(counts, entry, bounds[whole + 1] - bounds[whole])
            for a, b, e in zip(bounds[whole], bounds[whole + 1], entry):
                nearest[a:b] = e
            open_pairs = np.repeat(choices > 1, choices)
            node, other = node[open_pairs], other[open_pairs]
            if not len(node):
                return nearest, sums, counts
            if level < _depth(len(self.points)):
                starts = np.flatnonzero(np.diff(node, prepend=-1))
                runs = np.split(np.arange(len(node)), starts[1:])
                pairs = np.concatenate([np.tile(run, 2) for run in runs])
                side = np.concatenate([np.repeat([0, 1], len(run)) for run in runs])
                node, other = node[pairs] * 2 + side, other[pairs]
        self._assign_leaves(entries, np.unique(node), bounds, nearest, sums, counts)
        return nearest, sums, counts

    def _assign_leaves(self, entries, leaves, bounds, nearest, sums, counts) -> None:
        """Compare the parts of uncertain leaves with the entries one by one; ties go to the lower index."""
        rows = np.concatenate([np.arange(bounds[i], bounds[i + 1]) for i in leaves])
        nearest[rows] = squared_distances(self.points[rows], entries).argmin(1)
        np.add.at(sums, nearest[rows], self.points[rows])
        counts += np.bincount(nearest[rows], minlength=len(entries))


def squared_distances(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    return ((points[:, None] - entries) ** 2).sum(2)


def _entry_boxes(entries: np.ndarray) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """Tree order of the entries, and the corners of the nodes of each height, from the root down to single entries."""
    place = _halved(entries, max(0, int(len(entries) - 1).bit_length() - 1))
    boxes = [(entries[place], entries[place])]
    while len(boxes[0][0]) > 1:
        first = np.arange(0, len(boxes[0][0]), FAN_OUT)
        boxes.insert(0, (np.minimum.reduceat(boxes[0][0], first), np.maximum.reduceat(boxes[0][1], first)))
    return place, boxes


def _matrix(vectors: pa.Array, parts: int) -> np.ndarray:
    """Vectors of one length as an array of shape (parts, vectors, length of a part)."""
    flat = np.asarray(vectors.flatten())
    cut = flat.reshape(len(vectors), parts, -1)
    if len(flat) and int(np.abs(flat).max()) ** 2 * 4 * cut.shape[2] >= 1 << 62:
        raise ValueError("vector components are too large for squared distances in 64 bits")
    return cut.transpose(1, 0, 2)


def learn_codebooks(rows: DataFrame, vector: str, vec_id: str, parts: int = 8, entries: int = 16, rounds: int = 6) -> np.ndarray:
    """Codebooks of shape (parts, entries, length of a part), for integer vectors of one length.

    Each starts as the parts of the vectors with the smallest ids. In every
    round an entry becomes the mean of its parts, rounded down; an entry without
    parts stays. Fewer vectors than entries give smaller codebooks.
    """
    rows = rows.select(F.col(f"`{vec_id}`").alias("id"), F.col(f"`{vector}`").cast("array<long>").alias("vector"))
    start = [r["vector"] for r in rows.orderBy(F.col("id").asc_nulls_last(), "vector").limit(entries).collect()]
    if not start:
        return np.zeros((parts, 0, 0), np.int64)
    if len(start[0]) % parts:
        raise ValueError(f"vectors of length {len(start[0])} can't be cut into {parts} equal parts")
    books = _matrix(pa.array(start, pa.list_(pa.int64())), parts).copy()

    def plant(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            trees = [PartTree.of(points)[0] for points in _matrix(batch.column(0), parts)] if len(batch) else []
            columns = {"part": list(range(len(trees))), "points": [t.points.tobytes() for t in trees], "nodes": [t.nodes.tobytes() for t in trees]}
            yield pa.RecordBatch.from_pydict(columns, pa.schema([("part", pa.int32()), ("points", pa.binary()), ("nodes", pa.binary())]))

    planted = cut_lineage(rows.select("vector").mapInArrow(plant, "part int, points binary, nodes binary"))
    for _ in range(rounds):
        totals = planted.mapInArrow(_summed(books), "part int, entry int, place int, total long, n long").groupBy("part", "entry", "place")
        for r in totals.agg(F.sum(F.col("total").cast("decimal(20,0)")).alias("total"), F.sum("n").alias("n")).collect():  # one row for each number in the codebooks
            books[r["part"], r["entry"], r["place"]] = int(r["total"]) // r["n"]
    return books


def _summed(books: np.ndarray):
    """Sums and counts of the parts that each entry gets, over the trees of a task."""
    books = books.copy()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        length = books.shape[2]
        sums, counts = np.zeros(books.shape, np.int64), np.zeros(books.shape[:2], np.int64)
        for batch in batches:
            for part, points, nodes in zip(*(column.to_pylist() for column in batch.columns)):
                tree = PartTree(np.frombuffer(points, np.int64).reshape(-1, length), np.frombuffer(nodes, np.int64).reshape(-1, 3, length))
                _, total, n = tree.assign(books[part])
                sums[part] += total
                counts[part] += n
        part, entry = np.nonzero(counts)
        rows = [np.repeat(part, length), np.repeat(entry, length), np.tile(np.arange(length), len(part)), sums[part, entry].ravel(), np.repeat(counts[part, entry], length)]
        kinds = [pa.int32(), pa.int32(), pa.int32(), pa.int64(), pa.int64()]
        yield pa.RecordBatch.from_arrays([pa.array(r, k) for r, k in zip(rows, kinds)], names=["part", "entry", "place", "total", "n"])

    return run


def encode_vectors(rows: DataFrame, books: np.ndarray, vector: str, carry: Sequence[str]) -> DataFrame:
    """Add codes (the index of the nearest entry for each part; ties go to the lower one) and
    error (squared distance between the vector and what its codes stand for) to the columns in `carry`."""
    carry = [c for c in carry if c.lower() not in ("codes", "error")]
    source = rows.select(*(F.col(f"`{c}`") for c in carry), F.col(f"`{vector}`").cast("array<long>").alias("_whole_vector"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, error = np.zeros((len(batch), len(books)), np.int32), np.zeros(len(batch), np.int64)
            for part, points in enumerate(_matrix(batch.column(len(carry)), len(books)) if len(batch) else []):
                tree, order = PartTree.of(points)
                codes[order, part] = tree.assign(books[part])[0]
                error += ((points - books[part][codes[:, part]]) ** 2).sum(1)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(batch) + 1) * len(books), pa.int32()), pa.array(codes.ravel()))
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(carry)], lists, pa.array(error)], names=[*carry, "codes", "error"])

    schema = source.select(*carry).schema.add("codes", ArrayType(IntegerType())).add("error", LongType())
    return source.mapInArrow(run, schema)
