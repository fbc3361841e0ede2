"""Near-duplicate documents: circulant MinHash, banding and exact verification.

A document is the set of its five-word shingles. Two permutations make its whole
signature: the first is applied to the shingles once, the second is shifted
circularly by one place for each coordinate, and the smallest value is kept.
Documents that agree in a band of coordinates are candidates. Their full sets
decide whether they are linked, and linked documents form components.

Documents with equal sets are one node from the start, so copies are never
compared. Within a bucket of candidates all are compared with one pivot, which
joins most of a large group at once; pairs still in different components are
then compared one by one, so no link between candidates is lost. Before full
sets are fetched, a few bits of every coordinate rule out pairs that are far
from similar, such as documents that only share a passage.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicledger.llm.components import components
from civicledger.llm.ordering import checkpointed
from civicledger.llm.text_batch import LOWER_CODES, TextBytes, map_texts, mix, windows
from civicledger.session import cut_lineage

WORDS = 5
SIMILAR_PERCENT = 75
#: A pair at the limit shares no band with probability (1 - 0.75^4)^32, about 5 in a million.
BANDS, ROWS = 32, 4
#: Four bits of each coordinate agree for 98 of 128 on average at the limit; fewer than 74 has probability 3 in ten million.
SKETCH_LONGS = BANDS * ROWS // 16
FEWEST_ALIKE = 74

#: Buckets of more members than this are compared in blocks, which return links and not pairs.
SMALL_BUCKET, BLOCK = 32, 512

_FIRST, _SECOND = np.uint32(0x9E3779B1), np.uint32(0x85EBCA77)
#: Shingles whose coordinates are computed together: they stay in the processor's cache.
_TOGETHER = 1 << 14


def shingle_sets(text: TextBytes) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of all texts as 64-bit hashes, ascending in each text, and where each text's begin.

    A-Z reads as a-z. A text with fewer than five words has one shingle of them all; one without words has none."""
    starts, ends, words = text.words()
    hashes = text.hasher(LOWER_CODES)(starts, ends)
    found = windows(hashes, WORDS)
    sets = []
    for a, b in zip(words.tolist(), words[1:].tolist()):
        if b - a >= WORDS:
            sets.append(np.unique(found[a : b - WORDS + 1]))
        else:
            sets.append(mix(windows(hashes[a:b], b - a) + np.uint64(b - a)) if b > a else hashes[:0])
    return np.concatenate([hashes[:0], *sets]), np.concatenate([[0], np.cumsum([len(s) for s in sets], dtype=np.int64)])


def signatures(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of BANDS * ROWS coordinates for each set that isn't empty."""
    full = np.flatnonzero(np.diff(offsets))
    begins, ends = offsets[full], offsets[full + 1]
    out = np.empty((BANDS * ROWS, len(full)), np.uint32)
    placed = (mix(shingles) >> np.uint64(32)).astype(np.uint32) * _FIRST  # the first permutation, and the start of the second
    at = 0
    while at < len(full):
        end = max(at + 1, int(np.searchsorted(ends, begins[at] + _TOGETHER, "right")))
        own, inner = placed[begins[at] : ends[end - 1]], begins[at:end] - begins[at]
        shifted, half = np.empty_like(own), np.empty_like(own)
        for k in range(BANDS * ROWS):
            np.add(own, np.uint32(k * int(_FIRST) & 0xFFFFFFFF), out=shifted)  # (place + k) * _FIRST
            np.right_shift(shifted, np.uint32(15), out=half)
            np.bitwise_xor(shifted, half, out=shifted)
            np.multiply(shifted, _SECOND, out=shifted)
            out[k, at:end] = np.minimum.reduceat(shifted, inner)
        at = end
    return out.T


def _describe(text: TextBytes) -> dict[str, np.ndarray | pa.Array]:
    shingles, offsets = shingle_sets(text)
    counts = np.diff(offsets)
    coordinates = signatures(shingles, offsets).astype(np.uint64)
    sketch = np.bitwise_or.reduce((coordinates.reshape(-1, SKETCH_LONGS, 16) & np.uint64(15)) << np.arange(0, 64, 4, dtype=np.uint64), axis=2)
    coordinates = coordinates.reshape(-1, BANDS, ROWS)
    bands = np.zeros(coordinates.shape[:2], np.uint64) + np.arange(BANDS, dtype=np.uint64)
    for r in range(ROWS):
        bands = mix(bands + coordinates[:, :, r])
    sums = [np.concatenate([[np.uint64(0)], np.cumsum(mix(shingles ^ np.uint64(salt)), dtype=np.uint64)]) for salt in (0, 0x5555555555555555)]
    lists = lambda values, size: pa.ListArray.from_arrays(
        pa.array(np.concatenate([[0], np.cumsum((counts > 0) * size)]), pa.int32()), pa.array(values.reshape(-1).view(np.int64))
    )
    return {
        "n_shingles": counts,
        "set_1": (sums[0][offsets[1:]] - sums[0][offsets[:-1]]).view(np.int64),
        "set_2": (sums[1][offsets[1:]] - sums[1][offsets[:-1]]).view(np.int64),
        "bands": lists(bands, BANDS),
        "sketch": lists(sketch, SKETCH_LONGS),
    }


def _sets(text: TextBytes) -> dict[str, pa.Array]:
    shingles, offsets = shingle_sets(text)
    return {"shingles": pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(shingles.view(np.int64)))}


def _linked(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""
    left, right = (sets.select(F.col("id").alias(side), F.col("shingles").alias(f"set_{side}")) for side in "ab")
    shared = F.size(F.array_intersect("set_a", "set_b"))
    both = pairs.join(left, "a").join(right, "b").select("a", "b", shared.alias("shared"), (F.size("set_a") + F.size("set_b")).alias("total"))
    return both.where(F.col("shared") * 100 >= (F.col("total") - F.col("shared")) * SIMILAR_PERCENT).select("a", "b")


def _with_root(rows: DataFrame, roots: DataFrame | None) -> DataFrame:
    if roots is None:
        return rows.withColumn("root", F.col("id"))
    return rows.join(roots.withColumnRenamed("node", "id"), "id", "left").withColumn("root", F.coalesce("root", "id"))


def _alike(left: str, right: str) -> Column:
    """How many of the four-bit coordinates of two sketches are equal."""
    different = F.lit(0)
    for i in range(SKETCH_LONGS):
        bits = F.col(left)[i].bitwiseXOR(F.col(right)[i])
        bits = bits.bitwiseOR(F.shiftrightunsigned(bits, 1))
        bits = bits.bitwiseOR(F.shiftrightunsigned(bits, 2))
        different += F.bit_count(bits.bitwiseAND(F.lit(0x1111111111111111)))
    return BANDS * ROWS - different


def _pairs(rows: DataFrame, others: DataFrame) -> DataFrame:
    """Distinct pairs of a bucket, larger id first, that are in different components and may be similar enough."""
    others = others.select("bucket", *(F.col(c).alias(f"other_{c}") for c in ("id", "n", "sketch", "root")))
    close = F.least("n", "other_n") * 100 >= F.greatest("n", "other_n") * SIMILAR_PERCENT
    rows = rows.join(others, "bucket").where((F.col("root") != F.col("other_root")) & close & (_alike("sketch", "other_sketch") >= FEWEST_ALIKE))
    return rows.select(F.greatest("id", "other_id").alias("a"), F.least("id", "other_id").alias("b")).distinct()


def _links_in_block(block: pa.Table) -> pa.Table:
    """Links that join the components of some documents (id, root, shingles), at most one for each document."""
    ids, sizes = block["id"].to_numpy(), np.asarray(block["shingles"].combine_chunks().value_lengths()).astype(np.int64)
    shingles = np.asarray(block["shingles"].combine_chunks().flatten())
    _, column, count = np.unique(shingles, return_inverse=True, return_counts=True)
    shared = count > 1  # the others are in no intersection
    held = np.zeros((len(ids), int(shared.sum())), np.float32)
    own = np.repeat(np.arange(len(ids)), sizes)
    inside = shared[column]
    held[own[inside], (np.cumsum(shared) - 1)[column[inside]]] = 1
    both = (held @ held.T).astype(np.int64)
    similar = both * 100 >= (sizes[:, None] + sizes - both) * SIMILAR_PERCENT
    root = np.unique(block["root"].to_numpy(), return_inverse=True)[1]
    links = []
    for i in range(len(ids)):
        near = np.flatnonzero(similar[i] & (root != root[i]))
        while len(near):
            links.append((ids[i], ids[near[0]]))
            root[root == root[near[0]]] = root[i]
            near = near[root[near] != root[i]]
    a, b = zip(*links) if links else ((), ())
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def _links_in_blocks(placed: DataFrame, sets: DataFrame) -> DataFrame:
    """Links between components in large buckets. placed: bucket, size (of the bucket), id and root.

    A bucket is cut into blocks of bounded size, and every two blocks meet in one group."""
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    dealt = placed.select("bucket", "id", "root", F.pmod(F.xxhash64("id"), blocks).cast("int").alias("own"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
    dealt = dealt.select("bucket", F.least("own", "other").alias("first"), F.greatest("own", "other").alias("second"), "id", "root").join(sets, "id")
    return dealt.groupBy("bucket", "first", "second").applyInArrow(_links_in_block, "a long, b long")


def link_candidates(members: DataFrame, sets: DataFrame) -> DataFrame | None:
    """Components (node, root) of all similar pairs that share a bucket.

    members: bucket, id, set size n and sketch. In each bucket, all members are
    compared with the one of smallest id, then with all that are in other
    components still. Documents that are nearly similar enough, but not quite,
    stay open after the first step; large buckets of them are compared in blocks.
    """
    links, roots = None, None
    for with_pivot in (True, False):
        placed = checkpointed(_with_root(members, roots))
        inside = placed.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high"), F.min("id").alias("pivot"), F.count("*").alias("size"))
        still_open = checkpointed(inside.where("low < high").select("bucket", "pivot", "size"))
        if still_open.isEmpty():
            break
        placed = placed.join(still_open, "bucket")
        if with_pivot:
            found = _linked(_pairs(placed, placed.where("id = pivot")), sets)
        else:
            small = placed.where(F.col("size") <= SMALL_BUCKET)
            found = _linked(_pairs(small, small), sets).union(_links_in_blocks(placed.where(F.col("size") > SMALL_BUCKET), sets))
        found = checkpointed(found)
        links = found if links is None else links.union(found)
        roots = components(links)
    return roots


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Group documents whose shingle sets have a similarity of 0.75 or more, directly or through others.

    Returns for each row doc_id, n_shingles, component_id (the smallest doc_id
    of its group, its own if it is alone) and kept (it is that smallest one).
    Texts that are null or without words are linked with nothing. A row with a
    null doc_id is linked with nothing, has no component_id and is kept. Rows
    with the same doc_id share a group and are kept or dropped together. Other
    columns are ignored.
    """
    rows = docs.select(F.col(f"`{doc_id}`").cast("long").alias("id"), F.col(f"`{text}`").cast("string").alias("text"))
    described = checkpointed(map_texts(rows, _describe, "n_shingles long, set_1 long, set_2 long, bands array<long>, sketch array<long>", carry=["id"]))
    key = ["n_shingles", "set_1", "set_2"]
    classes = checkpointed(described.where("n_shingles > 0 and id is not null").groupBy(*key).agg(F.min("id").alias("class_id")))
    heads = described.join(classes.select(F.col("class_id").alias("id")), "id", "left_semi")
    banded = heads.select("id", F.explode("bands").alias("bucket"))
    shared = banded.groupBy("bucket").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high").select("bucket")
    members = checkpointed(banded.join(shared, "bucket").join(heads.select("id", F.col("n_shingles").alias("n"), "sketch").dropDuplicates(["id"]), "id"))
    candidates = members.select("id").distinct()
    sets = cut_lineage(map_texts(rows.join(candidates, "id", "left_semi"), _sets, "shingles array<long>", carry=["id"]))
    roots = link_candidates(members, sets)
    if roots is not None:
        classes = classes.join(roots.withColumnRenamed("node", "class_id"), "class_id", "left").withColumn("class_id", F.coalesce("root", "class_id")).drop("root")
    grouped = described.drop("bands", "sketch").join(classes, key, "left")
    component = F.when(F.col("id").isNotNull(), F.coalesce("class_id", "id"))
    return grouped.select(F.col("id").alias("doc_id"), "n_shingles", component.alias("component_id"), (F.col("id").isNull() | (component == F.col("id"))).alias("kept"))
