"""Join documents whose sets of five-word shingles are similar, without missing a pair.

Shingles have one order for all documents: those that many documents hold come
last, which a table of fixed size tells. Two sets with a similarity of 0.8 share
one of the first fifth of their shingles in that order, so documents that may
be linked meet at such a shingle. A twentieth more of the shingles is looked at,
for then similar documents meet at many of them, and those that merely share a
phrase with others can be left out. The documents that meet are put into trees
of token bitmaps (`signature_trees`), which find the links.

Documents that meet, directly or through others, form a circle. A circle small
enough for one tree goes into one. In larger ones, each document first goes to
the meeting that most others attend, which joins most of a group of near copies
at little cost. Then only meetings that still hold several components are looked
at in full, and those that may be similar there form circles anew. Both times small
sketches rule out most pairs, so few whole sets are sent. Trees hold a bounded number of shingles, or a few documents if these
are very long; larger meetings are cut into parts, each pair of which makes a tree.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from civicledger.llm.components import components
from civicledger.llm.near_duplicates import shingle_sets
from civicledger.llm.signature_trees import plausible_links, similar_links, sketches
from civicledger.llm.text_batch import TextBytes, map_texts, mix
from civicledger.session import cut_lineage

SIMILAR_PERCENT = 80
#: Cells of the table that tells frequent shingles, one byte each.
CELLS = 1 << 22
#: Similar documents meet at one shingle for this many in the smaller one, at least.
MEET_ONE_IN = 20
#: Texts whose shingles are counted together: more of them show more of the frequent ones.
COUNTED_BYTES = 4 << 20
#: Shingles of one tree, about.
TREE_SHINGLES = 1 << 18
#: What names a tree: whether small meetings share it, its number, and the two parts of a meeting that it joins.
TREE = ["alone", "tree", "low", "high"]


def _of_text(offsets: np.ndarray) -> np.ndarray:
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def _cells(shingles: np.ndarray) -> np.ndarray:
    return (shingles % np.uint64(CELLS)).astype(np.int64)


def _fingerprint(shingles: np.ndarray, offsets: np.ndarray, salt: int) -> np.ndarray:
    """A hash of each whole set."""
    sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(shingles ^ np.uint64(salt)), dtype=np.uint64)])
    return (sums[offsets[1:]] - sums[offsets[:-1]]).view(np.int64)


def _describe(text: TextBytes) -> dict[str, np.ndarray | pa.Array]:
    """Size and two hashes of each set; the first text also gets the cells that several texts fill, with their counts."""
    shingles, offsets = shingle_sets(text)
    counts = np.bincount(_cells(shingles), minlength=CELLS)
    filled = np.flatnonzero(counts > 1)
    begins = np.where(np.arange(len(text) + 1) > 0, len(filled), 0)
    return {
        "n_shingles": np.diff(offsets),
        "set_1": _fingerprint(shingles, offsets, 0),
        "set_2": _fingerprint(shingles, offsets, 0x5555555555555555),
        "filled": pa.ListArray.from_arrays(pa.array(begins, pa.int32()), pa.array(filled << 32 | counts[filled])),
    }


def frequency_classes(described: DataFrame) -> np.ndarray:
    """For each cell, how often its shingles occur: 0 if no group of texts holds two, else the binary logarithm of their count."""
    cells = described.select(F.explode("filled").alias("f")).groupBy(F.shiftright("f", 32).alias("cell")).agg(F.sum(F.col("f").bitwiseAND((1 << 32) - 1)).alias("n"))
    frequent = cells.select("cell", F.floor(F.log2("n")).cast("int").alias("class")).toArrow()  # at most CELLS rows
    classes = np.zeros(CELLS, np.uint8)
    classes[frequent["cell"].to_numpy()] = frequent["class"].to_numpy()
    return classes


def _first_shingles(classes: np.ndarray):
    """For each text, the rarest of its shingles: so many that it and a similar one share one in MEET_ONE_IN of these."""

    def compute(text: TextBytes) -> dict[str, pa.Array]:
        shingles, offsets = shingle_sets(text)
        sizes, own = np.diff(offsets), _of_text(offsets)
        order = np.argsort(own << 8 | classes[_cells(shingles)], kind="stable")
        most = sizes - (sizes * SIMILAR_PERCENT + 99) // 100 + (sizes + MEET_ONE_IN - 1) // MEET_ONE_IN
        first = np.arange(len(shingles)) - offsets[own] < most[own]
        ends = np.concatenate([[0], np.cumsum(np.bincount(own[first], minlength=len(text)))])
        return {"set_1": _fingerprint(shingles, offsets, 0), "meetings": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(shingles[order][first].view(np.int64)))}

    return compute


def _sets(text: TextBytes) -> dict[str, pa.Array]:
    shingles, offsets = shingle_sets(text)
    bits, begins = sketches(shingles, offsets)
    lists = lambda values, starts: pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(values.view(np.int64)))
    return {"shingles": lists(shingles, offsets), "sketch": lists(bits, begins)}


def _named(links: list[tuple[int, int]], table: pa.Table) -> pa.Table:
    """Links between rows of a table as pairs of their ids."""
    ids, pairs = table["id"].to_numpy(), np.array(links, np.int64).reshape(-1, 2)
    return pa.table({"a": ids[pairs[:, 0]], "b": ids[pairs[:, 1]]})


def _links_in_tree(table: pa.Table) -> pa.Table:
    """Links between documents (id, root, shingles) of one tree."""
    sets = table["shingles"].combine_chunks()
    offsets = np.concatenate([[0], np.cumsum(np.asarray(sets.value_lengths()), dtype=np.int64)])
    return _named(similar_links(np.asarray(sets.flatten()).view(np.uint64), offsets, table["root"].to_numpy(), SIMILAR_PERCENT), table)


def _plausible(table: pa.Table) -> pa.Table:
    """Links that join the members (id, root, n, sketch) of one tree that may be similar."""
    column = table["sketch"].combine_chunks()
    sketch = np.split(np.asarray(column.flatten()).view(np.uint64), np.cumsum(np.asarray(column.value_lengths()))[:-1])
    return _named(plausible_links(sketch, table["n"].to_numpy(), table["root"].to_numpy(), SIMILAR_PERCENT), table)


def _dealt(members: DataFrame, every_pair: bool) -> DataFrame:
    """Deal the members (meeting, id, n, root) of each meeting to trees.

    Small meetings share a tree. Larger ones are cut into parts: each pair of
    parts makes a tree, or, if not every pair is asked for, each part with the
    member of smallest id.
    """
    whole = members.groupBy("meeting").agg(F.sum("n").alias("weight"), F.count("*").alias("size"), F.min("id").alias("pivot"))
    whole = cut_lineage(whole.withColumn("parts", F.least(F.ceil(F.col("weight") / TREE_SHINGLES), F.ceil(F.col("size") / 4)).cast("int")))
    small = whole.where("parts = 1").agg(F.sum("weight")).first()[0] or 0
    trees = small // TREE_SHINGLES + 1
    dealt = members.join(whole, "meeting").withColumn("own", F.pmod(F.xxhash64("id"), "parts").cast("int"))
    each = F.sequence(F.lit(0), F.col("parts") - 1)
    others = each if every_pair else F.when(F.col("id") == F.col("pivot"), each).otherwise(F.array("own"))
    dealt = dealt.select("*", F.explode(others).alias("other"))
    low, high = (F.least("own", "other"), F.greatest("own", "other")) if every_pair else (F.col("other"), F.col("other"))
    alone = F.col("parts") == 1
    tree = F.when(alone, F.pmod(F.xxhash64("meeting"), F.lit(trees))).otherwise(F.col("meeting"))
    return dealt.select(alone.alias("alone"), tree.alias("tree"), low.alias("low"), high.alias("high"), "meeting", "id", "n", "root")


def _links(members: DataFrame, sets: DataFrame, every_pair: bool) -> DataFrame:
    """Links between the members (meeting, id, n, root) of each meeting."""
    dealt = cut_lineage(_dealt(members, every_pair).select(*TREE, "id", "root").distinct())  # of known size: if small, sets stay where they are
    return dealt.join(sets.select("id", "shingles"), "id").groupBy(*TREE).applyInArrow(_links_in_tree, "a long, b long")


def _plausible_links(members: DataFrame, sets: DataFrame, every_pair: bool) -> DataFrame:
    """Links that join the members (meeting, id, n, root) of each meeting that may be similar, by their sketches."""
    dealt = _dealt(members, every_pair).join(sets.select("id", "sketch"), "id")
    return cut_lineage(dealt.groupBy(*TREE).applyInArrow(_plausible, "a long, b long"))


def _meetings(first: DataFrame, heads: DataFrame) -> DataFrame:
    """Meetings of different sets: meeting, its size and first member, id and n. Of meetings with the same members, one stays.

    Most shingles are in one set alone, so they are sent once, with the hash of their set, and dropped where they arrive."""
    same = Window.partitionBy("meeting")
    each = first.select("set_1", F.explode("meetings").alias("meeting")).withColumns({"low": F.min("set_1").over(same), "high": F.max("set_1").over(same)})
    members = cut_lineage(each.where("low < high").select("meeting", "set_1").distinct().join(heads, "set_1").select("id", "meeting", "n"))
    fewest = F.ceil(F.ceil(F.col("n") * SIMILAR_PERCENT / 100) / MEET_ONE_IN)  # for the smallest similar set
    members = members.join(members.groupBy("id", "n").count().where(F.col("count") >= fewest).select("id"), "id")
    who = [F.count("*"), F.min("id"), F.max("id"), F.bit_xor(F.xxhash64("id")), F.bit_xor(F.xxhash64("id", F.lit(1)))]
    groups = members.groupBy("meeting").agg(*(w.alias(f"w{i}") for i, w in enumerate(who)))
    kept = groups.where("w0 > 1").groupBy(*(f"w{i}" for i in range(len(who)))).agg(F.min("meeting").alias("meeting"))
    return cut_lineage(members.join(kept.select("meeting", F.col("w0").alias("size"), F.col("w1").alias("first")), "meeting"))


def _circles(links: DataFrame) -> DataFrame:
    """The circle of each linked document: id and meeting, the smallest id in it."""
    roots = cut_lineage(components(links))
    return roots.union(roots.select("root", "root").distinct()).toDF("id", "meeting")


def _large(guests: DataFrame) -> DataFrame:
    """Circles (meeting) too large for one tree."""
    return guests.groupBy("meeting").agg(F.sum("n").alias("weight")).where(F.col("weight") > TREE_SHINGLES).select("meeting")


def _placed(guests: DataFrame) -> DataFrame:
    """The tree of each guest (id), which its whole circle shares; null in circles too large for one."""
    circles = guests.groupBy("meeting").agg(F.sum("n").alias("weight"))
    small = circles.where(F.col("weight") <= TREE_SHINGLES)
    trees = (small.agg(F.sum("weight")).first()[0] or 0) // TREE_SHINGLES + 1
    tree = F.pmod(F.xxhash64("meeting"), F.lit(trees)).alias("tree")
    return guests.join(small.select("meeting", tree), "meeting", "left").select("id", "tree")


def _links_of_large_circles(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Links between the members (meeting, size, id, n) of all meetings, in two steps.

    Whole sets are sent only for documents that sketches don't rule out. For the second step, these form circles anew."""
    largest = members.groupBy("id", "n").agg(F.max(F.struct("size", "meeting"))["meeting"].alias("meeting"))
    largest = cut_lineage(largest.withColumn("root", F.col("id")))
    near = _plausible_links(largest, sets, every_pair=False).select(F.explode(F.array("a", "b")).alias("id")).distinct()
    links = cut_lineage(_links(cut_lineage(largest.join(near, "id")), sets, every_pair=False))
    roots = components(links).withColumnRenamed("node", "id")
    placed = cut_lineage(members.select("meeting", "id", "n").join(roots, "id", "left").withColumn("root", F.coalesce("root", "id")))
    several = placed.groupBy("meeting").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high").select("meeting")
    circles = _circles(_plausible_links(placed.join(several, "meeting"), sets, every_pair=True))
    guests = cut_lineage(placed.select("id", "n", "root").distinct().join(circles, "id"))
    large = _large(guests)
    crowd = placed.join(several, "meeting").join(guests.join(large, "meeting").select("id"), "id", "left_semi")
    together = guests.join(large, "meeting", "left_anti").select("meeting", "id", "n", "root").union(crowd.select("meeting", "id", "n", "root"))
    return links.union(_links(cut_lineage(together), sets, every_pair=True))


def _sets_of(texts: DataFrame) -> DataFrame:
    """Stored sets and sketches of texts (id, tree, text), one for each id. Only if ids repeat are whole sets sent to drop the others."""
    sets = cut_lineage(map_texts(texts, _sets, "shingles array<long>, sketch array<long>", carry=["id", "tree"]))
    repeated = sets.groupBy("id").count().where("count > 1")
    return sets if repeated.isEmpty() else cut_lineage(sets.dropDuplicates(["id"]))


def similar_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Group documents whose shingle sets have a similarity of 0.8 or more, directly or through others.

    A-Z reads as a-z; a text with fewer than five words is one shingle. Returns
    for each row doc_id, n_shingles (size of its set) and component_id (the
    smallest doc_id of its group, its own if it is alone). A text that is null or
    without words is linked with nothing. A row with a null doc_id is linked with
    nothing and has no component_id; rows with the same doc_id should have the
    same text, else one of the texts decides. Other columns are ignored.
    """
    rows = docs.select(F.col(f"`{doc_id}`").cast("long").alias("id"), F.col(f"`{text}`").cast("string").alias("text"))
    described = cut_lineage(map_texts(rows, _describe, "n_shingles long, set_1 long, set_2 long, filled array<long>", carry=["id"], slice_bytes=COUNTED_BYTES))
    key = ["n_shingles", "set_1", "set_2"]
    classes = cut_lineage(described.where("n_shingles > 0 and id is not null").groupBy(*key).agg(F.min("id").alias("class_id")))
    first = cut_lineage(map_texts(rows, _first_shingles(frequency_classes(described)), "set_1 long, meetings array<long>", carry=["id"]))
    members = _meetings(first, classes.select("set_1", F.col("class_id").alias("id"), F.col("n_shingles").alias("n")))
    circles = _circles(members.select(F.col("id").alias("a"), F.col("first").alias("b")))
    guests = cut_lineage(members.select("id", "n").distinct().join(circles, "id"))
    placed = cut_lineage(_placed(guests))
    sets = _sets_of(rows.join(placed, "id"))
    together = sets.where("tree is not null").select("tree", "id", F.col("id").alias("root"), "shingles")
    links = cut_lineage(together.groupBy("tree").applyInArrow(_links_in_tree, "a long, b long"))
    crowd = members.join(placed.where("tree is null").select("id"), "id")
    if not crowd.isEmpty():
        links = links.union(cut_lineage(_links_of_large_circles(crowd, sets.where("tree is null"))))
    classes = classes.join(components(links).withColumnRenamed("node", "class_id"), "class_id", "left")
    grouped = described.drop("filled").join(classes.select(*key, F.coalesce("root", "class_id").alias("root")), key, "left")
    return grouped.select(F.col("id").alias("doc_id"), "n_shingles", F.when(F.col("id").isNotNull(), F.coalesce("root", "id")).alias("component_id"))
