"""Mix the sources of a corpus by target weights."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicledger.llm.ordering import checkpointed, running_total, shuffle_key


def word_count(text: str) -> Column:
    """Words of a text column: runs without space, tab, line feed, vertical tab, form feed or return. Null has none."""
    return F.coalesce(F.regexp_count(f"`{text}`", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(rows: DataFrame, weights: Sequence[float], share: float, repeats: int) -> DataFrame:
    """For each source (null is one) its size, weight and target, from rows with _source and _size.

    Sources in code point order, null last, take the weights in turn. Targets are
    in proportion to the weights, but at most `repeats` times a source's size;
    what a full source leaves goes to the others in the same proportion. So all
    targets are weight * level, cut at the most, for one level: the largest that
    any number of full sources would give.
    """
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    by_name = Window.orderBy(F.col("_name").asc_nulls_last())
    fill = Window.orderBy(F.col("_most") / F.col("_weight"), F.col("_name"))
    sources = rows.groupBy(F.col("_source").alias("_name")).agg(F.sum("_size").alias("source_size"))
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    sources = sources.withColumns({"_weight": weight, "_most": F.col("source_size") * repeats})
    sources = sources.withColumn("_budget", F.least(F.sum("source_size").over(everything) * float(share), F.sum("_most").over(everything).cast("double")))
    full = F.coalesce(F.sum("_most").over(fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    others = F.sum("_weight").over(fill.rowsBetween(0, Window.unboundedFollowing))
    sources = sources.withColumn("_level", (F.col("_budget") - full) / others).withColumn("_level", F.max("_level").over(everything))
    return sources.withColumn("target", F.least(F.col("_weight") * F.col("_level"), F.col("_most").cast("double"))).drop("_most", "_level")


def mix_sources(
    rows: DataFrame,
    size: str,
    source: str = "source",
    weights: Sequence[float] = (5, 2, 1),
    share: float = 1.5,
    repeats: int = 2,
    seed: int = 29,
) -> DataFrame:
    """Choose how often the mixture takes each row, by weighted fair queueing.

    Each source is a queue of its rows in seeded random order, up to `repeats`
    times over. A row's virtual finish time is what its source has served with
    it, divided by the source's weight. All rows are sorted by finish time and
    taken until the next would go over the budget: `share` times all sizes.

    Adds source_size, target (the size that the weights give its source) and
    times, from 0 to `repeats`. `size` names a column of whole sizes; null counts
    as 0. Rows of size 0 are taken as often as those beside them. Equal rows are
    queued one by one. Input columns with the names of new ones are replaced.
    Give only columns that the result needs: all are sorted.
    """
    rows = rows.drop(*({"source_size", "target", "times"} - {size, source}))
    sized = F.coalesce(F.col(f"`{size}`"), F.lit(0)).cast("long")
    keyed = checkpointed(rows.withColumns({"_source": F.col(f"`{source}`"), "_size": sized, "_key": shuffle_key(rows, seed)}))
    sources = checkpointed(source_targets(keyed, weights, share, repeats))
    before = Window.orderBy("_name").rowsBetween(Window.unboundedPreceding, -1)
    sources = sources.withColumn("_begin", F.coalesce(F.sum("source_size").over(before), F.lit(0)))
    queued = running_total(keyed, ["_source", "_key"], "_size", "_served").join(sources, F.col("_source").eqNullSafe(F.col("_name")))
    queued = checkpointed(queued.withColumn("_served", F.col("_served") - F.col("_begin")).drop("_begin", "_name"))

    def finish(turn: Column | int) -> Column:
        return (F.col("_served") + F.col("source_size") * turn) / F.col("_weight")

    each_turn = F.explode(F.sequence(F.lit(0), F.lit(repeats - 1))).alias("_turn")
    turns = queued.select("*", each_turn).select("_size", "_budget", "_source", "_key", finish(F.col("_turn")).alias("_finish"))
    served = running_total(turns, ["_finish", "_source", "_key"], "_size", "_total")
    end = served.where("_total > _budget").agg(F.min("_finish")).first()[0]
    taken = [F.lit(1) if end is None else (finish(turn) < end).cast("int") for turn in range(repeats)]
    return queued.withColumn("times", sum(taken[1:], taken[0])).select(*rows.columns, "source_size", "target", "times")
