"""Cut a corpus into shards that all hold the same mixture of sources."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicledger.llm.ordering import checkpointed, running_total, shuffle_key


def interleave_shards(rows: DataFrame, shards: int, source: str = "source", seed: int = 17) -> DataFrame:
    """Deal rows into `shards` shards by proportional stratified interleaving.

    Each source's rows are shuffled by a seeded hash, and row r of n gets the
    fractional rank (r - 1/2) / n. Sorted by that rank, any stretch of rows holds
    every source in proportion, so equal cuts make shards with the same mixture.

    Adds shard (from 0) and slot, the row's place in its shard (gapless from 0).
    Shard sizes differ by one row at most. A null source is a source of its own.
    Equal rows take different places; with fewer rows than shards, some shards
    stay empty. Input columns named shard or slot are replaced. Give only
    columns that the result needs: all are sorted.
    """
    rows = rows.drop("shard", "slot")
    keyed = checkpointed(rows.withColumns({"_source": F.col(f"`{source}`"), "_key": shuffle_key(rows, seed), "_one": F.lit(1).cast("long")}))
    ranked = running_total(keyed, ["_source", "_key"], "_one", "_rank")
    sources = ranked.groupBy(F.col("_source").alias("_name")).agg(F.count("*").alias("_n"), F.min("_rank").alias("_first"))
    placed = ranked.join(sources, F.col("_source").eqNullSafe(F.col("_name"))).withColumn("_share", (F.col("_rank") - F.col("_first") + 0.5) / F.col("_n"))
    mixed = running_total(placed.select(*rows.columns, "_share", "_source", "_key", "_one"), ["_share", "_source", "_key"], "_one", "_place")
    return cut_evenly(mixed, keyed.count(), shards).select(*rows.columns, "shard", "slot")


def cut_evenly(placed: DataFrame, n: int, shards: int) -> DataFrame:
    """Add shard and slot to rows that have a _place from 1 to n."""
    shard = F.expr(f"((_place - 1) * {shards}) div {max(n, 1)}")
    begin = F.expr(f"(cast(shard as bigint) * {n} + {shards - 1}) div {shards}")
    return placed.withColumn("shard", shard.cast("int")).withColumn("slot", F.col("_place") - 1 - begin)
