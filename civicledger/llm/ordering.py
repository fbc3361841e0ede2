"""Running totals in a global order, without sorting everything in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicledger.session import work_dir


def checkpointed(df: DataFrame) -> DataFrame:
    """The same rows from files in the shared checkpoint folder, so they are computed once and survive lost executors."""
    work_dir(df.sparkSession)  # makes sure that there is a folder
    return df.checkpoint()


def running_total(rows: DataFrame, order: Sequence[str], value: str, name: str) -> DataFrame:
    """Add the sum of `value` over all rows up to this one, in ascending order of the columns in `order`.

    Rows are dealt into ranges of about equal size, summed inside each range and
    shifted by the total of the ranges before, so one frequent value in the
    first columns spreads over many tasks.
    """
    ranged = checkpointed(rows.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()))
    inside = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)  # one row per range
    begins = ranged.groupBy("_range").agg(F.sum(value).alias("_size")).select("_range", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_begin"))
    return ranged.withColumn(name, F.sum(value).over(inside)).join(F.broadcast(begins), "_range").withColumn(name, F.col(name) + F.col("_begin")).drop("_range", "_begin")


def shuffle_key(rows: DataFrame, seed: int):
    """A 64-bit hash of a whole row, the same in every run; rows that are equal share it."""
    hashed = [F.col(f"`{f.name}`") for f in rows.schema.fields if not any(kind in f.dataType.simpleString() for kind in ("map<", "variant"))]
    return F.xxhash64(F.lit(seed), *hashed)
