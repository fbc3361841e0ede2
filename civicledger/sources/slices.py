"""Stored tables of very many slices, such as the budget of each organization, year and phase.

A replacement writes the new rows to a folder of its own,
`rows/slice_change=<name>/slice_bucket=<number>`, and then the next version of the list that
names the change in force for each slice. The number of files follows the rows
written and not the number of slices, rows of other slices are never read or
copied, and a job that stops halfway leaves the table as it was. Buckets are
hashes of the first slice key; a reader of a few slices opens only theirs.
Replaced rows stay until the owner of the table deletes them.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from civicledger.session import cut_lineage
from civicledger.sources import sinks

# Named so that columns of stored rows don't share their names.
CHANGE, BUCKET = StructField("slice_change", StringType()), StructField("slice_bucket", IntegerType())


def bucket_of(key: str, buckets: int = 32) -> Column:
    return F.pmod(F.xxhash64(F.col(key).cast("string")), F.lit(buckets)).cast("int").alias(BUCKET.name)


def _in_force(spark: SparkSession, table_path: str, schema: StructType, keys: Sequence[str]) -> DataFrame:
    """The change that holds for each slice."""
    if sinks.table_exists(spark, table_path) and not sinks.table_exists(spark, f"{table_path}/rows"):
        raise ValueError(f"{table_path} is stored in another layout; build the table again in a new folder")
    return sinks.read_snapshot(spark, f"{table_path}/slices", StructType([*(schema[k] for k in keys), CHANGE]))


def replace_slices(
    new_rows: DataFrame,
    table_path: str,
    keys: Sequence[str],
    slices: DataFrame,
    validate: Callable[[DataFrame], None] | None = None,
) -> DataFrame:
    """Replace whole slices of a stored table, and return the new rows as stored.

    `slices` lists the slice keys being replaced, including slices whose new
    data is empty: those are cleared. Slices with new rows are replaced in any
    case, all others are left untouched. `validate(rows)` may raise to leave the
    table as it was.
    """
    spark, schema = new_rows.sparkSession, new_rows.schema
    before = _in_force(spark, table_path, schema, keys)
    change = uuid.uuid4().hex
    path = f"{table_path}/rows/slice_change={change}"
    # The rebalance hint lets adaptive execution split a bucket that holds a large share of rows.
    new_rows.select("*", bucket_of(keys[0])).hint("rebalance", BUCKET.name).write.partitionBy(BUCKET.name).parquet(path)
    rows = spark.read.schema(StructType([*schema, BUCKET])).parquet(path).select(*schema.names)
    if validate is not None:
        validate(rows)
    written = cut_lineage(rows.select(*keys).distinct())
    if written.dropna(subset=list(keys)).count() < written.count():
        raise ValueError(f"new rows with a null slice key {list(keys)}")
    listed = slices.select(*(F.col(k).cast(schema[k].dataType) for k in keys)).dropna()
    replaced = cut_lineage(listed.union(written).distinct())
    kept = before.join(replaced, list(keys), "left_anti")
    sinks.write_snapshot(kept.unionByName(replaced.withColumn(CHANGE.name, F.lit(change))), f"{table_path}/slices")
    return rows


def read_slices(
    spark: SparkSession, table_path: str, schema: StructType, keys: Sequence[str], within: DataFrame | None = None
) -> DataFrame:
    """The rows of a stored table, or only of its slices that match a row of `within`, which has some of the slice keys."""
    in_force = _in_force(spark, table_path, schema, keys)
    if within is not None:
        in_force = cut_lineage(in_force.join(within, [k for k in keys if k in within.columns], "left_semi"))
    folders = in_force.select(CHANGE.name, bucket_of(keys[0])).distinct().collect()
    changes = sorted({f.slice_change for f in folders})
    if not changes:
        return spark.createDataFrame([], schema)
    stored = spark.read.schema(StructType([*schema, CHANGE, BUCKET])).option("basePath", f"{table_path}/rows")
    rows = stored.parquet(*(f"{table_path}/rows/slice_change={c}" for c in changes))
    if within is not None or len(changes) > 1:  # otherwise all rows of the one change hold
        rows = rows.where(F.col(BUCKET.name).isin(sorted({f.slice_bucket for f in folders}))).join(in_force, [*keys, CHANGE.name], "left_semi")
    return rows.select(*schema.names)
