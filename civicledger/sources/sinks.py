"""Writers: slice replacement, snapshots, named datasets and JSON exports.

Stored tables are Parquet folders partitioned by their slice keys. Replacing a
slice uses Spark's dynamic partition overwrite, so only the slices being
replaced are rewritten and the rest of the table is never read or copied.
New data is staged (written to the shared checkpoint folder) and validated
before anything is replaced, so a failed run leaves the stored table as it
was, and a rerun after a stop rewrites the same slices with the same rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from civicledger.session import cut_lineage

# Marks the one row that stands in a cleared slice; rows of data have no value in this column.
_CLEARED = "_cleared"


def read_stored(spark: SparkSession, table_path: str, schema: StructType) -> DataFrame:
    """Read a stored table with its declared schema (partition values keep their text)."""
    marked = StructType([*schema.fields, StructField(_CLEARED, BooleanType())])
    return spark.read.schema(marked).parquet(table_path).where(F.col(_CLEARED).isNull()).drop(_CLEARED)


def table_exists(spark: SparkSession, table_path: str) -> bool:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(table_path)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(path))


def replace_slices(
    new_rows: DataFrame,
    table_path: str,
    keys: Sequence[str],
    slices: DataFrame,
    validate=None,
) -> DataFrame:
    """Replace whole slices of a stored table.

    `slices` lists the slice keys being replaced, including slices whose new
    data is empty: those are cleared, all in one write, which leaves a marker row
    in each that `read_stored` passes over. Slices not listed are left untouched.
    `validate(staged)` may raise to stop before anything is written. Returns the
    staged new rows.
    """
    spark = new_rows.sparkSession
    # Cluster rows by slice so a slice is written by few tasks; the rebalance
    # hint lets adaptive execution split a slice that holds a large share of rows.
    staged = cut_lineage(new_rows.hint("rebalance", *keys))
    if validate is not None:
        validate(staged)
    null_key = F.lit(False)
    for k in keys:
        null_key = null_key | F.col(k).isNull()
    if not staged.where(null_key).isEmpty():
        raise ValueError(f"new rows with a null slice key {keys}")
    keep_others = {"mode": "overwrite", "partitionBy": list(keys), "partitionOverwriteMode": "dynamic"}
    staged.write.save(table_path, "parquet", **keep_others)
    # Dynamic overwrite leaves a slice alone when it has no new rows, so stored slices that end up empty get a marker.
    stored = spark.read.schema(staged.select(*keys).schema).parquet(table_path).distinct()  # reads no data columns
    gone = slices.select(*keys).distinct().join(staged.select(*keys).distinct(), list(keys), "left_anti")
    emptied = cut_lineage(stored.join(gone, list(keys), "left_semi").withColumn(_CLEARED, F.lit(True)))
    if not emptied.isEmpty():
        emptied.write.save(table_path, "parquet", **keep_others)
    return staged


def _versions(spark: SparkSession, table_path: str, inner: str = "") -> list[int]:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{table_path}/version=*{inner}")
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path) or []
    return [int(str(f.getPath()).rsplit("version=", 1)[1].split("/")[0]) for f in found]


def write_snapshot(df: DataFrame, table_path: str) -> DataFrame:
    """Write the next version of a table and return it.

    Each version has a folder of its own and counts from the moment it is
    complete, so a job that stops halfway leaves the last one in force, and a
    table may be computed from its own last version. Earlier versions stay
    until their owner deletes them.
    """
    path = f"{table_path}/version={max(_versions(df.sparkSession, table_path), default=0) + 1}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_snapshot(spark: SparkSession, table_path: str, schema: StructType) -> DataFrame:
    """The last complete version of a table; without any, an empty table."""
    complete = _versions(spark, table_path, "/_SUCCESS")
    if not complete:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{table_path}/version={max(complete)}")


def export_json(df: DataFrame, path: str) -> None:
    """Export rows as JSON Lines with explicit nulls."""
    df.write.mode("overwrite").option("ignoreNullFields", False).json(path)
