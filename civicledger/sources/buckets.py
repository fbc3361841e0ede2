"""Stored tables whose merges write only the parts that change.

Rows lie in buckets by a hash of their key. A merge reads the buckets that the
fresh keys fall into and writes those with changed rows to a folder of its own,
`merge=<number>/bucket=<number>`; what holds for a bucket is its copy in the last
complete merge that wrote it. Existing files are never touched, so a job that
stops halfway leaves the table as it was. Replaced copies stay until the owner
of the table deletes them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from civicledger.session import cut_lineage


def _found(spark: SparkSession, pattern: str) -> list[str]:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    matches = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path) or []
    return [str(m.getPath()) for m in matches]


def _number(path: str, key: str) -> int:
    return int(path.rsplit(f"{key}=", 1)[1].split("/")[0])


def current_buckets(spark: SparkSession, table_path: str) -> dict[int, str]:
    """The folder that holds the present rows of each bucket."""
    complete = {_number(p, "merge") for p in _found(spark, f"{table_path}/merge=*/_SUCCESS")}
    copies = sorted(_found(spark, f"{table_path}/merge=*/bucket=*"), key=lambda p: _number(p, "merge"))
    return {_number(p, "bucket"): p for p in copies if _number(p, "merge") in complete}


def read_buckets(spark: SparkSession, table_path: str, schema: StructType, buckets: Iterable[int] | None = None) -> DataFrame:
    """The rows of a table, or of some of its buckets; an empty table if there are none."""
    current = current_buckets(spark, table_path)
    folders = [current[b] for b in sorted(current if buckets is None else current.keys() & set(buckets))]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def merge_buckets(
    table_path: str,
    schema: StructType,
    fresh: DataFrame,
    keys: Sequence[str],
    merge: Callable[[DataFrame, DataFrame], DataFrame],
    buckets: int,
) -> None:
    """Merge fresh rows into a table and write the buckets whose rows change.

    `merge(stored, fresh)` gets the stored rows of the buckets that fresh keys
    fall into. It returns all rows that these buckets hold from now on, with a
    column `changed` that is true for new or different ones. The number of
    buckets must be the same in every merge of a table; choose it so that the
    rows of one fit a task.
    """
    spark = fresh.sparkSession
    bucket = F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int").alias("bucket")
    fresh = cut_lineage(fresh)
    touched = [r.bucket for r in fresh.select(bucket).distinct().collect()]  # at most `buckets` numbers
    merged = cut_lineage(merge(read_buckets(spark, table_path, schema, touched), fresh).select("*", bucket))
    changed = merged.where("changed").select("bucket").distinct()
    rows = merged.join(F.broadcast(changed), "bucket", "left_semi").select(*schema.names, "bucket")
    number = max((_number(p, "merge") for p in _found(spark, f"{table_path}/merge=*")), default=0) + 1
    rows.hint("rebalance", "bucket").write.partitionBy("bucket").parquet(f"{table_path}/merge={number}")
