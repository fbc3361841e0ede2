"""Keep a stored table current over repeated deliveries of the files it is made of.

The table has a list of the files loaded, with a fingerprint of each one's
content. Rows lie in folders named by file and content, and only those on the
list count. A delivery first writes the rows of new contents, then the next
version of the list. A stop at any point therefore leaves the last complete table
readable, and loading a delivery again changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicledger.session import cut_lineage
from civicledger.sources import sinks

LOADED = "file_name string, content string, file_rows long"


def _contents(lines: DataFrame) -> DataFrame:
    """A fingerprint of each file's lines and their numbers, summed over lines so that files of any size spread over tasks."""
    digest = F.sha2(F.concat(F.col("line_no").cast("string").cast("binary"), F.lit(":").cast("binary"), "raw"), 256)
    parts = [F.sum(F.conv(F.substring(digest, at, 15), 16, 10).cast("decimal(20,0)")) for at in (1, 16, 31, 46)]
    content = F.concat(F.lit("sha256-"), F.sha2(F.concat_ws(":", F.count("*"), *parts), 256))
    return lines.groupBy("file_name").agg(content.alias("content"))


def load_delivery(lines: DataFrame, parse: Callable[[DataFrame], tuple[DataFrame, DataFrame]], store: str) -> DataFrame:
    """Load the files of a delivery, given as lines (file_name, line_no, raw), into the table in `store`.

    `parse` turns lines into rows and rejects, both with file_name. Returns for
    each file its action (append, skip if its last loaded content is the same,
    or replace), the rows it has in the table, and those of the whole table.
    """
    spark = lines.sparkSession
    loaded = sinks.read_snapshot(spark, f"{store}/files", spark.createDataFrame([], LOADED).schema)
    before = loaded.select("file_name", F.col("content").alias("last"), F.col("file_rows").alias("last_rows"))
    action = F.when(F.col("last").isNull(), "append").when(F.col("last") == F.col("content"), "skip").otherwise("replace")
    files = cut_lineage(_contents(lines).join(before, "file_name", "left").withColumn("action", action))
    changed = files.where("action != 'skip'").select("file_name", "content")
    rows, rejects = parse(lines.join(changed.select("file_name"), "file_name", "left_semi"))
    rows = cut_lineage(rows.join(changed, "file_name"))
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("file_name", "content").parquet(f"{store}/rows")
    sinks.write_snapshot(rejects, f"{store}/rejects")
    fresh = rows.groupBy("file_name").agg(F.count("*").alias("new_rows"))
    n_rows = F.when(F.col("action") == "skip", F.col("last_rows")).otherwise(F.coalesce("new_rows", F.lit(0)))
    files = cut_lineage(files.join(fresh, "file_name", "left").select("file_name", "content", "action", n_rows.alias("file_rows")))
    kept = loaded.join(files, "file_name", "left_anti")
    if not changed.isEmpty():
        loaded = sinks.write_snapshot(kept.unionByName(files.drop("action")), f"{store}/files")
    total = loaded.agg(F.coalesce(F.sum("file_rows"), F.lit(0)).alias("table_rows"))
    return files.select("file_name", "action", "file_rows").join(F.broadcast(total))  # one row


def read_deliveries(spark: SparkSession, store: str) -> DataFrame:
    """The rows of all files in their last loaded content."""
    loaded = sinks.read_snapshot(spark, f"{store}/files", spark.createDataFrame([], LOADED).schema)
    return spark.read.parquet(f"{store}/rows").join(loaded.select("file_name", "content"), ["file_name", "content"]).drop("content")
