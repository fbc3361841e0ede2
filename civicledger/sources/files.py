"""Readers for CSV and JSON files, in the shape that the jobs take as landed tables.

Paths may name a file, a folder or a pattern on any file system that Spark
reads. Store the results as `landed_lines` and `project_details` in a tables
folder to run the jobs on them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicledger.session import cut_lineage


def read_csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of CSV files: file_name, line_no (from 1) and raw, the bytes of the line.

    Bytes are kept as they are, so files may be in any encoding that extends
    ASCII. Lines end at line feeds alone. Large files are split among tasks: a
    line's number is its place in its part of the file, plus the lines of the
    parts before.
    """
    return _numbered(_placed_lines(spark, path)).select("file_name", "line_no", "raw")


def _placed_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines with their file, the part of it that one task reads, and their place among all lines read."""
    return spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("part"),
        F.monotonically_increasing_id().alias("place"),
        F.col("value").cast("binary").alias("raw"),
    )


def _numbered(lines: DataFrame) -> DataFrame:
    """Add line_no, from 1 in each file."""
    parts = lines.groupBy("path", "part").agg(F.min("place").alias("first"), F.count("*").alias("n"))
    earlier = parts.select("path", F.col("part").alias("other"), "n")
    before = F.coalesce(F.sum(F.when(F.col("other") < F.col("part"), F.col("n"))), F.lit(0))
    begins = parts.drop("n").join(earlier, "path").groupBy("path", "part").agg((before - F.min("first") + 1).alias("shift"))
    return lines.join(begins, ["path", "part"]).withColumn("line_no", F.col("place") + F.col("shift")).drop("place", "shift")


def _before_part(rows: DataFrame, value: str) -> DataFrame:
    """For each part of a file, the sum of `value` over the parts before it."""
    earlier = Window.partitionBy("path").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per part
    totals = rows.groupBy("path", "part").agg(F.sum(value).alias("_total"))
    return totals.select("path", "part", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_before"))


def read_csv_records(spark: SparkSession, path: str, encoding: str = "UTF-8") -> DataFrame:
    """Records of CSV files whose quoted fields may hold line feeds: file_name, line_no (the record's place in its file, from 1) and text.

    A line starts a record if the quotes before it in its file are even in
    number. They are counted in each part of a file and summed over the parts, so
    large files stay split among tasks; only the lines of records with several
    are brought together. An unclosed quote takes in the rest of its file.
    """
    lines = _numbered(_placed_lines(spark, path)).withColumn("text", F.decode("raw", encoding)).drop("raw")
    lines = cut_lineage(lines.withColumn("quotes", F.length("text") - F.length(F.replace("text", F.lit('"'), F.lit("")))))
    inside = Window.partitionBy("path", "part").orderBy("line_no")
    so_far = F.coalesce(F.sum("quotes").over(inside.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    lines = lines.join(_before_part(lines, "quotes"), ["path", "part"]).withColumn("starts", ((F.col("_before") + so_far) % 2 == 0).cast("int")).drop("_before")
    lines = lines.withColumns({"record": F.sum("starts").over(inside), "ends": F.lead("starts").over(inside) == 1})
    lines = lines.join(_before_part(lines, "starts"), ["path", "part"]).withColumn("record", F.col("record") + F.col("_before"))
    alone = F.coalesce(F.col("ends"), F.lit(False)) & (F.col("starts") == 1)  # the last line of a part may go on in the next
    whole = lines.where(alone).select("file_name", F.col("record").alias("line_no"), "text")
    pieces = lines.where(~alone).groupBy("path", "file_name", "record").agg(F.array_sort(F.collect_list(F.struct("line_no", "text"))).alias("lines"))
    return whole.union(pieces.select("file_name", "record", F.array_join("lines.text", "\n")))


#: Source of a record, names of its files, and where their lists are; a later place counts where the earlier ones are absent.
JSON_LAYOUTS = [
    ("plan", r"^plan-.*\.json$", ["$"]),
    ("index", r"^index\.json$", ["$.items[0].llistaobres2"]),
    ("field", r"^meta\.json$", ["$.data"]),
    ("detail", r"^[0-9]+(-new)?\.json$", ["$.items[0].detallobrainv", "$.items[0].detallobre2"]),
]


def load_json_files(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Records of plan, index, field and detail files, and the files that hold none.

    Records have source (plan, index, field or detail), file_name, position in
    their list (from 1) and record, the object as JSON text. A detail file has
    one record, the first of its list. Rejects have file_name and reason:
    unknown_name, not_json or no_list. Each file is read once.
    """
    whole = spark.read.format("binaryFile").load(path)  # opens small files faster than the text reader
    files = whole.select(F.col("_metadata.file_name").alias("file_name"), F.col("content").cast("string").alias("value"))
    name = F.col("file_name")
    files = files.select("file_name", F.coalesce(*(F.when(name.rlike(p), s) for s, p, _ in JSON_LAYOUTS)).alias("source"), F.try_parse_json("value").alias("body"))
    found = [F.when(F.col("source") == s, F.coalesce(*(F.try_variant_get("body", at, "array<variant>") for at in places))) for s, _, places in JSON_LAYOUTS]
    files = files.withColumn("records", F.coalesce(*found))
    reason = F.when(F.col("source").isNull(), "unknown_name").when(F.col("body").isNull(), "not_json").otherwise("no_list")
    first = F.when(F.col("source") == "detail", F.slice("records", 1, 1)).otherwise(F.col("records"))
    missing = F.col("records").isNull() | (F.col("source") == "detail") & (F.size("records") == 0)
    each = files.select("source", "file_name", F.when(missing, reason).alias("reason"), F.posexplode_outer(first).alias("at", "found"))
    record = F.when(F.col("source") == "field", F.try_variant_get("found", "$.attributes", "variant")).otherwise(F.col("found"))
    each = cut_lineage(each.select("source", "file_name", "reason", (F.col("at") + 1).cast("long").alias("position"), F.to_json(record).alias("record")))
    return (
        each.where("position is not null").select("source", "file_name", "position", "record"),
        each.where("reason is not null").select("file_name", "reason"),
    )


def read_json_documents(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """JSON files as file_name and body, and the names of files that don't hold JSON with the reason."""
    files = spark.read.text(path, wholetext=True).select(F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("body"))
    valid = F.try_parse_json("body").isNotNull()
    return files.where(valid), files.where(~valid).select("file_name", F.lit("not_json").alias("reason"))


def json_records(documents: DataFrame, list_path: str, record_type: str) -> DataFrame:
    """Records of a list inside JSON documents, such as an index or the nodes of a plan.

    `list_path` is the place of the list (`$` or `$.items`) and `record_type` a
    struct type; fields that a record lacks are null. Adds file_name and
    position, from 1.
    """
    found = F.try_variant_get(F.try_parse_json("body"), list_path, f"array<{record_type}>")
    return documents.select("file_name", F.posexplode(found).alias("position", "record")).select(
        "file_name", (F.col("position") + 1).alias("position"), "record.*"
    )


def read_project_details(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Detail documents of investment projects, named by project id and layout, and rejected files."""
    documents, rejects = read_json_documents(spark, path)
    layout = F.when(F.col("file_name").rlike(r"^[0-9]+-new\.json$"), "new").when(F.col("file_name").rlike(r"^[0-9]+\.json$"), "old")
    named = documents.withColumn("layout", layout)
    project = F.regexp_extract("file_name", "^([0-9]+)", 1).try_cast("long")
    details = named.where("layout is not null").select(project.alias("project_id"), "layout", "file_name", "body")
    return details, rejects.union(named.where("layout is null").select("file_name", F.lit("unknown_name")))
