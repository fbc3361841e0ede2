"""Keeping stored budget lines current while ledger rows keep arriving.

Ledger rows are read as a file stream. Each micro-batch is summed to chapter
totals, which are stored by batch and bucket of organizations. Totals of several
batches add up to those of all their rows, so every organization-year that a
batch touches is rebuilt from its few stored totals and no raw row is read
twice; then its three phase slices are replaced. A batch that is replayed after
a restart overwrites its own totals and changes nothing; the stream checkpoint
records progress. Line ids must be unique over all landed files.

The stream can keep three reports current too: totals, year-on-year bubbles and
annual data. Each is stored by organization and year, and a batch rebuilds only
what it touches; in bubbles that includes the following year, which shows the
change from the year before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicledger.operators import budget_lines as bl
from civicledger.operators import budget_reports as reports
from civicledger.operators.ledger import PHASES, label_amounts
from civicledger.plans import budget_jobs as bj
from civicledger.session import cut_lineage, read_table, staging, store_path
from civicledger.sources.slices import BUCKET, bucket_of, read_slices, replace_slices

YEAR_KEYS = ["organization_id", "year"]

OUTPUT_COLUMNS = [
    "organization_id", "year", "phase", "kind", "type", "code", "custom_code", "functional_code",
    "level", "parent_code", "amount", "amount_per_inhabitant",
]

REPORT_AMOUNTS = (
    "report string, organization_id string, year int, phase string, kind string, type string, code string, "
    "custom_code string, functional_code string, amount decimal(18,2), previous_amount decimal(18,2)"
)


def touched_totals(stored: DataFrame, batch_id: int) -> tuple[DataFrame, DataFrame]:
    """Stored totals of every organization and year in a batch, and those organizations and years.

    Only the folders that hold them are read, by their bucket if the totals have one."""
    keys = [c for c in (BUCKET.name, *YEAR_KEYS) if c in stored.columns]
    touched = stored.where(F.col("batch_id") == batch_id).select(*keys).distinct()
    return stored.join(touched, keys, "left_semi"), touched.select(*YEAR_KEYS)


def merge_batch(batch: DataFrame, batch_id: int, population: DataFrame, places: DataFrame, store: str) -> DataFrame:
    """Store a batch's chapter totals and rebuild the budget lines of the organizations and years in it.

    Returns these organizations and years."""
    totals = bl.chapter_totals(label_amounts(batch, with_group=True)).select("*", bucket_of("organization_id"))
    path = f"{store}/chapter_totals"
    clustered = totals.hint("rebalance", BUCKET.name)  # few files, whatever the number of organizations and years
    clustered.write.mode("overwrite").partitionBy(BUCKET.name).parquet(f"{path}/batch_id={batch_id}")
    schema = totals.withColumn("batch_id", F.lit(batch_id).cast("long")).schema
    parts, touched = touched_totals(batch.sparkSession.read.schema(schema).parquet(path), batch_id)
    touched = cut_lineage(touched)
    chapters = cut_lineage(bl.merged_chapter_totals(parts))
    lines = bl.stored_lines(bl.lines_of_totals(bl.code_totals(chapters), chapters), population, places)
    slices = touched.select("organization_id", "year", F.explode(F.array(*(F.lit(p) for p in PHASES))).alias("phase"))
    bj.replace_budget_slices(f"{store}/budget_lines", lines, slices)
    return touched


REPORTS = {"totals": reports.budget_totals, "bubbles": reports.budget_bubbles, "annual": reports.annual_budget}


def refresh_reports(touched: DataFrame, store: str) -> None:
    """Rebuild the stored reports of the touched organizations and years from the stored lines."""
    def years(*offsets: int) -> DataFrame:
        near = F.explode(F.array(*(F.col("year") + o for o in offsets)))
        return touched.select("organization_id", near.alias("year")).distinct()

    lines = bj.read_lines_at(touched.sparkSession, f"{store}/budget_lines", years(-1, 0, 1))
    for name, report in REPORTS.items():
        shown, read = (years(0, 1), years(-1, 0, 1)) if name == "bubbles" else (touched, touched)
        rows = report(lines.join(read, YEAR_KEYS, "left_semi")).join(shown, YEAR_KEYS, "left_semi")
        replace_slices(rows, f"{store}/{name}", YEAR_KEYS, shown)


def stored_report(spark: SparkSession, store: str, name: str) -> DataFrame:
    """A report that the stream keeps current: totals, bubbles or annual."""
    empty = REPORTS[name](spark.createDataFrame([], bj.STORED_LINES_SCHEMA))
    return read_slices(spark, f"{store}/{name}", empty.schema, YEAR_KEYS)


def follow_ledger(
    spark: SparkSession,
    source_path: str,
    population: DataFrame,
    places: DataFrame,
    store: str,
    max_files_per_trigger: int | None = None,
    with_reports: bool = False,
) -> DataFrame:
    """Run the corrections stream over every file under `source_path` and return the stored lines.

    `with_reports` must be the same in every run over a store."""
    schema = spark.read.parquet(source_path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source_path)
    population = cut_lineage(population)
    places = cut_lineage(places)

    def keep_current(batch: DataFrame, batch_id: int) -> None:
        with staging():
            touched = merge_batch(batch, batch_id, population, places, store)
            if with_reports:
                refresh_reports(touched, store)

    query = (
        stream.writeStream.foreachBatch(keep_current)
        .option("checkpointLocation", f"{store}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return bj.read_lines_at(spark, f"{store}/budget_lines").select(*OUTPUT_COLUMNS)


def _follow_tables(spark: SparkSession, tables: str, store: str, with_reports: bool = False) -> DataFrame:
    return follow_ledger(
        spark, f"{tables}/ledger_rows*.parquet",
        read_table(spark, tables, "population"), read_table(spark, tables, "places"), store, with_reports=with_reports,
    )


def budget_late_corrections(spark: SparkSession, tables: str) -> DataFrame:
    """Follow the landed ledger rows of a tables folder as a stream."""
    return _follow_tables(spark, tables, store_path(spark, "ledger_stream", tables))


def budget_reports_live(spark: SparkSession, tables: str) -> DataFrame:
    """The three reports that the stream over a tables folder keeps current, one amount per row."""
    store = store_path(spark, "ledger_reports_stream", tables)
    _follow_tables(spark, tables, store, with_reports=True)
    return report_amounts(spark, store)


def report_amounts(spark: SparkSession, store: str) -> DataFrame:
    """Amounts of all stored reports in one shape; columns that a report lacks are null."""
    amounts = {
        "totals": stored_report(spark, store, "totals").withColumnRenamed("total_amount", "amount"),
        "bubbles": stored_report(spark, store, "bubbles"),
    }
    phases = F.inline(F.array(*(F.struct(F.lit(p).alias("phase"), F.col(f"{p}_amount").alias("amount")) for p in PHASES)))
    annual = stored_report(spark, store, "annual").select(*YEAR_KEYS, "kind", "type", "code", "custom_code", "functional_code", phases)
    amounts["annual"] = annual.where("amount is not null")
    out = spark.createDataFrame([], REPORT_AMOUNTS)
    for name, rows in amounts.items():
        known = [c for c in out.columns if c in rows.columns]
        out = out.unionByName(rows.select(F.lit(name).alias("report"), *known), allowMissingColumns=True)
    return out
