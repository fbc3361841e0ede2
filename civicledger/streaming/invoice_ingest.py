"""Continuous invoice ingestion with Structured Streaming.

Landed invoice rows are read as a file stream. Each micro-batch is cleaned
with the batch rules and merged into a stored invoice table partitioned by a
hash bucket of the row content. Identical rows always share a bucket, so the
ordinal that makes an invoice id unique can be recomputed exactly by rewriting
only the buckets a batch touches (dynamic partition overwrite). A replayed
batch rewrites the same buckets with the same rows, and the stream checkpoint
records progress, so a stop and restart neither loses nor repeats rows; the
final table equals the batch job's result whatever the batch sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from civicledger.operators import invoices as inv
from civicledger.plans.invoice_jobs import INVOICE_SCHEMA
from civicledger.session import cut_lineage, read_table, store_path
from civicledger.sources import sinks

STORE_SCHEMA = StructType(
    [*INVOICE_SCHEMA.fields, StructField("content_key", StringType()), StructField("bucket", IntegerType())]
)


def _bucket(buckets: int) -> F.Column:
    return F.pmod(F.xxhash64("content_key"), F.lit(buckets)).cast("int")


def merge_batch(batch: DataFrame, batch_id: int, places: DataFrame, store: str, buckets: int) -> None:
    """Clean one batch and rewrite the content buckets it touches."""
    spark = batch.sparkSession
    rows = inv.with_status(batch).withColumn("content_key", inv.content_key())
    rows = cut_lineage(rows)
    inv.invoice_rejects(batch).withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy("batch_id").parquet(f"{store}/rejects")
    fresh = inv.transform(rows.withColumn("ordinal", F.lit(0)), places).join(
        rows.select("row_id", "content_key"), "row_id"
    ).withColumn("bucket", _bucket(buckets))
    if fresh.isEmpty():
        return
    touched = fresh.select("bucket").distinct()
    if sinks.table_exists(spark, f"{store}/invoices"):
        # A semi-join on the partition column: only the touched bucket folders are read.
        existing = sinks.read_stored(spark, f"{store}/invoices", STORE_SCHEMA).join(touched, "bucket", "left_semi")
        existing = existing.join(fresh.select("row_id"), "row_id", "left_anti")
        combined = existing.select(*fresh.columns).unionByName(fresh)
    else:
        combined = fresh
    renumbered = inv.identical_row_ordinals(combined.drop("invoice_id")).withColumn(
        "invoice_id", inv.invoice_id(F.col("content_key"), F.col("ordinal"))
    ).drop("ordinal")
    staged = cut_lineage(renumbered)
    staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(
        f"{store}/invoices"
    )


def ingest_invoices(
    spark: SparkSession,
    source_path: str,
    places: DataFrame,
    store: str,
    max_files_per_trigger: int | None = None,
    buckets: int = 64,
) -> DataFrame:
    """Run the ingestion stream over every file available under `source_path`
    and return the stored invoices."""
    schema = spark.read.parquet(source_path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source_path)
    places = cut_lineage(places.select("organization_id", "province_id", "autonomy_id"))
    query = (
        stream.writeStream.foreachBatch(lambda df, bid: merge_batch(df, bid, places, store, buckets))
        .option("checkpointLocation", f"{store}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if not sinks.table_exists(spark, f"{store}/invoices"):
        return spark.createDataFrame([], INVOICE_SCHEMA).select(*inv.INVOICE_COLUMNS)
    return sinks.read_stored(spark, f"{store}/invoices", STORE_SCHEMA).select(*inv.INVOICE_COLUMNS)


def invoice_stream_ingest(spark: SparkSession, tables: str) -> DataFrame:
    """Ingest the landed invoice rows of a tables folder as a stream."""
    store = store_path(spark, "invoice_stream", tables)
    return ingest_invoices(spark, f"{tables}/invoice_rows*.parquet", read_table(spark, tables, "places"), store)
