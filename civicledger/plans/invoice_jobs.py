"""Invoice jobs over a folder of landed tables (`invoice_rows`, `places`)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, DecimalType, LongType, StringType, StructField, StructType

from civicledger.operators import invoices as inv
from civicledger.session import cut_lineage, read_table, store_path
from civicledger.sources import landed_csv as lc
from civicledger.sources import sinks
from civicledger.sources.files import read_csv_records
from civicledger.sources.slices import replace_slices

INVOICE_SCHEMA = StructType(
    [
        StructField("row_id", LongType()),
        StructField("province_id", StringType()),
        StructField("autonomous_region_id", StringType()),
        StructField("value", DecimalType(18, 2)),
        StructField("date", DateType()),
        StructField("invoice_id", StringType()),
        StructField("provider_id", StringType()),
        StructField("provider_name", StringType()),
        StructField("payment_date", DateType()),
        StructField("paid", BooleanType()),
        StructField("subject", StringType()),
        StructField("freelance", BooleanType()),
        StructField("economic_budget_line_code", StringType()),
        StructField("functional_budget_line_code", StringType()),
        StructField("location_id", StringType()),
    ]
)


def _raw(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "invoice_rows")


def invoices(spark: SparkSession, tables: str) -> DataFrame:
    """Cleaned invoices of every organization (no side effects)."""
    return inv.clean_invoices(_raw(spark, tables), read_table(spark, tables, "places"))


def _facts(spark: SparkSession, tables: str) -> DataFrame:
    """Cleaned invoices without ids, for reports."""
    return inv.invoice_facts(inv.with_status(_raw(spark, tables)))


def _validate_invoices(staged: DataFrame) -> None:
    dup = staged.groupBy("invoice_id").count().where(F.col("count") > 1)
    if not dup.isEmpty():
        raise ValueError("duplicate invoice ids")


def supplier_invoices(spark: SparkSession, tables: str) -> DataFrame:
    """Whole invoice job over the landed invoice rows; see `store_invoices`."""
    return store_invoices(_raw(spark, tables), read_table(spark, tables, "places"), store_path(spark, "invoices", tables))


def store_invoices(raw: DataFrame, places: DataFrame, root: str) -> DataFrame:
    """Clean and validate invoice rows, replace each organization's invoices stored
    under `root`, write rejects and the load report, export JSON."""
    organizations = raw.select(F.col("organization_id").alias("location_id")).distinct()
    staged = replace_slices(
        inv.clean_invoices(raw, places), f"{root}/invoices", ["location_id"], organizations, validate=_validate_invoices
    )
    inv.invoice_rejects(raw).write.mode("overwrite").parquet(f"{root}/invoice_rejects")
    inv.load_report(raw).write.mode("overwrite").parquet(f"{root}/load_report")
    sinks.export_json(staged.select(*inv.INVOICE_COLUMNS), f"{root}/exports/invoices")
    return staged.select(*inv.INVOICE_COLUMNS)


def invoices_from_files(spark: SparkSession, folder: str, tables: str) -> DataFrame:
    """Whole invoice job from a folder of CSV files, named factures_<organization>.csv.

    Quoted values may hold line feeds and are kept as written; an empty value in
    quotes is empty text, one without is null. `tables` holds places. Problems
    of the files and records that can't be loaded are stored beside the invoices.
    Returns them with record_no, the place of the record after the header."""
    root = store_path(spark, "file_invoices", folder)
    records = lc.files_named(read_csv_records(spark, folder), "factures")
    parsed = cut_lineage(lc.parsed(records, quoted_empty=True))  # records are put together once for all that follows
    rows, rejects = lc.bind_columns(parsed, inv.RAW_COLUMNS)
    lc.format_problems(parsed).write.mode("overwrite").parquet(f"{root}/file_problems")
    rejects.write.mode("overwrite").parquet(f"{root}/file_rejects")
    raw = cut_lineage(lc.files_named(rows, "factures").select((F.col("line_no") - 1).alias("row_id"), "organization_id", *inv.RAW_COLUMNS))
    invoices = store_invoices(raw, read_table(spark, tables, "places"), root).withColumnRenamed("row_id", "record_no")
    return invoices.select("location_id", "record_no", *(c for c in inv.INVOICE_COLUMNS if c not in ("location_id", "row_id")))


def average_payment_period(spark: SparkSession, tables: str) -> DataFrame:
    """Average days that suppliers wait for their money, per organization and month."""
    return inv.average_payment_period(_facts(spark, tables))


def invoice_load_report(spark: SparkSession, tables: str) -> DataFrame:
    """Rows read, transformed, skipped and rejected per organization."""
    return inv.load_report(_raw(spark, tables))


def invoice_rejects(spark: SparkSession, tables: str) -> DataFrame:
    """Skipped, rejected and flagged invoice rows with the reason."""
    return inv.invoice_rejects(_raw(spark, tables))


def invoice_dates(spark: SparkSession, tables: str) -> DataFrame:
    """Invoice and payment dates parsed from the month-token texts."""
    return inv.invoice_dates(_raw(spark, tables))


def provider_spend_summary(spark: SparkSession, tables: str) -> DataFrame:
    return inv.provider_spend_summary(_facts(spark, tables))


def monthly_invoice_totals(spark: SparkSession, tables: str) -> DataFrame:
    return inv.monthly_invoice_totals(_facts(spark, tables))


def top_providers(spark: SparkSession, tables: str) -> DataFrame:
    return inv.top_providers(inv.provider_spend_summary(_facts(spark, tables)))


def payment_delay_stats(spark: SparkSession, tables: str) -> DataFrame:
    return inv.payment_delay_stats(_facts(spark, tables))


def distinct_providers_approx(spark: SparkSession, tables: str) -> DataFrame:
    return inv.distinct_providers_approx(_facts(spark, tables))


def invoice_value_quantiles_approx(spark: SparkSession, tables: str) -> DataFrame:
    return inv.invoice_value_quantiles_approx(_facts(spark, tables))


def duplicate_invoice_rows(spark: SparkSession, tables: str) -> DataFrame:
    return inv.duplicate_invoice_rows(_raw(spark, tables))


def supplier_register(spark: SparkSession, tables: str) -> DataFrame:
    """One register of the suppliers of all organizations, with missing tax ids filled in by name."""
    return inv.supplier_register(_facts(spark, tables))
