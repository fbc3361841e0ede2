"""Supplier invoices: raw export rows -> typed, flagged invoices and reports.

Every raw row gets one status: bad_date and skipped_state rows are skipped,
rows with a null state or amount are rejected, the rest become invoices. All
steps are column expressions on the raw rows; the only shuffles in the cleaning
number identical rows, which gives each invoice a stable id, in bounded chunks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from civicledger import lookups
from civicledger.functions.amounts import MONEY, is_partial_amount, parse_amount
from civicledger.functions.dates import month_token_date
from civicledger.functions.text import content_hash, strip

RAW_COLUMNS = ["DATA_FRA", "DATA_PAGAMENT", "ESTAT_FRA", "IMPORT", "NIF_PROV", "NOM_PROV", "CONCEPTE_FRA"]

INVOICE_COLUMNS = [
    "row_id", "location_id", "province_id", "autonomous_region_id", "value", "date", "invoice_id",
    "provider_id", "provider_name", "payment_date", "paid", "subject", "freelance",
    "economic_budget_line_code", "functional_budget_line_code",
]


def with_dates(raw: DataFrame) -> DataFrame:
    """Add `date` and `payment_date` parsed from the day-MONTH-year texts."""
    return raw.withColumn("date", month_token_date(F.col("DATA_FRA"))).withColumn(
        "payment_date", month_token_date(F.col("DATA_PAGAMENT"))
    )


def invoice_dates(raw: DataFrame) -> DataFrame:
    return with_dates(raw).select("row_id", "date", "payment_date")


def with_status(raw: DataFrame, skipped_states: Sequence[str] = lookups.SKIPPED_INVOICE_STATES) -> DataFrame:
    """Add `date`, `payment_date` and `status`: bad_date, skipped_state, rejected or ok."""
    dated = with_dates(raw)
    status = (
        F.when(F.col("date").isNull(), "bad_date")
        .when(F.coalesce(F.col("ESTAT_FRA").isin(list(skipped_states)), F.lit(False)), "skipped_state")
        .when(F.col("ESTAT_FRA").isNull() | F.col("IMPORT").isNull(), "rejected")
        .otherwise("ok")
    )
    return dated.withColumn("status", status)


def content_key() -> F.Column:
    """Hash of the organization and the seven raw columns of an invoice row."""
    return content_hash(F.col("organization_id"), *(F.col(c) for c in RAW_COLUMNS))


def invoice_id(key: F.Column, ordinal: F.Column) -> F.Column:
    """Invoice id from the row content hash and its ordinal among identical rows."""
    return F.sha2(F.concat_ws(":", key, ordinal.cast("string")), 256).substr(1, 32)


def invoice_facts(rows: DataFrame, *carried: str) -> DataFrame:
    """Typed invoices from rows whose status is ok, without invoice and place ids.

    Reports that need neither id work on these: they take no shuffle. `carried`
    names input columns to keep."""
    nif = F.col("NIF_PROV")
    return rows.where(F.col("status") == "ok").select(
        *carried,
        F.col("organization_id").alias("location_id"),
        parse_amount(F.col("IMPORT")).alias("value"),
        "date",
        strip(nif).alias("provider_id"),
        strip(F.col("NOM_PROV")).alias("provider_name"),
        "payment_date",
        (F.lower(strip(F.col("ESTAT_FRA"))) == "pagada").alias("paid"),
        strip(F.col("CONCEPTE_FRA")).alias("subject"),
        (~F.coalesce(nif.rlike("^[A-Za-z]"), F.lit(False))).alias("freelance"),
        F.lit(None).cast("string").alias("economic_budget_line_code"),
        F.lit(None).cast("string").alias("functional_budget_line_code"),
    )


def transform(rows: DataFrame, places: DataFrame) -> DataFrame:
    """Invoices with their ids from rows whose status is ok (input must carry `content_key`
    and `ordinal`). Place ids come from a left join to the places dimension."""
    place = places.select(
        F.col("organization_id").alias("location_id"),
        F.col("province_id").cast("string").alias("province_id"),
        F.col("autonomy_id").cast("string").alias("autonomous_region_id"),
    )
    facts = invoice_facts(rows, "row_id", "content_key", "ordinal").join(place, "location_id", "left")
    return facts.withColumn("invoice_id", invoice_id(F.col("content_key"), F.col("ordinal"))).select(*INVOICE_COLUMNS)


# Rows with the same content are numbered in chunks of this many consecutive row ids.
ORDINAL_CHUNK = 1 << 20


def identical_row_ordinals(
    rows: DataFrame, key: str = "content_key", order: str = "row_id", chunk_size: int = ORDINAL_CHUNK
) -> DataFrame:
    """Add `ordinal`, the 1-based position of each row among rows with the same
    `key`, in `order` order.

    A group of identical rows can be any size (one export line repeated a
    million times), so it is not numbered by one window over the whole group:
    rows are numbered inside (key, chunk of the order value), and each chunk is
    offset by the row counts of the earlier chunks of its key. Every task
    handles at most one chunk of one key, and the offsets come from a small
    per-chunk count table.
    """
    chunk = F.floor(F.col(order) / chunk_size)
    chunked = rows.withColumn("_chunk", chunk)
    local = F.row_number().over(Window.partitionBy(key, "_chunk").orderBy(order))
    counts = chunked.groupBy(key, "_chunk").agg(F.count(F.lit(1)).alias("_n"))
    earlier = F.coalesce(
        F.sum("_n").over(Window.partitionBy(key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0),
    )
    offsets = counts.select(key, "_chunk", earlier.alias("_offset"))
    return (
        chunked.withColumn("_local", local)
        .join(offsets, [key, "_chunk"], "inner")
        .withColumn("ordinal", (F.col("_offset") + F.col("_local")).cast("long"))
        .drop("_chunk", "_local", "_offset")
    )


def number_identical_rows(raw: DataFrame) -> DataFrame:
    """Add `content_key` and `ordinal`, the 1-based position of the row among
    rows with the same content, in row_id order."""
    return identical_row_ordinals(raw.withColumn("content_key", content_key()))


def clean_invoices(raw: DataFrame, places: DataFrame) -> DataFrame:
    """Whole cleaning: dates, status, stable ids, typed invoice columns."""
    return transform(number_identical_rows(with_status(raw)), places)


def invoice_rejects(raw: DataFrame, skipped_states: Sequence[str] = lookups.SKIPPED_INVOICE_STATES) -> DataFrame:
    """Skipped, rejected and flagged rows with the reason and the raw values."""
    rows = with_status(raw, skipped_states)
    ok = F.col("status") == "ok"
    early = F.coalesce(F.year("date") < 1900, F.lit(False)) | F.coalesce(F.year("payment_date") < 1900, F.lit(False))
    reasons = F.array(
        F.when(F.col("status") == "bad_date", F.lit("bad_date")),
        F.when(F.col("status") == "skipped_state", F.lit("skipped_state")),
        F.when((F.col("status") == "rejected") & F.col("ESTAT_FRA").isNull(), F.lit("null_state")),
        F.when((F.col("status") == "rejected") & F.col("IMPORT").isNull(), F.lit("null_amount")),
        F.when(ok & early, F.lit("early_year")),
        F.when(ok & is_partial_amount(F.col("IMPORT")), F.lit("partial_amount")),
    )
    return rows.select(
        "row_id",
        F.explode(F.filter(reasons, lambda r: r.isNotNull())).alias("reason"),
        "organization_id", "DATA_FRA", "ESTAT_FRA", "IMPORT",
    )


def load_report(raw: DataFrame) -> DataFrame:
    """Rows read, transformed, skipped and rejected per organization."""
    rows = with_status(raw)

    def n(status: str) -> F.Column:
        return F.count(F.when(F.col("status") == status, 1))

    return rows.groupBy("organization_id").agg(
        F.count(F.lit(1)).alias("rows_read"),
        n("ok").alias("transformed"),
        n("bad_date").alias("skipped_date"),
        n("skipped_state").alias("skipped_state"),
        n("rejected").alias("rejected"),
    )


def provider_spend_summary(invoices: DataFrame) -> DataFrame:
    """Invoices, total and paid value, first and last date per supplier and year."""
    return invoices.groupBy("location_id", "provider_id", F.year("date").alias("year")).agg(
        F.first("provider_name", ignorenulls=True).alias("provider_name"),
        F.count(F.lit(1)).alias("invoices"),
        F.sum("value").cast(MONEY).alias("total_value"),
        F.coalesce(F.sum(F.when(F.col("paid"), F.col("value"))), F.lit(0)).cast(MONEY).alias("paid_value"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    ).select(
        "location_id", "provider_id", "year", "provider_name", "invoices", "total_value", "paid_value",
        "first_date", "last_date",
    )


def monthly_invoice_totals(invoices: DataFrame) -> DataFrame:
    """Invoice count and value, paid count and value per organization and month."""
    return invoices.groupBy("location_id", F.trunc("date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("invoices"),
        F.sum("value").cast(MONEY).alias("total_value"),
        F.count(F.when(F.col("paid"), 1)).alias("paid_invoices"),
        F.coalesce(F.sum(F.when(F.col("paid"), F.col("value"))), F.lit(0)).cast(MONEY).alias("paid_value"),
    )


def top_providers(summary: DataFrame, top: int = 10) -> DataFrame:
    """Largest suppliers by invoiced value per organization and year."""
    w = Window.partitionBy("location_id", "year").orderBy(F.col("total_value").desc(), F.col("provider_id").asc())
    ranked = summary.where(F.col("provider_id").isNotNull()).withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= top).select(
        "location_id", "year", "rank", "provider_id", "invoices", "total_value"
    )


def payment_delay_stats(invoices: DataFrame) -> DataFrame:
    """Days from invoice to payment: count, mean, exact median, max, negatives.

    Delays are first counted per (organization, year, delay), so the median
    is found over distinct delays (a few thousand at most per group) rather
    than over every invoice: a group of any size never lands in one task.
    """
    paid = invoices.where(F.col("paid") & F.col("payment_date").isNotNull()).select(
        "location_id", F.year("date").alias("year"), F.datediff("payment_date", "date").alias("delay")
    )
    counts = paid.groupBy("location_id", "year", "delay").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("location_id", "year")
    running = counts.withColumn(
        "cum", F.sum("n").over(w.orderBy("delay").rowsBetween(Window.unboundedPreceding, 0))
    ).withColumn("total", F.sum("n").over(w))
    return running.groupBy("location_id", "year").agg(
        F.max("total").alias("paid_invoices"),
        (F.sum(F.col("delay") * F.col("n")) / F.max("total")).cast("double").alias("mean_days"),
        F.min(F.when(F.col("cum") * 2 >= F.col("total"), F.col("delay"))).cast("int").alias("median_days"),
        F.max("delay").cast("int").alias("max_days"),
        F.coalesce(F.sum(F.when(F.col("delay") < 0, F.col("n"))), F.lit(0)).cast("bigint").alias("negative"),
    )


def average_payment_period(invoices: DataFrame) -> DataFrame:
    """Value-weighted days to payment per organization and month, over invoices paid in it and those pending at its end.

    Each invoice counts once in the month it is dated and once in the month it
    is paid; running sums over the months give what is pending, so no invoice is
    repeated for the months it waits. Dates before 1900 are faults: such invoices
    are left out, and so are paid ones without a usable payment date.
    """
    start = F.lit("1900-01-01").cast("date")
    dated, paid = F.col("date"), F.col("payment_date")
    rows = invoices.where((dated >= start) & (~F.col("paid") | (paid >= start)))
    month, paid_month = F.trunc(dated, "MM"), F.when(F.col("paid"), F.trunc(paid, "MM"))
    value, day = F.col("value"), F.unix_date(dated)
    none = F.lit(0).cast("decimal(38,2)")

    def event(at: Column, paid_value: Column, paid_days: Column, open_value: Column, open_days: Column) -> Column:
        amounts = zip(("paid_value", "paid_sum", "opened", "opened_sum"), (paid_value, paid_days, open_value, open_days))
        return F.struct(at.alias("month"), *(a.cast("decimal(38,2)").alias(n) for n, a in amounts))

    waits = F.coalesce(paid_month > month, F.lit(True))  # pending at the end of the month it is dated
    opening = event(month, none, none, F.when(waits, value).otherwise(none), F.when(waits, value * day).otherwise(none))
    closing = event(paid_month, value, value * F.datediff(paid, dated), F.when(waits, -value).otherwise(none), F.when(waits, -value * day).otherwise(none))
    events = rows.select("location_id", F.explode(F.array_compact(F.array(opening, F.when(F.col("paid"), closing)))).alias("e")).select("location_id", "e.*")
    months = events.groupBy("location_id", "month").agg(*(F.sum(c).alias(c) for c in events.columns[2:]))
    so_far = Window.partitionBy("location_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)  # one row per month
    months = months.withColumns({"pending": F.sum("opened").over(so_far), "since": F.sum("opened_sum").over(so_far)})
    pending_sum = F.col("pending") * F.unix_date(F.last_day("month")) - F.col("since")

    def mean(total: Column, weight: Column) -> Column:
        return F.when(weight != 0, total.cast("double") / weight.cast("double"))

    return months.select(
        "location_id", "month",
        F.col("paid_value").cast(MONEY).alias("paid_value"), mean(F.col("paid_sum"), F.col("paid_value")).alias("paid_days"),
        F.col("pending").cast(MONEY).alias("pending_value"), mean(pending_sum, F.col("pending")).alias("pending_days"),
        mean(F.col("paid_sum") + pending_sum, F.col("paid_value") + F.col("pending")).alias("average_days"),
    )


def distinct_providers_approx(invoices: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct suppliers per organization and year."""
    return invoices.where(F.col("provider_id").isNotNull()).groupBy(
        "location_id", F.year("date").alias("year")
    ).agg(
        F.approx_count_distinct("provider_id", rsd).cast("double").alias("distinct_providers_estimate"),
        F.count(F.lit(1)).alias("invoices"),
    )


def invoice_value_quantiles_approx(invoices: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of value (error at most 1/accuracy)."""
    q = F.percentile_approx("value", [0.5, 0.9, 0.99], accuracy)
    return (
        invoices.groupBy("location_id", F.year("date").alias("year"))
        .agg(F.count(F.lit(1)).alias("invoices"), q.alias("q"))
        .select(
            "location_id", "year", "invoices",
            F.col("q")[0].cast(MONEY).alias("p50"),
            F.col("q")[1].cast(MONEY).alias("p90"),
            F.col("q")[2].cast(MONEY).alias("p99"),
        )
    )


def duplicate_invoice_rows(raw: DataFrame) -> DataFrame:
    """Groups of two or more identical raw rows per organization."""
    groups = raw.groupBy("organization_id", *RAW_COLUMNS).agg(
        F.min("row_id").alias("first_row_id"),
        F.count(F.lit(1)).alias("copies"),
        F.array_sort(F.collect_list("row_id")).alias("row_ids"),
    )
    return groups.where(F.col("copies") >= 2).select("first_row_id", "organization_id", "copies", "row_ids")


def supplier_register(invoices: DataFrame) -> DataFrame:
    """One row per supplier over all organizations, whatever the spelling of its name or the case of its tax id.

    An invoice without a tax id belongs to the supplier whose invoices carry its
    name, if that name goes with exactly one tax id; otherwise it belongs to a
    supplier without tax id of that name. Different tax ids are never joined.
    Invoices are first added up per spelling and organization, so no later step
    works on single invoices, however many a supplier has.
    """
    named = lambda c: F.when(F.col(c) != "", F.col(c))
    spellings = invoices.select(
        "location_id", "value", F.upper(named("provider_id")).alias("own_id"), named("provider_name").alias("name")
    ).groupBy("own_id", "name", "location_id").agg(F.count(F.lit(1)).alias("n"), F.sum("value").alias("total"))
    spellings = spellings.withColumn("upper_name", F.upper("name"))
    owners = spellings.where("own_id is not null and upper_name is not null").groupBy("upper_name").agg(
        F.min("own_id").alias("owner_id"), F.max("own_id").alias("other_id")
    ).where("owner_id = other_id").drop("other_id")
    filled = spellings.join(owners, "upper_name", "left").withColumn("tax_id", F.coalesce("own_id", "owner_id"))
    supplier = ["tax_id", "unidentified"]
    rows = filled.withColumn("unidentified", F.when(F.col("tax_id").isNull(), F.col("upper_name")))
    uses = F.sum("n").over(Window.partitionBy(*supplier, "name"))
    most_used = F.min(F.when(F.col("name").isNotNull(), F.struct((-F.col("uses")).alias("uses"), "name")))
    return rows.withColumn("uses", uses).groupBy(*supplier).agg(
        most_used.getField("name").alias("name"),
        F.count_distinct("upper_name").alias("names"),
        F.count_distinct("location_id").alias("organizations"),
        F.sum("n").alias("invoices"),
        F.coalesce(F.sum(F.when(F.col("own_id").isNull() & F.col("tax_id").isNotNull(), F.col("n"))), F.lit(0)).alias("filled_invoices"),
        F.sum("total").cast(MONEY).alias("total_value"),
    ).drop("unidentified")
