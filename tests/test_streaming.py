"""Streaming jobs give the batch result whatever the batch sizes, and survive a restart."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from civicledger.operators import invoices as inv
from civicledger.plans import budget_jobs as bj
from civicledger.session import cut_lineage, read_table
from civicledger.streaming.invoice_ingest import ingest_invoices
from civicledger.streaming.ledger_corrections import OUTPUT_COLUMNS, REPORTS, follow_ledger, stored_report


def _land(df, folder, order_col, pieces, start=0):
    """Write rows as `pieces` landings in `order_col` order, one single-file folder each."""
    bounds = df.approxQuantile(order_col, [i / pieces for i in range(1, pieces)], 0.0) if pieces > 1 else []
    lows = [None, *bounds]
    highs = [*bounds, None]
    for i, (lo, hi) in enumerate(zip(lows, highs)):
        part = df
        if lo is not None:
            part = part.where(F.col(order_col) > lo)
        if hi is not None:
            part = part.where(F.col(order_col) <= hi)
        part.coalesce(1).write.parquet(os.path.join(folder, f"landing_{start + i:03d}"))


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_late_ledger_rows_give_batch_lines(spark, tiny_dir):
    work = tempfile.mkdtemp()
    landing = os.path.join(work, "landing")
    os.makedirs(landing)
    ledger = spark.read.parquet(os.path.join(tiny_dir, "ledger_rows.parquet"))
    population = read_table(spark, tiny_dir, "population")
    places = read_table(spark, tiny_dir, "places")
    first = ledger.where(F.col("line_id") % 7 != 3)
    late = ledger.where(F.col("line_id") % 7 == 3)
    _land(first, landing, "line_id", 3)
    source = os.path.join(landing, "*", "*.parquet")
    store = os.path.join(work, "store")
    follow_ledger(spark, source, population, places, store, max_files_per_trigger=1)
    # Late rows for any organization and year land after the first run (a restart).
    _land(late, landing, "line_id", 1, start=100)
    got = follow_ledger(spark, source, population, places, store, max_files_per_trigger=1)
    expected = bj.lines_from_ledger(ledger, population, places).select(*OUTPUT_COLUMNS)
    assert _rows(got, OUTPUT_COLUMNS) == _rows(expected, OUTPUT_COLUMNS)
    again = follow_ledger(spark, source, population, places, store, max_files_per_trigger=1)
    assert _rows(again, OUTPUT_COLUMNS) == _rows(expected, OUTPUT_COLUMNS)


def test_reports_follow_every_batch(spark, tiny_dir):
    work = tempfile.mkdtemp()
    landing = os.path.join(work, "landing")
    os.makedirs(landing)
    every = spark.read.parquet(os.path.join(tiny_dir, "ledger_rows.parquet"))
    some = [r.organization_id for r in every.select("organization_id").distinct().sort("organization_id").limit(3).collect()]
    ledger = every.where(F.col("organization_id").isin(some))
    population, places = read_table(spark, tiny_dir, "population"), read_table(spark, tiny_dir, "places")
    # The second batch corrects a single year, whose changes show in the bubbles of the next one.
    late = (F.col("file_year") == 2022) & (F.col("line_id") % 2 == 0)
    landed = ledger.where(~late)
    for number, batch in enumerate([landed, ledger.where(late)]):
        batch.coalesce(1).write.parquet(os.path.join(landing, f"landing_{number}"))
        store = os.path.join(work, "store")
        follow_ledger(spark, os.path.join(landing, "*", "*.parquet"), population, places, store, with_reports=True)
        lines = cut_lineage(bj.lines_from_ledger(ledger if number else landed, population, places))
        for name, report in REPORTS.items():
            expected = report(lines)
            assert _row_texts(stored_report(spark, store, name), expected.columns) == _row_texts(expected, expected.columns)


def test_a_batch_writes_few_files_for_many_organizations(spark, tiny_dir, tmp_path):
    ledger = spark.read.parquet(os.path.join(tiny_dir, "ledger_rows.parquet")).limit(40)
    many = ledger.crossJoin(spark.range(20).withColumnRenamed("id", "n"))
    many = many.withColumns({"organization_id": F.concat("organization_id", F.lit("-"), "n"), "line_id": F.col("line_id") * 20 + F.col("n")}).drop("n")
    many.coalesce(1).write.parquet(str(tmp_path / "landing"))
    organizations = many.select("organization_id", F.col("file_year").alias("year")).distinct()
    population = organizations.withColumn("population", F.lit(100).cast("long"))
    places = read_table(spark, tiny_dir, "places")
    store = str(tmp_path / "store")
    found = follow_ledger(spark, str(tmp_path / "landing" / "*.parquet"), population, places, store, with_reports=True)
    assert found.select("organization_id").distinct().count() >= 20
    for table in ("chapter_totals", "budget_lines", "totals", "bubbles", "annual"):
        folders = [d for d, _, names in os.walk(os.path.join(store, table)) if any(n.endswith(".parquet") for n in names)]
        assert not [d for d in folders if "organization_id=" in d or "year=" in d], "folders must not follow organizations and years"


def _row_texts(df, columns):
    return sorted(map(repr, (tuple(r) for r in df.select(*columns).collect())))


def test_invoice_stream_matches_batch_ids(spark, tiny_dir):
    work = tempfile.mkdtemp()
    landing = os.path.join(work, "landing")
    os.makedirs(landing)
    raw = spark.read.parquet(os.path.join(tiny_dir, "invoice_rows.parquet"))
    # A copy of an existing row that lands last, with a smaller row id than its twin.
    twin = raw.orderBy("row_id").limit(1).withColumn("row_id", F.lit(-1).cast("bigint")).withColumn(
        "landed_at", F.lit("2099-01-01 00:00:00").cast("timestamp_ntz")
    )
    rows = raw.unionByName(twin).withColumn("landed_key", F.unix_micros(F.col("landed_at").cast("timestamp")))
    _land(rows, landing, "landed_key", 4)
    places = read_table(spark, tiny_dir, "places")
    source = os.path.join(landing, "*", "*.parquet")
    got = ingest_invoices(spark, source, places, os.path.join(work, "store"), max_files_per_trigger=1, buckets=8)
    expected = inv.clean_invoices(rows, places)
    assert _rows(got, inv.INVOICE_COLUMNS) == _rows(expected, inv.INVOICE_COLUMNS)
