"""Invoice cleaning on made-up invoice rows (suppliers, tax ids and amounts are invented)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from civicledger.operators import invoices as inv

RAW_SCHEMA = (
    "row_id bigint, organization_id string, DATA_FRA string, DATA_PAGAMENT string, ESTAT_FRA string, "
    "IMPORT string, NIF_PROV string, NOM_PROV string, CONCEPTE_FRA string"
)


def raw_rows(spark):
    rows = [
        (1, "A", "05-MARÇ -2024", "10-ABR.-2024", "Pagada", "100,50", "B00000001", " Proveïdor U ", "Obra"),
        (2, "A", "7-AUG-2024", None, "Registrada", "10", "00000001R", "Persona", "Servei"),
        (3, "A", "7-AG.-2024", "8-AG.-2024", "PAGADA", "1.234,56", " B00000001", "Proveïdor U", "Obra"),
        (4, "A", "1-GEN.-2024", None, "Registrada", "5", None, "Sense nif", "x"),
        (5, "A", "31-FEBR.-2024", None, "Pagada", "5", "B1", "x", "x"),
        (6, "A", "1-gen.-2024", None, "Pagada", "5", "B1", "x", "x"),
        (7, "A", "1-GEN.-2024", None, "Proposta pagament", "5", "B1", "x", "x"),
        (8, "A", "1-GEN.-2024", None, None, None, "B1", "x", "x"),
        (9, "B", "1-GEN.-2024", None, "Registrada", "5", "B1", "x", "x"),
        (10, "B", "1-GEN.-2024", None, "Registrada", "5", "B1", "x", "x"),
        (11, "B", "2-GEN.-0024", None, "Registrada", "5", "B1", "x", "x"),
    ]
    return spark.createDataFrame(rows, RAW_SCHEMA)


def places(spark):
    return spark.createDataFrame([("A", 1, 2, 3)], "organization_id string, ine_code int, province_id int, autonomy_id int")


def test_cleaning_rules(spark):
    out = {r.row_id: r for r in inv.clean_invoices(raw_rows(spark), places(spark)).collect()}
    assert sorted(out) == [1, 2, 3, 4, 9, 10, 11]
    assert out[1].date == dt.date(2024, 3, 5) and out[1].paid and not out[1].freelance
    assert out[1].value == Decimal("100.50") and out[1].provider_name == "Proveïdor U"
    assert out[2].date == dt.date(2024, 8, 7) and not out[2].paid and out[2].freelance
    assert out[3].paid and out[3].freelance and out[3].provider_id == "B00000001"
    assert out[3].value == Decimal("1.23")
    assert out[4].freelance
    assert out[1].province_id == "2" and out[1].autonomous_region_id == "3"
    assert out[9].province_id is None
    assert out[9].invoice_id != out[10].invoice_id
    assert len({r.invoice_id for r in out.values()}) == len(out)


def test_invoice_ids_are_stable_and_independent_of_partitioning(spark):
    raw = raw_rows(spark)
    a = {r.row_id: r.invoice_id for r in inv.clean_invoices(raw.repartition(1), places(spark)).collect()}
    b = {r.row_id: r.invoice_id for r in inv.clean_invoices(raw.repartition(5), places(spark)).collect()}
    assert a == b


def test_rejects_and_report_reconcile(spark):
    raw = raw_rows(spark)
    reasons = {(r.row_id, r.reason) for r in inv.invoice_rejects(raw).collect()}
    assert {(5, "bad_date"), (6, "bad_date"), (7, "skipped_state"), (8, "null_state"), (8, "null_amount"),
            (3, "partial_amount"), (11, "early_year")} <= reasons
    report = {r.organization_id: r for r in inv.load_report(raw).collect()}
    a = report["A"]
    assert (a.rows_read, a.transformed, a.skipped_date, a.skipped_state, a.rejected) == (8, 4, 2, 1, 1)
    for r in report.values():
        assert r.rows_read == r.transformed + r.skipped_date + r.skipped_state + r.rejected


def test_duplicates_and_delay_median(spark):
    raw = raw_rows(spark)
    dups = [(r.first_row_id, r.copies, list(r.row_ids)) for r in inv.duplicate_invoice_rows(raw).collect()]
    assert dups == [(9, 2, [9, 10])]
    stats = {(r.location_id, r.year): r for r in inv.payment_delay_stats(inv.clean_invoices(raw, places(spark))).collect()}
    s = stats[("A", 2024)]
    assert s.paid_invoices == 2 and s.median_days == 1 and s.max_days == 36 and s.negative == 0


def test_identical_row_ordinals_across_chunks(spark):
    import random

    rnd = random.Random(11)
    ids = rnd.sample(range(0, 200), 80)
    rows = [(i, rnd.choice(["hot", "hot", "hot", "b", "c"])) for i in ids]
    df = spark.createDataFrame(rows, "row_id bigint, content_key string")
    got = {r.row_id: r.ordinal for r in inv.identical_row_ordinals(df, chunk_size=7).collect()}
    expected = {}
    for key in {k for _, k in rows}:
        for pos, rid in enumerate(sorted(i for i, k in rows if k == key), start=1):
            expected[rid] = pos
    assert got == expected


def test_supplier_register_joins_spellings_and_fills_tax_ids(spark):
    # Made-up suppliers.
    rows = [
        ("A", "b1", "Obres U", 1), ("B", "B1", "OBRES U", 2), ("B", "B1", "Obres U", 4), ("C", None, "obres u", 8),
        ("A", "B2", "Comuna", 1), ("A", "B3", "Comuna", 1), ("A", "", "Comuna", 16), ("B", None, "comuna", 16),
        ("A", None, None, 5), ("B", "", "", 6), ("A", "B4", None, 7),
    ]
    facts = spark.createDataFrame(rows, "location_id string, provider_id string, provider_name string, value int")
    got = {tuple(r)[:2]: tuple(r)[2:6] + (int(r.total_value),) for r in inv.supplier_register(facts).collect()}
    assert got == {
        ("B1", "Obres U"): (1, 3, 4, 1, 15),
        ("B2", "Comuna"): (1, 1, 1, 0, 1),
        ("B3", "Comuna"): (1, 1, 1, 0, 1),
        (None, "Comuna"): (1, 2, 2, 0, 32),
        (None, None): (0, 2, 2, 0, 11),
        ("B4", None): (0, 1, 1, 0, 7),
    }
