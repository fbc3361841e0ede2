"""Text, amount and date expressions on small hand-written values."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from civicledger.functions.amounts import is_partial_amount, parse_amount, per_inhabitant
from civicledger.functions.dates import day_first_date, flexible_date, month_token_date
from civicledger.functions.text import is_blank, slug, strip


def one_column(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_strip_and_blank(spark):
    values = ["  a b \t", "\n", None, "x", "\u000bz\u0000"]
    assert one_column(spark, values, strip) == ["a b", "", None, "x", "z"]
    assert one_column(spark, values, is_blank) == [False, True, True, False, False]


def test_amounts_follow_the_leading_number_rule(spark):
    values = ["100,50", "1.234,56", "n/d", "-5", "", None, "2,345", "-2,345", "12abc", ",5"]
    got = one_column(spark, values, parse_amount)
    D = Decimal
    assert got == [D("100.50"), D("1.23"), D("0.00"), D("-5.00"), D("0.00"), None, D("2.35"), D("-2.35"),
                   D("12.00"), D("0.50")]
    partial = one_column(spark, values, is_partial_amount)
    assert partial == [False, True, True, False, True, False, False, False, True, False]


def test_per_inhabitant_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame(
        [(Decimal("1.00"), 8), (Decimal("-1.00"), 8), (Decimal("300.50"), 40), (Decimal("5.00"), None)],
        "a decimal(18,2), p bigint",
    )
    got = [r[0] for r in df.select(per_inhabitant(F.col("a"), F.col("p"))).collect()]
    assert got == [Decimal("0.13"), Decimal("-0.13"), Decimal("7.51"), None]


def test_month_token_dates(spark):
    values = ["05-MARÇ -2024", "7-AUG-2024", "7-AG.-2024", "1-GEN.-2024", "31-FEBR.-2024", "1-gen.-2024",
              "2024-03-05", "", None, "3-DES.-24", "29-FEB-2024"]
    got = one_column(spark, values, month_token_date)
    assert got == [dt.date(2024, 3, 5), dt.date(2024, 8, 7), dt.date(2024, 8, 7), dt.date(2024, 1, 1), None, None,
                   None, None, None, dt.date(24, 12, 3), dt.date(2024, 2, 29)]


def test_day_first_and_flexible_dates(spark):
    values = ["02/03/2024", "2/3/2024", "31/02/2024", "2024-03-05", "5-3-2024", "junk", None, " 1/1/2020 "]
    assert one_column(spark, values, day_first_date) == [
        dt.date(2024, 3, 2), dt.date(2024, 3, 2), None, None, None, None, None, dt.date(2020, 1, 1)]
    assert one_column(spark, values, flexible_date) == [
        dt.date(2024, 3, 2), dt.date(2024, 3, 2), None, dt.date(2024, 3, 5), dt.date(2024, 3, 5), None, None,
        dt.date(2020, 1, 1)]


def test_slug(spark):
    values = ["EIX-2", "Línia d'acció_1", "  Ça va -- bé ", None]
    assert one_column(spark, values, slug) == ["eix-2", "linia-d-accio_1", "ca-va-be", None]
