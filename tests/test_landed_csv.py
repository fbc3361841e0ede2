"""Landed CSV lines: decoding, quoting rules, header binding and quote repair (made-up files)."""

from __future__ import annotations

from pyspark.sql import functions as F

from civicledger.sources import landed_csv as lc


def lines(spark, files):
    rows = [
        (name, i + 1, bytearray(text.encode("latin-1")))
        for name, texts in files.items()
        for i, text in enumerate(texts)
    ]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, raw binary")


def test_parse_rules_and_problems(spark):
    files = {
        "costos_1_2019.csv": ["A,B,C", 'x,"1,5",z', 'x,"a ""q"" b",', "x,y", 'x,"open,y', 'àé,ç,"ñ"'],
        "deute_total_1.csv": ["A,,A", "1,2,3"],
    }
    parsed = lc.parsed(lc.decoded(lines(spark, files)))
    fields = {(r.file_name, r.line_no): (list(r.fields) if r.fields is not None else None) for r in parsed.collect()}
    assert fields[("costos_1_2019.csv", 2)] == ["x", "1,5", "z"]
    assert fields[("costos_1_2019.csv", 3)] == ["x", 'a "q" b', None]
    assert fields[("costos_1_2019.csv", 5)] is None
    assert fields[("costos_1_2019.csv", 6)] == ["àé", "ç", "ñ"]
    problems = {(r.file_name, r.line_no, r.reason, r.fields, r.expected) for r in lc.format_problems(parsed).collect()}
    assert problems == {
        ("costos_1_2019.csv", 4, "field_count", 2, 3),
        ("costos_1_2019.csv", 5, "quote", None, 3),
        ("deute_total_1.csv", 1, "header", 3, 3),
    }


def test_bind_columns_by_header_name(spark):
    files = {
        "costos_1_2019.csv": ["B,A", "b1,a1", "short"],
        "costos_1_2022.csv": ["A,B,C", "a2,b2,c2"],
    }
    parsed = lc.parsed(lc.decoded(lines(spark, files)))
    rows, rejects = lc.bind_columns(parsed, ["A", "B", "C"])
    got = sorted((r.file_name, r.A, r.B, r.C) for r in rows.collect())
    assert got == [("costos_1_2019.csv", "a1", "b1", None), ("costos_1_2022.csv", "a2", "b2", "c2")]
    assert [(r.line_no, r.reason) for r in rejects.collect()] == [(3, "field_count")]


def test_quote_repair_makes_lines_parse(spark):
    df = spark.createDataFrame([('1,Pla "Yes, we rent" 2,3',), ('"Ciutat Amable",x',)], "text string")
    phrases = ["Yes, we rent", "Ciutat Amable"]
    fixed = [r[0] for r in df.select(lc.repair_quotes(F.col("text"), phrases)).collect()]
    assert fixed == ["1,Pla Yes, we rent 2,3", "Ciutat Amable,x"]


def test_unit_costs_sum_activities_and_divide(spark):
    from decimal import Decimal

    from civicledger.plans.file_jobs import unit_costs

    # Made-up cost lines of one service with two activities, and one without units.
    rows = [
        ("1", "2020", "S1", "Servei u", "100,00", "20,50", "10,00", "10"),
        ("1", "2020", "S1", "Servei u", "50,00", None, "0,50", "5"),
        ("1", "2020", "S2", "Servei dos", "7,00", "1,00", "0", None),
    ]
    df = spark.createDataFrame(
        rows,
        "organization_id string, ANY string, CODI_SERVEI string, SERVEI string, COST_DIRECTE string, "
        "COST_INDIRECTE string, INGRESSOS string, UNITATS string",
    )
    got = {r.service_code: r for r in unit_costs(df).collect()}
    s1 = got["S1"]
    assert (s1.activities, s1.direct_cost, s1.indirect_cost, s1.income, s1.units) == (
        2, Decimal("150.00"), Decimal("20.50"), Decimal("10.50"), 15)
    assert s1.net_cost == Decimal("160.00") and s1.cost_per_unit == Decimal("10.67")
    assert got["S2"].cost_per_unit is None and got["S2"].net_cost == Decimal("8.00")
