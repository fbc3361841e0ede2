"""Budget lines on a small hand-written ledger, checked line by line."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from civicledger.lookups import LABEL_COLUMNS
from civicledger.operators import budget_lines as bl
from civicledger.operators import ledger as lg

LEDGER_COLUMNS = [
    "line_id", "organization_id", "file_year", "TIPPARTIDA", "ANYACUM", "DESACUM", *LABEL_COLUMNS,
    "IMPASSIG_V3", "IMPASSIG_V4", "IMPORTPRJPARDEFIN", "IMPORTPARDEFIN", "IMPORTPRJPARTOTAL", "IMPORTPARTOTAL",
]
SCHEMA = ", ".join(
    f"{c} {'bigint' if c == 'line_id' else 'int' if c == 'file_year' else 'string'}" for c in LEDGER_COLUMNS
)


def ledger_row(line_id, side, grp, prog, sub, prj, cap, eco2, eco3, eco, fun1, fun2, fun, v4, **extra):
    row = dict.fromkeys(LEDGER_COLUMNS)
    row.update(
        line_id=line_id, organization_id="800001", file_year=2024, TIPPARTIDA=side, PARCLSFUN_GRP=grp,
        PROGRAMA=prog, SUBPROGRAMA=sub, PRJNOM=prj, PARCAPITOL=cap, PARCLSECO_2D=eco2, PARCLSECO_3D=eco3,
        PARCLSECO=eco, PARCLSFUN_1D=fun1, PARCLSFUN_2D=fun2, PARCLSFUN=fun, IMPASSIG_V4=v4,
    )
    row.update(extra)
    return tuple(row[c] for c in LEDGER_COLUMNS)


@pytest.fixture()
def worked(spark):
    rows = [
        ledger_row(1, "Despeses", "Cultura", "3301-Arts", "33011-Teatre", "3301101-001-Festival", "2-Béns",
                   "22-Material", "226-Diverses", "22609-Actes", "3-Preferents", "33-Cultura", "33400-Promoció",
                   "100,50"),
        ledger_row(2, "Despeses", "Cultura", "3301-Arts", "33012-Música", "3301201-001-Concerts", "1-Personal",
                   "12-Funcionaris", "120-Bàsiques", "12000-Sous", "3-Preferents", "33-Cultura",
                   "33400-Promoció", "200,00"),
        ledger_row(3, "Ingressos", "Ingressos genèrics", "I003-Genèrics", "I0031-Genèrics", None, "1-Impostos",
                   "11-Capital", None, None, None, None, None, "50,25"),
        ledger_row(4, "Despeses", "Esport", "3401-Pistes", None, None, "6-Inversions", None, None, None, None,
                   None, None, None),
    ]
    ledger = spark.createDataFrame(rows, SCHEMA)
    population = spark.createDataFrame([("800001", 2024, 40)], "organization_id string, year int, population bigint")
    places = spark.createDataFrame(
        [("800001", 1, 2, 3)], "organization_id string, ine_code int, province_id int, autonomy_id int"
    )
    amounts = lg.label_amounts(ledger, with_group=True)
    lines = bl.stored_lines(bl.all_lines(amounts), population, places)
    return [r.asDict() for r in lines.collect()]


def test_worked_ledger_gives_33_lines(worked):
    assert len(worked) == 33
    by_type = {}
    for r in worked:
        by_type[r["type"]] = by_type.get(r["type"], 0) + 1
    assert by_type == {"custom": 7, "economic": 7, "functional": 2, "economic-custom": 11, "economic-functional": 6}


def test_worked_ledger_tree_lines(worked):
    got = {
        (r["type"], r["kind"], r["code"]): (r["level"], r["parent_code"], r["amount"], r["amount_per_inhabitant"])
        for r in worked
        if r["type"] in ("custom", "economic", "functional")
    }
    D = Decimal
    expected = {
        ("custom", "expense", "8"): (1, None, D("300.50"), D("7.51")),
        ("custom", "expense", "3301"): (2, "8", D("300.50"), D("7.51")),
        ("custom", "expense", "33011"): (3, "3301", D("100.50"), D("2.51")),
        ("custom", "expense", "33012"): (3, "3301", D("200.00"), D("5.00")),
        ("custom", "income", "16"): (1, None, D("50.25"), D("1.26")),
        ("custom", "income", "I003"): (2, "16", D("50.25"), D("1.26")),
        ("custom", "income", "I0031"): (3, "I003", D("50.25"), D("1.26")),
        ("economic", "expense", "1"): (1, "", D("200.00"), D("5.00")),
        ("economic", "expense", "12"): (2, "1", D("200.00"), D("5.00")),
        ("economic", "expense", "120"): (3, "12", D("200.00"), D("5.00")),
        ("economic", "expense", "2"): (1, "", D("100.50"), D("2.51")),
        ("economic", "expense", "22"): (2, "2", D("100.50"), D("2.51")),
        ("economic", "expense", "226"): (3, "22", D("100.50"), D("2.51")),
        ("economic", "income", "1"): (1, "", D("50.25"), D("1.26")),
        ("functional", "expense", "3"): (1, "", D("300.50"), D("7.51")),
        ("functional", "expense", "33"): (2, "3", D("300.50"), D("7.51")),
    }
    assert got == expected
    assert all(r["population"] == 40 and r["ine_code"] == 1 for r in worked)


def test_planned_population_falls_back_one_year(spark):
    pop = spark.createDataFrame(
        [("a", 2023, 10), ("a", 2023, 10), ("b", 2024, 5)], "organization_id string, year int, population bigint"
    )
    rows = {
        (r.organization_id, r.year, r.phase): r.population
        for r in bl.phase_population(pop).collect()
    }
    assert rows[("a", 2024, "planned")] == 10
    assert ("a", 2024, "executed") not in rows
    assert rows[("a", 2023, "executed")] == 10
    assert rows[("b", 2024, "planned")] == 5 and rows[("b", 2025, "planned")] == 5


def test_lone_codes_follow_prefix_rule_against_brute_force(spark):
    import itertools
    import random

    rnd = random.Random(7)
    alphabet = ["", "1", "2", "11", "12", "21", "111", "112", "121", "1111", "11111", "2111"]
    cases = []
    for case in range(40):
        codes = rnd.sample(alphabet, rnd.randint(1, 7))
        for c in codes:
            cases.append((str(case), c, Decimal(rnd.choice(["0", "1.5", "2"]))))
    df = spark.createDataFrame(cases, "organization_id string, code string, amount decimal(18,2)").select(
        "organization_id", F.lit(2024).alias("year"), F.lit("planned").alias("phase"),
        F.lit("expense").alias("kind"), F.lit("economic").alias("area"), "code", "amount",
    )
    got = {(r.organization_id, r.code) for r in bl.prefix_lines(df, "economic").collect()}
    expected = set()
    for org, group in itertools.groupby(sorted(cases), key=lambda x: x[0]):
        group = list(group)
        codes = {c for _, c, _ in group}
        for _, c, amount in group:
            if len(c) > 3 or amount == 0:
                continue
            p = c[:-1]
            if any(s != c and s != p and s.startswith(p) for s in codes):
                expected.add((org, c))
    assert got == expected


def test_codes_of_labels_with_space_around_them(spark):
    expected = {" 12-3-x \n": "12-3", "12-a\nb": "", "1--": "1", "7-": "", " Esport\t": "12", "x 1-a": "", "\x0bI-b\x00": "I"}
    labels = spark.createDataFrame([(label,) for label in expected], "label string")
    assert {r.label: r.code for r in lg.with_label_code(labels).collect()} == expected
