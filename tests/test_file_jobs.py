"""Debt changes, deliveries of files and the finance profile, on rows made up for the tests."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from civicledger.plans.file_jobs import debt_changes, load_cost_files, strict_amount
from civicledger.plans.profile_jobs import finance_profile
from civicledger.session import new_folder
from civicledger.sources import sinks
from civicledger.sources.deliveries import read_deliveries


def test_strict_amounts(spark):
    texts = {
        "1.234,565": "1234.57", " -1.234 ": "-1234", "12,3": "12.3", "0,00499999999999": "0", "-0,005": "-0.01", "1234567,1": "1234567.1",
        "1.23,4": None, "1,234.5": None, "": None, "1e3": None, "+1": None, "12.3456": None, None: None, ",5": None, "1,": None,
    }
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", strict_amount(F.col("t")).alias("a")).collect()
    assert {r.t: r.a for r in rows} == {t: a and Decimal(a) for t, a in texts.items()}


def test_debt_changes_respect_gaps_and_repeated_years(spark):
    rows = [
        ("a", 2, "2019", "10", "1,5"), ("a", 3, " 2020", "12,5", None), ("a", 5, "2022", "7", "2"), ("a", 4, "2022", "9", "2"),
        ("a", 6, "2023", "n/d", "2,5"), ("a", 7, "23", "1", "1"), ("b", 2, "2020", "1", "1"), ("a", 8, None, "1", "1"),
    ]
    table = spark.createDataFrame(rows, "organization_id string, line_no long, ANY string, DEUTE_VIU string, RATI string")
    found = {(r[0], r[1]): tuple(None if v is None else float(v) for v in r[2:]) for r in debt_changes(table).collect()}
    assert found == {
        ("a", 2019): (10, None, None, 1.5, None, None), ("a", 2020): (12.5, 10, 2.5, None, 1.5, None),
        ("a", 2022): (7, None, None, 2, None, None), ("a", 2023): (None, 7, None, 2.5, 2, 0.5), ("b", 2020): (1, None, None, 1, None, None),
    }


def cost_lines(spark, files):
    rows = [(name, i + 1, line.encode()) for name, lines in files.items() for i, line in enumerate(["ANY,SERVEI", *lines])]
    return spark.createDataFrame(rows, "file_name string, line_no long, raw binary")


def test_deliveries_load_no_content_twice(spark, monkeypatch):
    store = new_folder(spark, "deliveries-test")
    load = lambda files: {r.file_name: (r.action, r.file_rows, r.table_rows) for r in load_cost_files(cost_lines(spark, files), store).collect()}
    services = lambda: sorted(r.SERVEI for r in read_deliveries(spark, store).collect())
    first = {"costos_1_2020.csv": ["2020,a", "2020,b"], "costos_1_2021.csv": ["2021,c"]}
    assert load(first) == {"costos_1_2020.csv": ("append", 2, 3), "costos_1_2021.csv": ("append", 1, 3)}
    assert load(first) == {"costos_1_2020.csv": ("skip", 2, 3), "costos_1_2021.csv": ("skip", 1, 3)}
    second = {"costos_1_2021.csv": ["2021,c", "2021,d,too many", "2021,e"], "costos_2_2021.csv": []}

    def stopped(df, path):
        if path.endswith("/files"):
            raise RuntimeError("stopped")
        return written(df, path)

    written = sinks.write_snapshot
    with monkeypatch.context() as m, pytest.raises(RuntimeError):
        m.setattr(sinks, "write_snapshot", stopped)
        load(second)
    assert services() == ["a", "b", "c"]
    assert load(second) == {"costos_1_2021.csv": ("replace", 2, 4), "costos_2_2021.csv": ("append", 0, 4)}
    assert services() == ["a", "b", "c", "e"]
    assert load({"costos_1_2021.csv": ["2021,c"]}) == {"costos_1_2021.csv": ("replace", 1, 3)}
    assert services() == ["a", "b", "c"]


def test_finance_profile(spark):
    budgets = spark.createDataFrame(
        [("a", 2020, "planned", "expense", 10), ("a", 2020, "executed", "expense", 8), ("a", 2020, "executed", "income", 9), ("b", 2020, "updated", "income", 5)],
        "organization_id string, year int, phase string, kind string, total_amount long",
    )
    invoices = spark.createDataFrame(
        [("a", date(2020, 1, 2), True, 4), ("a", date(2020, 5, 2), False, 3), ("a", date(1820, 1, 2), True, 4), ("c", date(2021, 1, 1), True, 1)],
        "location_id string, date date, paid boolean, value long",
    )
    debts = spark.createDataFrame([("a", 2020, 100), ("d", 2020, 1)], "organization_id string, year int, debt long")
    population = spark.createDataFrame([("a", 2020, 3), ("a", 2020, 3), ("d", 2020, 0)], "organization_id string, year int, population long")
    places = spark.createDataFrame([("a", "Vila")], "organization_id string, place_name string")
    found = {tuple(r)[:2]: tuple(v if v is None or isinstance(v, str) else float(v) for v in r[2:]) for r in finance_profile(budgets, invoices, debts, population, places).collect()}
    assert found == {
        ("a", 2020): ("Vila", 3, 10, 8, 9, 1, 7, 3, 100, 33.33), ("b", 2020): (None,) * 10,
        ("c", 2021): (None, None, None, None, None, None, 1, 0, None, None), ("d", 2020): (None, 0, None, None, None, None, None, None, 1, None),
    }
