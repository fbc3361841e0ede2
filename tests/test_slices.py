"""Slices of a stored table are replaced without a folder for each and without touching the others."""

from __future__ import annotations

import os

import pytest

from civicledger.sources import slices

KEYS = ["org", "year"]


def _rows(spark, path, schema, within=None):
    return sorted(tuple(r) for r in slices.read_slices(spark, path, schema, KEYS, within).collect())


def test_columns_of_rows_may_have_any_name(spark, tmp_path):
    rows = spark.createDataFrame([("a", 2024, 1, 2)], "org string, year int, change int, bucket int")
    for _ in range(2):
        slices.replace_slices(rows, str(tmp_path / "lines"), KEYS, rows.select(*KEYS))
        assert _rows(spark, str(tmp_path / "lines"), rows.schema, rows) == [("a", 2024, 1, 2)]


def _files(path):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(path) for f in names}


def test_slices_are_replaced_cleared_and_kept(spark, tmp_path):
    path = str(tmp_path / "lines")
    old = spark.range(3000).selectExpr("concat('0', id % 600) org", "cast(2020 + id % 5 as int) year", "id v")
    assert _rows(spark, path, old.schema) == []
    slices.replace_slices(old, path, KEYS, old.select(*KEYS))
    assert len([f for f in _files(path) if f.endswith(".parquet")]) < 100, "files must not grow with the number of slices"
    before = _files(path)
    new = spark.createDataFrame([("01", 2021, -1), ("new", 2021, -2)], old.schema)
    gone = spark.createDataFrame([("02", 2022), ("01", 2021), ("none", 1), (None, 2020)], "org string, year long")
    for _ in range(2):
        slices.replace_slices(new, path, KEYS, gone)
        kept = [tuple(r) for r in old.collect() if (r.org, r.year) not in (("01", 2021), ("02", 2022))]
        assert _rows(spark, path, old.schema) == sorted([*kept, ("01", 2021, -1), ("new", 2021, -2)])
    assert before.items() <= _files(path).items(), "stored files stay as they are"
    some = spark.createDataFrame([("01",), ("02",), ("03",)], "org string")
    assert {r[0] for r in _rows(spark, path, old.schema, some)} == {"01", "03"}
    slices.replace_slices(old.limit(0), path, KEYS, old.select(*KEYS).union(new.select(*KEYS)))
    assert _rows(spark, path, old.schema) == []


def test_refused_rows_leave_the_table_alone(spark, tmp_path):
    path = str(tmp_path / "lines")
    old = spark.createDataFrame([("a", 2024, 1)], "org string, year int, v int")
    slices.replace_slices(old, path, KEYS, old.select(*KEYS))

    def refuse(rows):
        raise ValueError(f"{rows.count()} rows refused")

    with pytest.raises(ValueError, match="null slice key"):
        slices.replace_slices(spark.createDataFrame([(None, 2024, 5)], old.schema), path, KEYS, old.select(*KEYS))
    with pytest.raises(ValueError, match="1 rows refused"):
        slices.replace_slices(old.selectExpr("org", "year", "7 v"), path, KEYS, old.select(*KEYS), validate=refuse)
    assert _rows(spark, path, old.schema) == [("a", 2024, 1)]
    old.write.partitionBy(*KEYS).parquet(str(tmp_path / "folders"))
    with pytest.raises(ValueError, match="another layout"):
        slices.read_slices(spark, str(tmp_path / "folders"), old.schema, KEYS)
