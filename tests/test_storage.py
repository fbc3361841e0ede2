"""Slice replacement, snapshots and merges: reruns change nothing, untouched slices stay."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from civicledger.operators.merge import upsert
from civicledger.plans.budget_jobs import merge_yearly_names
from civicledger.sources import buckets, sinks

SCHEMA = "org string, year int, phase string, v int"


def _read(spark, path):
    return sorted(tuple(r) for r in sinks.read_stored(spark, path, spark.createDataFrame([], SCHEMA).schema).select(
        "org", "year", "phase", "v").collect())


def test_replace_slices_clears_empty_and_keeps_others(spark):
    path = os.path.join(tempfile.mkdtemp(dir=os.environ.get("TMPDIR", "/tmp")), "lines")
    keys = ["org", "year", "phase"]
    old = spark.createDataFrame(
        [("a", 2024, "planned", 1), ("a", 2025, "planned", 2), ("b", 2025, "planned", 3), ("b", 2025, "planned", 4)],
        SCHEMA,
    )
    old.write.partitionBy(*keys).parquet(path)
    new = spark.createDataFrame([("b", 2025, "planned", 9)], SCHEMA)
    slices = spark.createDataFrame([("a", 2025, "planned"), ("b", 2025, "planned")], "org string, year int, phase string")
    sinks.replace_slices(new, path, keys, slices)
    expected = [("a", 2024, "planned", 1), ("b", 2025, "planned", 9)]
    assert _read(spark, path) == expected
    sinks.replace_slices(new, path, keys, slices)
    assert _read(spark, path) == expected


def test_emptied_slices_are_cleared_in_one_write(spark):
    path = os.path.join(tempfile.mkdtemp(), "lines")
    keys = ["org", "year", "phase"]
    old = spark.range(60).selectExpr("concat('o: ', id) org", "2024 year", "'planned' phase", "cast(id as int) v")
    slices = old.select(*keys)
    sinks.replace_slices(old, path, keys, slices)
    new = old.where("v = 7")
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("clear", "clear all slices but one")
    sinks.replace_slices(new, path, keys, slices.unionByName(slices.withColumn("year", F.lit(2030))))
    jobs = len(tracker.getJobIdsForGroup("clear"))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert jobs < 30, "the number of jobs must not grow with the emptied slices"
    assert _read(spark, path) == [("o: 7", 2024, "planned", 7)]
    assert not [d for d in os.listdir(path + "/org=o%3A 3") if "2030" in d], "slices that never held rows get no folder"
    sinks.replace_slices(old, path, keys, slices)
    assert len(_read(spark, path)) == 60


def test_replace_slices_validates_before_writing(spark):
    path = os.path.join(tempfile.mkdtemp(), "lines")
    keys = ["org", "year", "phase"]
    spark.createDataFrame([("a", 2024, "planned", 1)], SCHEMA).write.partitionBy(*keys).parquet(path)
    bad = spark.createDataFrame([(None, 2024, "planned", 5)], SCHEMA)
    slices = spark.createDataFrame([("a", 2024, "planned")], "org string, year int, phase string")
    try:
        sinks.replace_slices(bad, path, keys, slices)
    except ValueError:
        pass
    else:
        raise AssertionError("a null slice key must stop the replacement")
    assert _read(spark, path) == [("a", 2024, "planned", 1)]


def test_upsert_actions_and_reapply(spark):
    target = spark.createDataFrame([("k1", "x"), ("k2", "y"), ("k3", None)], "k string, v string")
    source = spark.createDataFrame([("k1", "x"), ("k2", "z"), ("k3", None), ("k4", "w")], "k string, v string")
    merged = upsert(target, source, ["k"])
    got = {r.k: (r.v, r.action) for r in merged.collect()}
    assert got == {"k1": ("x", "unchanged"), "k2": ("z", "update"), "k3": (None, "unchanged"), "k4": ("w", "insert")}
    again = upsert(merged.drop("action"), source, ["k"])
    assert {r.action for r in again.collect()} == {"unchanged"}
    kept = upsert(spark.createDataFrame([("k9", "old")], "k string, v string"), source, ["k"])
    assert {r.k: r.action for r in kept.collect()}["k9"] == "kept"
    dropped = upsert(
        spark.createDataFrame([("k9", "old")], "k string, v string"), source, ["k"],
        drop_unmatched_target=F.lit(True),
    )
    assert "k9" not in {r.k for r in dropped.collect()}


def test_upsert_compares_maps(spark):
    schema = "k string, m map<string,string>"
    target = spark.createDataFrame([("a", {"ca": "x", "es": "x"})], schema)
    source = spark.createDataFrame([("a", {"es": "x", "ca": "x"}), ("b", {"ca": "y"})], schema)
    got = {r.k: r.action for r in upsert(target, source, ["k"]).collect()}
    assert got == {"a": "unchanged", "b": "insert"}


def test_snapshot_follows_from_its_last_complete_version(spark):
    path = os.path.join(tempfile.mkdtemp(), "snap")
    first = spark.createDataFrame([("a", 1)], "k string, v int")
    assert sinks.read_snapshot(spark, path, first.schema).count() == 0
    sinks.write_snapshot(first, path)
    out = sinks.write_snapshot(sinks.read_snapshot(spark, path, first.schema).withColumn("v", F.col("v") + 1), path)
    assert [tuple(r) for r in out.collect()] == [("a", 2)]
    os.makedirs(os.path.join(path, "version=3"))  # a write that stopped halfway
    assert [tuple(r) for r in sinks.read_snapshot(spark, path, first.schema).collect()] == [("a", 2)]
    sinks.write_snapshot(first, path)
    assert [tuple(r) for r in sinks.read_snapshot(spark, path, first.schema).collect()] == [("a", 1)]


def test_budget_refresh_twice_gives_the_same_table(spark, tiny_dir):
    from civicledger.plans import budget_jobs

    from collections import Counter

    first = Counter(tuple(r) for r in budget_jobs.budget_refresh(spark, tiny_dir).collect())
    second = Counter(tuple(r) for r in budget_jobs.budget_refresh(spark, tiny_dir).collect())
    assert first == second and len(first) > 0
    phases = {r[6] for r in first}
    assert phases == {"planned", "executed", "updated"}


def _files(path):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(path) for f in names}


def test_merge_writes_only_buckets_with_changes(spark):
    # Made-up categories: code 1001 changes its name and back, 1002 skips a year, 1003 arrives last.
    names = {2023: {"1001": "Parcs", "1002": "Platges"}, 2024: {"1001": "PARCS"}, 2025: {"1001": "Parcs", "1002": "Platges", "1003": "Fires"}}
    columns = "organization_id string, file_year int, line_id long, TIPPARTIDA string, PROGRAMA string, SUBPROGRAMA string, PRJNOM string"
    ledger = spark.createDataFrame(
        [("A", y, i, "Despeses", f"{c}-{n}", None, None) for y, held in names.items() for i, (c, n) in enumerate(held.items())], columns
    )
    path = os.path.join(tempfile.mkdtemp(), "names")
    merge_yearly_names(ledger.where("file_year = 2023"), path)
    before = _files(path)
    first = buckets.current_buckets(spark, path)
    history = merge_yearly_names(ledger.where("file_year > 2023"), path)
    got = {r.code: tuple(r)[3:] for r in history.where("kind = 'expense' and length(code) = 4").collect()}
    assert got == {"1001": ("Parcs", 2023, 2025, 2), "1002": ("Platges", 2023, None, 0), "1003": ("Fires", 2025, None, 0)}
    assert history.where("length(code) < 4 and (renames > 0 or first_year > 2023)").isEmpty()
    assert before.items() <= _files(path).items(), "files of earlier merges stay as they are"
    last = buckets.current_buckets(spark, path)
    assert len([b for b in last if last[b] != first.get(b)]) <= 2, "only the buckets of 1001 and 1003 are written"

    os.remove(os.path.join(path, "merge=3", "_SUCCESS"))  # as if the last merge had stopped halfway
    schema = history.schema
    assert {r.code: r.name for r in buckets.read_buckets(spark, path, schema).where("code = '1001'").collect()} == {"1001": "PARCS"}
