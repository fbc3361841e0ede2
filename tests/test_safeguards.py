"""Stored data survives bad input; results don't depend on the size of ids or on loops in the data."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from civicledger.operators import budget_lines as bl
from civicledger.operators import investments as inv
from civicledger.operators.strategic_plans import tree_paths
from civicledger.plans import budget_jobs, investment_jobs
from civicledger.session import store_path
from civicledger.sources import sinks


def test_parent_group_follows_the_highest_line_for_large_ids(spark):
    rows = [("o", 2024, "planned", "expense", "custom", "1234", "1", line, group, 5) for line, group in ((1 << 60, "2"), ((1 << 60) + 1, "3"), (7, "1"))]
    amounts = spark.createDataFrame(
        rows, "organization_id string, year int, phase string, kind string, area string, code string, chapter string, line_id long, group_code string, amount int"
    )
    groups = [("one", "1"), ("two", "2"), ("three", "3")]
    totals = bl.with_last_group(amounts, groups).groupBy("code").agg(*bl.highest_line())
    assert totals.select(bl.last_group_code(F.col("last_group"), groups).alias("g")).first().g == "3"


def test_tree_with_a_cycle_is_reported(spark):
    nodes = [("p", "r", None), ("p", "a", "r"), ("p", "b", "a"), ("p", "x", "y"), ("p", "y", "x"), ("p", "z", "x"), ("p", "s", "s")]
    found = {r.id: r for r in tree_paths(spark.createDataFrame(nodes, "id_plan string, id string, id_parent string")).collect()}
    assert found["b"].path == ["r", "a", "b"] and not found["b"].orphan
    assert all(found[i].orphan and len(found[i].path) <= 4 for i in "xyzs") and len(found) == 7


@pytest.fixture
def folder(spark, tiny_dir, tmp_path):
    """Copies of the landed tables that a test may change."""
    def copy(name, change=lambda df: df):
        change(spark.read.parquet(os.path.join(tiny_dir, f"{name}.parquet"))).write.mode("overwrite").parquet(str(tmp_path / f"{name}.parquet"))
    return str(tmp_path), copy


def test_empty_population_leaves_stored_lines_alone(spark, folder):
    path, copy = folder
    for name in ("ledger_rows", "population", "places"):
        copy(name)
    before = budget_jobs.planned_budget(spark, path).count()
    assert before > 0
    copy("population", lambda df: df.limit(0))
    with pytest.raises(ValueError, match="population"):
        budget_jobs.planned_budget(spark, path)
    assert budget_jobs.read_budget_lines(spark, path).count() == before


def test_rejects_are_those_of_the_last_run(spark, folder):
    path, copy = folder
    for name in ("ledger_rows", "population", "places"):
        copy(name)
    budget_jobs.planned_budget(spark, path)
    rejects = f"{store_path(spark, 'budgets', path)}/ledger_rejects"
    assert spark.read.parquet(rejects).count() == budget_jobs.ledger_rejects(spark, path).where("phase = 'planned'").count()
    copy("ledger_rows", lambda df: df.limit(0))
    budget_jobs.planned_budget(spark, path)
    assert spark.read.parquet(rejects).count() == 0


def test_second_sync_inserts_and_deletes_nothing(spark, tiny_dir):
    actions = investment_jobs.sync_investment_projects(spark, tiny_dir)
    assert {"insert", "delete"} & {r.action for r in actions.select("action").distinct().collect()}
    schema = "id long, external_id string, title string"
    synced = sinks.read_snapshot(spark, f"{store_path(spark, 'investments', tiny_dir)}/portal_projects", schema)
    index = spark.read.parquet(os.path.join(tiny_dir, "project_index.parquet"))
    source = actions.where("action in ('insert', 'update')").select("external_id")
    again = inv.sync_actions(synced, source, inv.stale_projects(index, synced))
    assert not again.where("action in ('insert', 'delete')").count()
