"""Physical plans stay on the JVM and never pair two large inputs."""

from __future__ import annotations

import pytest

from civicledger.operators import budget_lines, budget_reports
from civicledger.plans import budget_jobs, file_jobs, investment_jobs, invoice_jobs, plan_jobs
from civicledger.streaming.ledger_corrections import touched_totals

PURE_QUERIES = [
    (budget_jobs, "ledger_label_amounts"),
    (budget_jobs, "economic_budget_lines"),
    (budget_jobs, "custom_budget_lines"),
    (budget_jobs, "annual_budget"),
    (budget_jobs, "per_capita_ranking"),
    (invoice_jobs, "provider_spend_summary"),
    (invoice_jobs, "payment_delay_stats"),
    (plan_jobs, "plan_projects"),
    (plan_jobs, "plan_category_terms"),
    (investment_jobs, "project_field_values"),
    (investment_jobs, "project_attachment_links"),
    (file_jobs, "csv_format_check"),
]

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


@pytest.mark.parametrize("module,name", PURE_QUERIES)
def test_plan_has_no_python_or_pairing_nodes(spark, tiny_dir, module, name):
    df = getattr(module, name)(spark, tiny_dir)
    plan = df._jdf.queryExecution().executedPlan().toString()
    for node in FORBIDDEN:
        assert node not in plan, f"{name}: {node}"


def test_ledger_scan_is_pruned_and_read_once(spark, tiny_dir):
    df = budget_jobs.economic_budget_lines(spark, tiny_dir)
    plan = df._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "ledger_rows" in line]
    assert len(scans) == 1
    assert "PROGRAMA" not in scans[0] and "PARCLSFUN_1D" not in scans[0]


def test_budget_lines_are_sorted_and_held_once(spark):
    """The memory of a task follows the copies of its rows that sorts and aggregates hold."""
    columns = "organization_id string, year int, phase string, kind string, area string, code string, amount decimal(18,2)"
    plan = budget_lines.prefix_lines(spark.createDataFrame([], columns), "economic")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Sort [") == 1
    lines = spark.createDataFrame([], budget_jobs.STORED_LINES_SCHEMA)
    plan = budget_reports.annual_budget(lines)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 1 and plan.count("Aggregate(") == 2


@pytest.mark.parametrize("name,shuffles", [("provider_spend_summary", 1), ("monthly_invoice_totals", 1), ("top_providers", 2)])
def test_invoice_reports_shuffle_no_more_than_they_group(spark, tiny_dir, name, shuffles):
    plan = getattr(invoice_jobs, name)(spark, tiny_dir)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == shuffles and "Join" not in plan


def test_late_rows_read_only_the_totals_they_touch(spark, tmp_path):
    rows = [("o", 2024, 1, 0), ("o", 2024, 2, 1), ("p", 2024, 3, 0)]
    totals = spark.createDataFrame(rows, "organization_id string, year int, cents long, batch_id long")
    totals.write.partitionBy("batch_id", "organization_id", "year").parquet(str(tmp_path / "totals"))
    found, _ = touched_totals(spark.read.schema(totals.schema).parquet(str(tmp_path / "totals")), 1)
    assert sorted(r.cents for r in found.collect()) == [1, 2]
    assert "dynamicpruning" in found._jdf.queryExecution().executedPlan().toString()


def test_ledger_amounts_are_read_before_rows_are_repeated_for_each_label(spark, tiny_dir):
    plan = budget_jobs.ledger_label_amounts(spark, tiny_dir)._jdf.queryExecution().executedPlan().toString()
    assert "translate(" in plan and "translate(" not in plan.split("Generate inline")[0]


def test_invoice_dates_read_each_text_a_few_times(spark, tiny_dir):
    plan = invoice_jobs.invoice_dates(spark, tiny_dir)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("DATA_FRA#") < 8


def test_label_codes_are_worked_out_once(spark, tiny_dir):
    plan = budget_jobs.ledger_label_amounts(spark, tiny_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("([I0-9-]+)-") == 1


def test_ledger_rejects_are_found_in_generated_code(spark, tiny_dir):
    plan = budget_jobs.ledger_rejects(spark, tiny_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert "lambda" not in plan
