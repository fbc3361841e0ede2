"""Reports that join the budgets, invoices and debts of the municipalities."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicledger.functions.amounts import MONEY
from civicledger.plans import budget_jobs, file_jobs, invoice_jobs
from civicledger.session import read_table

KEY = ["organization_id", "year"]


def finance_profile(budgets: DataFrame, invoices: DataFrame, debts: DataFrame, population: DataFrame, places: DataFrame) -> DataFrame:
    """One row per organization and year found in any of the first three tables, with null where one has nothing."""
    planned, executed = F.col("phase") == "planned", F.col("phase") == "executed"
    expense, income = F.col("kind") == "expense", F.col("kind") == "income"
    figures = {"planned_expense": planned & expense, "executed_expense": executed & expense, "executed_income": executed & income}
    budget = budgets.groupBy(*KEY).agg(*(F.sum(F.when(rows, F.col("total_amount"))).alias(name) for name, rows in figures.items()))
    dated = invoices.where(F.year("date") >= 1900).groupBy(F.col("location_id").alias("organization_id"), F.year("date").alias("year"))
    unpaid = F.sum(F.when(F.col("paid"), F.lit(0)).otherwise(F.col("value")))
    invoiced = dated.agg(F.sum("value").alias("invoiced_value"), unpaid.alias("unpaid_value"))
    sources = budget, invoiced, debts.select(*KEY, "debt")
    together = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), sources)
    amounts = [c for c in together.columns if c not in KEY]
    profile = together.groupBy(*KEY).agg(*(F.max(c).cast(MONEY).alias(c) for c in amounts))  # each comes from one row
    profile = profile.join(population.dropDuplicates(KEY), KEY, "left").join(places.select("organization_id", "place_name").distinct(), "organization_id", "left")
    per_head = F.when(F.col("population") != 0, F.round(F.col("debt") / F.col("population"), 2)).cast(MONEY)
    return profile.select(
        *KEY, "place_name", "population", *figures, (F.col("executed_income") - F.col("executed_expense")).cast(MONEY).alias("balance"),
        "invoiced_value", "unpaid_value", "debt", per_head.alias("debt_per_inhabitant"),
    )


def municipal_finance_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Budget, invoices, debt and inhabitants of every municipality and year side by side."""
    return finance_profile(
        budget_jobs.budget_totals(spark, tables), invoice_jobs.invoices(spark, tables).select("location_id", "date", "paid", "value"),
        file_jobs.debt_evolution_changes(spark, tables), read_table(spark, tables, "population"), read_table(spark, tables, "places"),
    )
