"""Reports over stored budget lines: totals, year-on-year bubbles, annual
side-by-side view, execution rate and per-inhabitant ranking."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from civicledger.functions.amounts import MONEY, per_inhabitant

PHASE_ORDER = ("planned", "updated", "executed")


def budget_totals(lines: DataFrame) -> DataFrame:
    """Sum of level-1 economic lines per organization, year, phase and kind."""
    level1 = lines.where((F.col("type") == "economic") & (F.col("level") == 1))
    totals = level1.groupBy("organization_id", "year", "phase", "kind").agg(
        F.sum("amount").alias("total_amount"),
        F.max("population").alias("population"),
        F.count(F.lit(1)).alias("lines"),
    )
    return totals.select(
        "organization_id", "year", "phase", "kind",
        F.col("total_amount").cast(MONEY).alias("total_amount"),
        "population",
        per_inhabitant(F.col("total_amount"), F.col("population")).alias("total_per_inhabitant"),
        "lines",
    )


def budget_bubbles(lines: DataFrame) -> DataFrame:
    """Level-2 line amounts with the previous year's amount and the change.

    The previous year is looked up by an equi-join on year - 1, so a missing
    year gives null rather than an older year's value.
    """
    key = ["organization_id", "phase", "kind", "type", "code"]
    level2 = lines.where((F.col("level") == 2) & F.col("type").isin("custom", "economic", "functional")).select(
        *key, "year", "amount"
    )
    previous = level2.select(*key, (F.col("year") + 1).alias("year"), F.col("amount").alias("previous_amount"))
    joined = level2.join(previous, [*key, "year"], "left")
    change = F.col("amount") - F.col("previous_amount")
    return joined.select(
        *key, "year",
        F.col("amount").cast(MONEY).alias("amount"),
        F.col("previous_amount").cast(MONEY).alias("previous_amount"),
        change.cast(MONEY).alias("change"),
        F.when(F.col("previous_amount") != 0, (change / F.col("previous_amount")).cast("double")).alias(
            "change_ratio"
        ),
    )


def annual_budget(lines: DataFrame) -> DataFrame:
    """Planned, updated and executed amounts of every line side by side.

    Each phase has aggregates of its own, so lines are shuffled and held once; a
    pivot of two amounts would first group them by phase too. Null cross-line
    codes are grouped as equal.
    """
    key = ["organization_id", "year", "kind", "type", "code", "custom_code", "functional_code"]
    columns = {"amount": "amount", "per_inhabitant": "amount_per_inhabitant"}
    return lines.groupBy(*key).agg(
        *(
            F.first(F.when(F.col("phase") == p, F.col(c).cast(MONEY)), ignorenulls=True).alias(f"{p}_{name}")
            for name, c in columns.items()
            for p in PHASE_ORDER
        )
    )


def execution_rate(annual: DataFrame) -> DataFrame:
    """Executed / updated amount of lines that have both."""
    rows = annual.where(
        F.col("type").isin("custom", "economic", "functional")
        & F.col("updated_amount").isNotNull()
        & F.col("executed_amount").isNotNull()
    )
    return rows.select(
        "organization_id", "year", "kind", "type", "code", "updated_amount", "executed_amount",
        F.when(
            F.col("updated_amount") != 0, (F.col("executed_amount") / F.col("updated_amount")).cast("double")
        ).alias("execution_rate"),
    )


def per_capita_ranking(lines: DataFrame, top: int = 10) -> DataFrame:
    """Top organizations by amount per inhabitant for each year, phase, kind and
    level-1 economic code. The rank filter lets Spark apply a per-group limit
    before the shuffle, so each group ships at most `top` rows per partition."""
    level1 = lines.where((F.col("type") == "economic") & (F.col("level") == 1))
    w = Window.partitionBy("year", "phase", "kind", "code").orderBy(
        F.col("amount_per_inhabitant").desc_nulls_last(), F.col("organization_id").asc()
    )
    ranked = level1.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    return ranked.select(
        "year", "phase", "kind", "code", "rank", "organization_id", "amount_per_inhabitant", "amount"
    )


def budget_reconciliation(lines: DataFrame) -> DataFrame:
    """Level-1 totals of each budget by classification tree, and how far the other trees are from the economic one.

    A tree without lines has no total, and no gap is computed against it."""
    trees = ("economic", "functional", "custom")
    top = lines.where((F.col("level") == 1) & F.col("type").isin(*trees)).groupBy("organization_id", "year", "phase", "kind")
    totals = top.agg(*(F.sum(F.when(F.col("type") == t, F.col("amount"))).cast(MONEY).alias(f"{t}_amount") for t in trees))
    return totals.withColumns({f"{t}_gap": (F.col("economic_amount") - F.col(f"{t}_amount")).cast(MONEY) for t in trees[1:]})
