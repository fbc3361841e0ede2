"""Coded label amounts -> budget lines along the three classification trees.

Work is done on aggregates: label amounts are summed once per
(organization, year, phase, kind, area, code, chapter), and every kind of
budget line (custom, economic, functional and the planned cross lines) is
derived from that one aggregate, which is staged once per job, so the
ledger is scanned and unpivoted a single time.

The tree rules only ever look at the codes of one organization, year, phase and
kind, which are few after aggregation; the lone-code test is a set of window
counts over code prefixes rather than a correlated scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from civicledger import lookups
from civicledger.functions.text import lookup

from civicledger.functions.amounts import MONEY, per_inhabitant
from civicledger.session import cut_lineage

K = ["organization_id", "year", "phase", "kind"]

LINE_COLUMNS = [
    "organization_id", "year", "phase", "kind", "type", "code", "level", "parent_code",
    "amount", "amount_per_inhabitant",
]
STORED_LINE_COLUMNS = [
    "organization_id", "ine_code", "province_id", "autonomy_id", "year", "population", "phase",
    "kind", "type", "code", "level", "parent_code", "custom_code", "functional_code",
    "amount", "amount_per_inhabitant",
]


def with_last_group(amounts: DataFrame, groups: Sequence[tuple[str, str]] = lookups.TOP_CATEGORIES) -> DataFrame:
    """Add `cents` (the amount as exact long cents), if missing, and, for 4-character custom
    codes, `last_line` (the line) and `last_group` (position of its top group from 1, 0 if unknown)."""
    position = lookup([(code, str(i + 1)) for i, (_, code) in enumerate(groups)], F.col("group_code")).cast("int")
    grouped = (F.col("area") == "custom") & (F.length("code") == 4)
    return amounts.withColumns(
        {
            "cents": F.col("cents") if "cents" in amounts.columns else (F.col("amount") * 100).cast("long"),
            "last_line": F.when(grouped, F.col("line_id")),
            "last_group": F.when(grouped, F.coalesce(position, F.lit(0))),
        }
    )


def highest_line() -> list[Column]:
    """The highest contributing line and its group, as aggregates of fixed width."""
    return [F.max("last_line").alias("last_line"), F.max_by("last_group", "last_line").alias("last_group")]


def last_group_code(last_group: Column, groups: Sequence[tuple[str, str]] = lookups.TOP_CATEGORIES) -> Column:
    """Top-group code at a position; null when the line had no known group."""
    codes = F.array(*(F.lit(code) for _, code in groups))
    return F.when(last_group > 0, F.get(codes, last_group - 1))


def from_cents(c: Column) -> Column:
    return (c.cast("decimal(20,0)") * F.lit(0.01).cast("decimal(2,2)")).cast(MONEY)


def chapter_totals(amounts: DataFrame) -> DataFrame:
    """Sum label amounts per (K, area, code, chapter), as exact long cents."""
    return with_last_group(amounts).groupBy(*K, "area", "code", "chapter").agg(
        F.sum("cents").alias("cents"), *highest_line()
    )


def merged_chapter_totals(parts: DataFrame) -> DataFrame:
    """Chapter totals of several sets of ledger rows, as if the rows had been summed together."""
    return parts.groupBy(*K, "area", "code", "chapter").agg(F.sum("cents").alias("cents"), *highest_line())


def code_totals(amounts: DataFrame) -> DataFrame:
    """Sum per (K, area, code): one code in two columns of a row counts twice.

    Takes label amounts or chapter totals; returns `amount` as money and the
    group of the highest line, `last_group`.
    """
    if "last_line" not in amounts.columns:
        amounts = with_last_group(amounts)
    totals = amounts.groupBy(*K, "area", "code").agg(
        F.sum("cents").alias("cents"), *highest_line()
    )
    return totals.withColumn("amount", from_cents(F.col("cents"))).drop("cents")


def custom_lines(totals: DataFrame, planned_parent_by_kind: bool = True) -> DataFrame:
    """Custom tree: length 1-3 -> level 1; 4 -> level 2 under its top group;
    5 -> level 3 under its first 4 characters. '' and longer codes are dropped;
    zero totals are kept.

    The level-2 parent is the group of the highest contributing line; in the
    planned phase per kind, in the other phases across both kinds.
    """
    custom = totals.where(F.col("area") == "custom")
    across_kinds = F.max_by("last_group", "last_line").over(Window.partitionBy("organization_id", "year", "phase", "code"))
    last = F.when(F.lit(planned_parent_by_kind) & (F.col("phase") == "planned"), F.col("last_group")).otherwise(
        across_kinds
    )
    n = F.length("code")
    return custom.where((n >= 1) & (n <= 5)).select(
        *K,
        F.lit("custom").alias("type"),
        "code",
        F.when(n <= 3, 1).when(n == 4, 2).otherwise(3).alias("level"),
        F.when(n == 4, last_group_code(last)).when(n == 5, F.substring("code", 1, 4)).alias("parent_code"),
        "amount",
    )


def prefix_lines(totals: DataFrame, area: str, kinds: tuple[str, ...] | None = None, max_level: int = 3) -> DataFrame:
    """Economic or functional tree: level = code length, parent = code minus its
    last character.

    A code is kept when its total is non-zero and another code of the same
    (K, area) other than itself and its parent starts with its parent (a
    sibling, or a descendant of itself or of a sibling). Deeper codes count in
    that test but are not emitted.

    The test needs, for the parent prefix p, the number of codes starting
    with p and whether p itself is a code. Both are window counts over the
    codes of one (K, area) grouped by their first i characters (i < max_level).
    The longest prefix comes first and its order serves the shorter ones, so the
    whole test is one shuffle and one sort of the code totals: no self-join and
    nothing quadratic.
    """
    codes = totals.where(F.col("area") == area)
    if kinds is not None:
        codes = codes.where(F.col("kind").isin(list(kinds)))
    n = F.length("code")
    group = [*K, "area"]
    # One shuffle of the (small) code totals; every prefix window below is
    # clustered within this partitioning and sorted by the first one.
    prefixes = {i: f"prefix_{i}" for i in range(1, max_level)}
    codes = codes.repartition(*group).withColumns({name: F.substring("code", 1, i) for i, name in prefixes.items()})
    for i in reversed(range(max_level)):
        by_prefix = Window.partitionBy(*group, *(prefixes[j] for j in range(1, i + 1)))
        starts, exact = F.count(F.when(n >= i, 1)), F.max(F.when(n == i, 1).otherwise(0))
        codes = codes.withColumns({f"starts_{i}": starts.over(by_prefix), f"exact_{i}": exact.over(by_prefix)})
    parent_len = F.greatest(n - 1, F.lit(0))
    starts = F.lit(0)
    parent_is_code = F.lit(0)
    for i in range(max_level):
        starts = F.when(parent_len == i, F.col(f"starts_{i}")).otherwise(starts)
        parent_is_code = F.when(parent_len == i, F.col(f"exact_{i}")).otherwise(parent_is_code)
    # Codes starting with the parent, minus the code itself, minus the parent when it is another code.
    others = starts - 1 - F.when((parent_is_code == 1) & (n > 0), 1).otherwise(0)
    parent = F.when(n <= 1, F.lit("")).otherwise(F.expr("substring(code, 1, length(code) - 1)"))
    return codes.where((n <= max_level) & (F.col("amount") != 0) & (others >= 1)).select(
        *K,
        F.lit(area).alias("type"),
        "code",
        n.alias("level"),
        parent.alias("parent_code"),
        "amount",
    )


def cross_lines(chapters: DataFrame) -> DataFrame:
    """Planned amounts of each economic chapter inside every custom and functional
    code: all codes, all lengths, zero totals kept, no lone-code test."""
    cross = chapters.where((F.col("phase") == "planned") & F.col("area").isin("custom", "functional"))
    return cross.select(
        *K,
        F.concat(F.lit("economic-"), F.col("area")).alias("type"),
        F.col("chapter").alias("code"),
        F.when(F.col("area") == "custom", F.col("code")).alias("custom_code"),
        F.when(F.col("area") == "functional", F.col("code")).alias("functional_code"),
        F.lit(1).alias("level"),
        F.lit(None).cast("string").alias("parent_code"),
        from_cents(F.col("cents")).alias("amount"),
    )


def phase_population(population: DataFrame, fallback_phases: tuple[str, ...] = ("planned",)) -> DataFrame:
    """Population used per (organization, year, phase).

    Phases in `fallback_phases` fall back to the previous year when the year
    itself is missing; the others use the year only. Copies of a population
    row collapse in the single aggregate.
    """
    candidates = population.select(
        "organization_id",
        F.explode(
            F.array(
                F.struct(F.col("year").alias("year"), F.lit(0).alias("lag"), F.col("population")),
                F.struct((F.col("year") + 1).alias("year"), F.lit(1).alias("lag"), F.col("population")),
            )
        ).alias("c"),
    ).select("organization_id", "c.year", "c.lag", "c.population")
    best = candidates.groupBy("organization_id", "year").agg(
        F.min_by("population", "lag").alias("fallback_population"),
        F.max(F.when(F.col("lag") == 0, F.col("population"))).alias("own_population"),
    )
    phases = F.array(*(F.lit(p) for p in ("planned", "executed", "updated")))
    return best.select(
        "organization_id", "year", F.explode(phases).alias("phase"), "own_population", "fallback_population"
    ).select(
        "organization_id",
        "year",
        "phase",
        F.when(F.col("phase").isin(list(fallback_phases)), F.col("fallback_population"))
        .otherwise(F.col("own_population"))
        .alias("population"),
    ).where(F.col("population").isNotNull())


def with_population(lines: DataFrame, population: DataFrame) -> DataFrame:
    """Attach the phase's population and the amount per inhabitant.

    Organization-years without population drop out (they are reported as
    rejects). The population table is a small dimension: the planner broadcasts
    it when its measured size is under the broadcast threshold and shuffles
    otherwise.
    """
    return lines.join(phase_population(population), ["organization_id", "year", "phase"], "inner").withColumn(
        "amount_per_inhabitant", per_inhabitant(F.col("amount"), F.col("population"))
    )


def with_places(lines: DataFrame, places: DataFrame) -> DataFrame:
    """Attach municipality, province and region ids (null without a place row)."""
    return lines.join(
        places.select("organization_id", "ine_code", "province_id", "autonomy_id"), "organization_id", "left"
    )


def as_money(c: str) -> Column:
    return F.col(c).cast(MONEY).alias(c)


def all_lines(
    amounts: DataFrame,
    phases: tuple[str, ...] | None = None,
    materialize: bool = True,
    areas: tuple[str, ...] = ("custom", "economic", "functional"),
    cross: bool = True,
) -> DataFrame:
    """Budget lines of the given tree areas (and the planned cross lines) from
    label amounts (with `group_code`), before population.

    When several line types come from one job, the chapter aggregate is
    staged once (see `cut_lineage`) and every line type is derived from it, so the ledger is
    scanned and unpivoted a single time.
    """
    if phases is not None:
        amounts = amounts.where(F.col("phase").isin(list(phases)))
    cross = cross and (phases is None or "planned" in phases)
    chapters = None
    if cross:
        chapters = chapter_totals(amounts)
        if materialize:
            chapters = cut_lineage(chapters)
        totals = code_totals(chapters)
    else:
        totals = code_totals(amounts.where(F.col("area").isin(list(areas))))
        if materialize and len(areas) > 1:
            totals = cut_lineage(totals)
    return lines_of_totals(totals, chapters, areas)


def lines_of_totals(
    totals: DataFrame, chapters: DataFrame | None = None, areas: tuple[str, ...] = ("custom", "economic", "functional")
) -> DataFrame:
    """Budget lines of the given tree areas from code totals, and the planned cross lines from chapter totals if given."""
    none = F.lit(None).cast("string")
    builders = {
        "custom": lambda t: custom_lines(t),
        "economic": lambda t: prefix_lines(t, "economic"),
        "functional": lambda t: prefix_lines(t, "functional", kinds=("expense",)),
    }
    parts = [builders[a](totals).select("*", none.alias("custom_code"), none.alias("functional_code")) for a in areas]
    if chapters is not None:
        parts.append(cross_lines(chapters))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def stored_lines(lines: DataFrame, population: DataFrame, places: DataFrame) -> DataFrame:
    """Lines with population, per-inhabitant amounts and place ids, in stored column order."""
    full = with_places(with_population(lines, population), places)
    return full.select(
        *(as_money(c) if c in ("amount", "amount_per_inhabitant") else F.col(c) for c in STORED_LINE_COLUMNS)
    )
