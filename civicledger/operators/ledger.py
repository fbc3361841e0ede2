"""Budget ledger rows -> coded label amounts per budget phase.

A ledger row carries one amount per phase and eleven classification labels in
three areas (custom, economic, functional). Each phase admits rows by its own
rule; every admitted row then yields one coded amount per non-blank label.
The unpivot is a single `inline` generator, so a row is read once and the label
parsing runs inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicledger import lookups
from civicledger.functions.amounts import is_partial_amount, parse_amount
from civicledger.functions.text import is_blank, leading_int, lookup, not_blank, strip

PHASES = ("planned", "executed", "updated")

# Amount column per phase: (amount of the custom area, amount of the other areas).
PHASE_AMOUNTS = {
    "executed": ("IMPORTPRJPARTOTAL", "IMPORTPARTOTAL"),
    "updated": ("IMPORTPRJPARDEFIN", "IMPORTPARDEFIN"),
}

LABEL_AMOUNT_COLUMNS = [
    "line_id", "organization_id", "year", "phase", "kind", "area",
    "source_column", "code", "chapter", "amount",
]

_CODED_LABEL = r"(?d)\A([I0-9-]+)-(.+)\z"
# The same for a label that isn't stripped yet.
_SPACE = r" \t\n\x0B\f\r\x00"
_CODED_UNSTRIPPED = rf"\A[{_SPACE}]*+([I0-9-]+)-[^\n]*[^{_SPACE}][{_SPACE}]*+\z"


def kind_of(side: Column, kinds: Sequence[tuple[str, str]] = lookups.KINDS) -> Column:
    """Budget kind of a ledger side text (`Despeses` -> expense); null when unknown."""
    return lookup(kinds, strip(side))


def chapter_of(chapter_label: Column) -> Column:
    """Economic chapter: leading digits of the unstripped chapter label when followed by '-'."""
    digits = F.regexp_extract(chapter_label, r"^([0-9]+)-", 1)
    return F.when(digits != "", digits)


def with_label_code(labels: DataFrame, groups: Sequence[tuple[str, str]] = lookups.TOP_CATEGORIES) -> DataFrame:
    """Add `code`, the code of each classification label (`label`).

    `<code>-<name>` gives the code (the longest run of `I`, digits and hyphens
    that still leaves a name); a bare top-group name gives its dictionary code;
    anything else gives ''.
    """
    # Group 1 is never empty on a match, so '' means "no match". A column of its own, so that it is worked out once.
    coded = labels.withColumn("coded", F.regexp_extract("label", _CODED_UNSTRIPPED, 1))
    named = F.coalesce(group_code(F.col("label"), groups), F.lit(""))
    return coded.withColumn("code", F.when(F.col("coded") != "", F.col("coded")).otherwise(named)).drop("coded")


def group_code(group_label: Column, groups: Sequence[tuple[str, str]] = lookups.TOP_CATEGORIES) -> Column:
    """Dictionary code of a stripped top-group name; null when blank or unknown."""
    return lookup(groups, strip(group_label))


def phase_rows(
    ledger: DataFrame,
    planned_v3_years: Sequence[int] = lookups.PLANNED_V3_YEARS,
    executed_stages: Sequence[tuple[str, str]] = lookups.EXECUTED_STAGES,
    updated_stage: str = lookups.UPDATED_STAGE,
    phases: Sequence[str] = PHASES,
) -> DataFrame:
    """One row per ledger row and phase that considers it.

    planned: the planned amount is not blank. executed: the accounting year
    matches and the stage is the recognised-obligation (expense) or
    recognised-right (income) stage. updated: the accounting year matches, the
    stage is the current budget and the line-level updated amount is not blank.
    Adds `year`, `kind`, `chapter`, `custom_text` and `other_text` (amount text
    used by the custom area and by the others).
    """
    year, kind, stage = F.col("file_year"), F.col("kind"), F.col("stage")
    planned_text = F.when(year.isin(list(planned_v3_years)), F.col("IMPASSIG_V3")).otherwise(F.col("IMPASSIG_V4"))
    year_ok = F.coalesce(leading_int(F.col("ANYACUM")) == year, F.lit(False))
    stage_by_kind = lookup(executed_stages, kind)
    executed_ok = year_ok & F.coalesce(
        F.when(kind.isNull(), stage.isin([s for _, s in executed_stages])).otherwise(stage == stage_by_kind),
        F.lit(False),
    )
    updated_ok = year_ok & F.coalesce(stage == updated_stage, F.lit(False)) & not_blank(F.col("IMPORTPARDEFIN"))

    def entry(name: str, ok: Column, custom: Column, other: Column) -> Column:
        return F.when(ok, F.struct(F.lit(name).alias("phase"), custom.alias("custom_text"), other.alias("other_text")))

    entries = {
        "planned": entry("planned", not_blank(planned_text), planned_text, planned_text),
        "executed": entry("executed", executed_ok, *(F.col(c) for c in PHASE_AMOUNTS["executed"])),
        "updated": entry("updated", updated_ok, *(F.col(c) for c in PHASE_AMOUNTS["updated"])),
    }
    keep = ["line_id", "organization_id", *lookups.LABEL_COLUMNS]
    # What several phases ask for is worked out in a projection of its own, once for each row.
    read = ledger.withColumns({"kind": kind_of(F.col("TIPPARTIDA")), "stage": strip(F.col("DESACUM")), "chapter": chapter_of(F.col("PARCAPITOL"))})
    return (
        read.select(
            *keep,
            year.alias("year"),
            "kind",
            "chapter",
            F.explode(F.array(*(entries[p] for p in phases))).alias("p"),
        )
        .where(F.col("p").isNotNull())
        .select(*keep, "year", "kind", "chapter", "p.phase", "p.custom_text", "p.other_text")
    )


def _labels(area_columns: Sequence[tuple[str, Sequence[str]]]) -> Column:
    return F.array(
        *(
            F.struct(F.lit(area).alias("area"), F.lit(c).alias("source_column"), F.col(c).alias("label"))
            for area, cols in area_columns
            for c in cols
        )
    )


def label_amounts(
    ledger: DataFrame,
    groups: Sequence[tuple[str, str]] = lookups.TOP_CATEGORIES,
    area_columns: Sequence[tuple[str, Sequence[str]]] = lookups.AREA_COLUMNS,
    with_group: bool = False,
    phases: Sequence[str] = PHASES,
) -> DataFrame:
    """One coded amount per admitted ledger row, phase and non-blank label.

    Rows with an unknown kind, a null amount for the label's area, or (planned)
    no chapter are left out; `ledger_rejects` lists them. Amounts are exact
    decimals. With `with_group`, a `group_code` column carries the dictionary
    code of the row's top-group name (used to find custom parents), and `cents`
    the amount as a long number of cents.
    """
    rows = phase_rows(ledger, phases=phases).where("kind is not null and (phase != 'planned' or chapter is not null)")
    extra = [group_code(F.col("PARCLSFUN_GRP"), groups).alias("group_code")] if with_group else []
    columns = [c for _, cols in area_columns for c in cols]
    rows = rows.select(
        "line_id", "organization_id", "year", "phase", "kind", "chapter", *extra, *columns,
        "custom_text", "other_text", parse_amount(F.col("other_text")).alias("other_amount"),
    )
    same = F.col("custom_text") == F.col("other_text")
    rows = rows.withColumn("custom_amount", F.when(same, F.col("other_amount")).otherwise(parse_amount(F.col("custom_text")))).drop("custom_text", "other_text")
    if with_group:  # once for each row, not for each of its labels
        rows = rows.withColumns({f"{a}_cents": (F.col(f"{a}_amount") * 100).cast("long") for a in ("custom", "other")})
    unpivoted = rows.select(*(c for c in rows.columns if c not in columns), F.inline(_labels(area_columns)))

    def of_area(value: str) -> Column:
        return F.when(F.col("area") == "custom", F.col(f"custom_{value}")).otherwise(F.col(f"other_{value}"))

    admitted = unpivoted.where(of_area("amount").isNotNull()).where(not_blank(F.col("label")))
    return with_label_code(admitted, groups).select(
        "line_id", "organization_id", "year", "phase", "kind", "area", "source_column", "code", "chapter",
        of_area("amount").alias("amount"),
        *(["group_code", of_area("cents").alias("cents")] if with_group else []),
    )


def ledger_rejects(ledger: DataFrame, population: DataFrame, phases: Sequence[str] = PHASES) -> DataFrame:
    """Ledger rows and organization-years that a phase leaves out, with the reason.

    Reasons: unknown_kind, no_chapter (planned), null_amount (executed and
    updated: an area with a non-blank label has no amount), partial_amount (a
    used amount text is not wholly a number; the row is still used) and
    no_population (line_id null; one row per organization, year and phase).
    """
    from civicledger.operators.budget_lines import phase_population

    rows = phase_rows(ledger, phases=phases)
    has_label = {
        area: reduce(or_, (not_blank(F.col(c)) for c in cols))
        for area, cols in lookups.AREA_COLUMNS
    }
    other_areas = has_label["economic"] | has_label["functional"]
    custom_null = F.col("custom_text").isNull() & has_label["custom"]
    other_null = F.col("other_text").isNull() & other_areas
    admitted = F.col("kind").isNotNull() & ((F.col("phase") != "planned") | F.col("chapter").isNotNull())
    partial = admitted & (
        (has_label["custom"] & is_partial_amount(F.col("custom_text")))
        | (other_areas & is_partial_amount(F.col("other_text")))
    )
    reasons = F.array(
        F.when(F.col("kind").isNull(), F.lit("unknown_kind")),
        F.when((F.col("phase") == "planned") & F.col("chapter").isNull(), F.lit("no_chapter")),
        F.when((F.col("phase") != "planned") & (custom_null | other_null), F.lit("null_amount")),
        F.when(partial, F.lit("partial_amount")),
    )
    row_rejects = rows.select(
        "line_id", "organization_id", "year", "phase",
        F.explode(reasons).alias("reason"),
    ).where("reason is not null")
    slices = ledger.select(
        "organization_id", F.col("file_year").alias("year"),
    ).distinct().withColumn("phase", F.explode(F.array(*(F.lit(p) for p in phases))))
    missing = slices.join(phase_population(population), ["organization_id", "year", "phase"], "left_anti")
    no_population = missing.select(
        F.lit(None).cast("bigint").alias("line_id"), "organization_id", "year", "phase",
        F.lit("no_population").alias("reason"),
    )
    return row_rejects.unionByName(no_population)


def group_label_report(
    ledger: DataFrame, groups: Sequence[tuple[str, str]] = lookups.TOP_CATEGORIES
) -> DataFrame:
    """Labels that carry no code and no known group name (filed under code '')."""
    names = [n for n, _ in groups]
    labels = ledger.select(
        "line_id", "organization_id", F.inline(_labels(lookups.AREA_COLUMNS))
    ).select("line_id", "organization_id", "source_column", strip(F.col("label")).alias("label"))
    unknown = labels.where(
        ~is_blank(F.col("label")) & ~F.col("label").rlike(_CODED_LABEL) & ~F.col("label").isin(names)
    )
    return unknown.groupBy("organization_id", "source_column", "label").agg(
        F.count(F.lit(1)).alias("row_count"), F.min("line_id").alias("first_line_id")
    )
