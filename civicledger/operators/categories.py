"""Custom budget category catalogue: code -> name per organization and kind."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicledger import lookups
from civicledger.operators.ledger import kind_of

CATALOGUE_COLUMNS = ["organization_id", "area_name", "kind", "code", "custom_name_translations"]
CATEGORY_KEY = ["organization_id", "kind", "code"]

CATEGORY_LABEL_COLUMNS: tuple[str, ...] = ("PROGRAMA", "SUBPROGRAMA", "PRJNOM")

# A label starting with a run of digits and hyphens that ends in '-': group 1 is
# the code (the longest such run without its final '-'), group 2 the rest.
_CODED = r"(?s)^([0-9-]*[0-9-])-(.*)$"


def category_labels(ledger: DataFrame, columns: Sequence[str] = CATEGORY_LABEL_COLUMNS) -> DataFrame:
    """Code and name of every custom label that starts with digits and hyphens.

    Labels are not stripped; a label starting with `I` or a space gives nothing.
    The name is the rest of the label up to its first line break; it is null for
    labels such as `123-` (a code with no name), which the catalogue rejects.
    """
    labels = F.array(
        *(F.struct(F.lit(i).alias("column_pos"), F.col(c).alias("label")) for i, c in enumerate(columns))
    )
    rows = ledger.select(
        "organization_id", "file_year", "line_id", kind_of(F.col("TIPPARTIDA")).alias("kind"),
        F.inline(labels),
    ).where(F.col("kind").isNotNull() & F.col("label").rlike(_CODED))
    name = F.regexp_extract(F.regexp_extract("label", _CODED, 2), r"^([^\n]+)", 1)
    return rows.select(
        "organization_id", "file_year", "line_id", "column_pos", "kind", "label",
        F.regexp_extract("label", _CODED, 1).alias("code"),
        F.when(name != "", name).alias("name"),
    )


def seed_categories(organizations: DataFrame, groups: Sequence[tuple[str, str]] = lookups.TOP_CATEGORIES) -> DataFrame:
    """The top-group dictionary for both kinds of every row of `organizations`."""
    seeds = F.array(
        *(
            F.struct(F.lit(kind).alias("kind"), F.lit(code).alias("code"), F.lit(name).alias("name"))
            for kind in ("expense", "income")
            for name, code in groups
        )
    )
    return organizations.select("*", F.inline(seeds))


def category_catalogue(
    ledger: DataFrame, groups: Sequence[tuple[str, str]] = lookups.TOP_CATEGORIES, yearly: bool = False
) -> DataFrame:
    """One category per (organization, kind, code).

    A seed code keeps its dictionary name; any other code takes the name of its
    occurrence in the latest file year, then lowest line, then column order.
    With `yearly`, each file year has a catalogue of its own, told by `file_year`.
    """
    year = ["file_year"] if yearly else []
    labels = category_labels(ledger).where(F.col("name").isNotNull())
    seeds = seed_categories(ledger.select("organization_id", *year).distinct(), groups)
    candidates = labels.select(
        "organization_id", "kind", "code", "name",
        F.lit(0).alias("is_seed"), "file_year", "line_id", "column_pos",
    ).unionByName(
        seeds.select(
            "organization_id", "kind", "code", "name", F.lit(1).alias("is_seed"),
            (F.col("file_year") if yearly else F.lit(None).cast("int")).alias("file_year"), F.lit(None).cast("bigint").alias("line_id"),
            F.lit(None).cast("int").alias("column_pos"),
        )
    )
    # Pick the winner per key with a max over an ordering struct: no window, and the
    # aggregate combines partially before the shuffle.
    order = F.struct(
        F.col("is_seed"),
        F.coalesce(F.col("file_year"), F.lit(0)).alias("y"),
        (-F.coalesce(F.col("line_id"), F.lit(0))).alias("l"),
        (-F.coalesce(F.col("column_pos"), F.lit(0))).alias("c"),
    )
    best = candidates.groupBy(*CATEGORY_KEY, *year).agg(F.max_by("name", order).alias("name"))
    return best.select(
        "organization_id",
        F.lit("custom").alias("area_name"),
        "kind",
        "code",
        F.create_map(F.lit("ca"), F.col("name"), F.lit("es"), F.col("name")).alias("custom_name_translations"),
        *year,
    )


def follow_names(stored: DataFrame, fresh: DataFrame, year: int) -> DataFrame:
    """Merge the catalogue of a year into a stored history of category names.

    Both have CATEGORY_KEY and `name`; the history also has the year that
    inserted a category, the last year that renamed it and the number of such
    years. Categories that the year lacks stay as they are. `changed` marks the
    rows that differ from the stored ones.
    """
    old, new = F.col("old.name"), F.col("new.name")
    renamed = old.isNotNull() & new.isNotNull() & (old != new)
    return stored.alias("old").join(fresh.alias("new"), CATEGORY_KEY, "full_outer").select(
        *CATEGORY_KEY,
        F.coalesce(new, old).alias("name"),
        F.coalesce("first_year", F.lit(year)).alias("first_year"),
        F.when(renamed, F.lit(year)).otherwise(F.col("renamed_year")).alias("renamed_year"),
        (F.coalesce("renames", F.lit(0)) + renamed.cast("int")).alias("renames"),
        (old.isNull() | renamed).alias("changed"),
    )


def category_rejects(ledger: DataFrame) -> DataFrame:
    """Labels with a code and no name (such as `123-`)."""
    return category_labels(ledger).where(F.col("name").isNull()).select(
        "organization_id", "file_year", "line_id", "label", F.lit("code_without_name").alias("reason")
    )

