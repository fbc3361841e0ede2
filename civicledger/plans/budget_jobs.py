"""Budget jobs over a folder of landed tables.

Each function takes a SparkSession and the folder that holds the landed
tables (`ledger_rows`, `population`, `places`) and returns a DataFrame. The
whole-phase jobs also store their lines slice by slice, write their rejects
and export JSON; stored tables live under the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DecimalType, IntegerType, LongType, MapType, StringType, StructField, StructType,
)

from civicledger.operators import budget_lines as bl
from civicledger.operators import budget_reports as reports
from civicledger.operators import categories as cats
from civicledger.operators import ledger as lg
from civicledger.lookups import AREA_COLUMNS
from civicledger.operators.merge import upsert
from civicledger.plans.file_jobs import ledger_rows_of
from civicledger.session import cut_lineage, new_folder, read_table, store_path
from civicledger.sources import sinks
from civicledger.sources.buckets import merge_buckets, read_buckets
from civicledger.sources.files import read_csv_lines
from civicledger.sources.slices import read_slices, replace_slices

STORED_LINES_SCHEMA = StructType(
    [
        StructField("ine_code", IntegerType()),
        StructField("province_id", IntegerType()),
        StructField("autonomy_id", IntegerType()),
        StructField("population", LongType()),
        StructField("kind", StringType()),
        StructField("type", StringType()),
        StructField("code", StringType()),
        StructField("level", IntegerType()),
        StructField("parent_code", StringType()),
        StructField("custom_code", StringType()),
        StructField("functional_code", StringType()),
        StructField("amount", DecimalType(18, 2)),
        StructField("amount_per_inhabitant", DecimalType(18, 2)),
        StructField("organization_id", StringType()),
        StructField("year", IntegerType()),
        StructField("phase", StringType()),
    ]
)
SLICE_KEYS = ["organization_id", "year", "phase"]

CATALOGUE_SCHEMA = StructType(
    [
        StructField("organization_id", StringType()),
        StructField("area_name", StringType()),
        StructField("kind", StringType()),
        StructField("code", StringType()),
        StructField("custom_name_translations", MapType(StringType(), StringType())),
    ]
)


def _ledger(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "ledger_rows")


def _amounts(
    spark: SparkSession, tables: str, phases: tuple[str, ...] | None = None, areas: tuple[str, ...] | None = None
) -> DataFrame:
    """Label amounts, unpivoting only the label columns of the requested areas."""
    area_columns = [(a, cols) for a, cols in AREA_COLUMNS if areas is None or a in areas]
    return lg.label_amounts(_ledger(spark, tables), area_columns=area_columns, with_group=True, phases=phases or lg.PHASES)


def ledger_label_amounts(spark: SparkSession, tables: str) -> DataFrame:
    """Every admitted ledger row unpivoted to one coded amount per label and phase."""
    return lg.label_amounts(_ledger(spark, tables)).select(*lg.LABEL_AMOUNT_COLUMNS)


def _area_lines(spark: SparkSession, tables: str, area: str, build) -> DataFrame:
    totals = bl.code_totals(_amounts(spark, tables, areas=(area,)))
    lines = bl.with_population(build(totals), read_table(spark, tables, "population"))
    return lines.select(*(bl.as_money(c) if c.startswith("amount") else F.col(c) for c in bl.LINE_COLUMNS))


def custom_budget_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Custom classification lines (levels 1-3) of every phase."""
    return _area_lines(spark, tables, "custom", bl.custom_lines)


def economic_budget_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Economic classification lines (levels 1-3), zero totals and lone codes dropped."""
    return _area_lines(spark, tables, "economic", lambda t: bl.prefix_lines(t, "economic"))


def functional_budget_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Functional classification lines of expenses (levels 1-3)."""
    return _area_lines(
        spark, tables, "functional", lambda t: bl.prefix_lines(t, "functional", kinds=("expense",))
    )


def planned_cross_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Planned amounts per economic chapter inside every custom and functional code."""
    chapters = bl.chapter_totals(_amounts(spark, tables, ("planned",), ("custom", "functional")))
    lines = bl.with_population(bl.cross_lines(chapters), read_table(spark, tables, "population"))
    cols = [
        "organization_id", "year", "phase", "kind", "type", "code", "custom_code", "functional_code",
        "level", "parent_code", "amount", "amount_per_inhabitant",
    ]
    return lines.select(*(bl.as_money(c) if c.startswith("amount") else F.col(c) for c in cols))


ALL_AREAS = ("custom", "economic", "functional")


def lines_from_ledger(
    ledger: DataFrame,
    population: DataFrame,
    places: DataFrame,
    phases: tuple[str, ...] | None = None,
    areas: tuple[str, ...] = ALL_AREAS,
    cross: bool = True,
) -> DataFrame:
    """Budget lines of the given phases (all by default) with population and place ids.

    `areas` and `cross` choose the line types; only the label columns those
    line types use are unpivoted.
    """
    area_columns = [(a, cols) for a, cols in AREA_COLUMNS if a in areas or (cross and a in ("custom", "functional"))]
    amounts = lg.label_amounts(ledger, area_columns=area_columns, with_group=True, phases=phases or lg.PHASES)
    return bl.stored_lines(bl.all_lines(amounts, phases, areas=areas, cross=cross), population, places)


def all_stored_lines(
    spark: SparkSession,
    tables: str,
    phases: tuple[str, ...] | None = None,
    areas: tuple[str, ...] = ALL_AREAS,
    cross: bool = True,
) -> DataFrame:
    """Budget lines of the given phases (all by default) with population and place ids."""
    return lines_from_ledger(
        _ledger(spark, tables), read_table(spark, tables, "population"), read_table(spark, tables, "places"),
        phases, areas, cross,
    )


def replace_budget_slices(stored_path: str, lines: DataFrame, slices: DataFrame) -> DataFrame:
    """Replace (organization, year, phase) slices of a stored budget-line table
    with new lines; listed slices without new lines are cleared."""
    return replace_slices(lines, stored_path, SLICE_KEYS, slices, validate=_validate_lines)


def read_lines_at(spark: SparkSession, stored_path: str, within: DataFrame | None = None) -> DataFrame:
    """Stored budget lines, or only those of the organizations and years in `within`."""
    return read_slices(spark, stored_path, STORED_LINES_SCHEMA, SLICE_KEYS, within).select(*bl.STORED_LINE_COLUMNS)


def ledger_rejects(spark: SparkSession, tables: str) -> DataFrame:
    """Ledger rows and organization-years each phase leaves out, with the reason."""
    return lg.ledger_rejects(_ledger(spark, tables), read_table(spark, tables, "population"))


def group_label_report(spark: SparkSession, tables: str) -> DataFrame:
    """Labels with no code and no known group name (filed under code '')."""
    return lg.group_label_report(_ledger(spark, tables))


def _input_slices(ledger: DataFrame, phases: tuple[str, ...]) -> DataFrame:
    return ledger.select(
        "organization_id", F.col("file_year").alias("year"),
    ).distinct().withColumn("phase", F.explode(F.array(*(F.lit(p) for p in phases))))


def _validate_lines(staged: DataFrame) -> None:
    bad = staged.where(F.col("type").isNull() | F.col("code").isNull() | F.col("amount").isNull())
    if not bad.isEmpty():
        raise ValueError("budget lines with a null type, code or amount")


def run_budget_phases(spark: SparkSession, tables: str, phases: tuple[str, ...]) -> DataFrame:
    """Compute and store the lines of some phases from the landed tables; see `store_budget`."""
    tables_read = (read_table(spark, tables, t) for t in ("ledger_rows", "population", "places"))
    return store_budget(*tables_read, phases, store_path(spark, "budgets", tables))


def store_budget(ledger: DataFrame, population: DataFrame, places: DataFrame, phases: tuple[str, ...], root: str) -> DataFrame:
    """Compute, validate and store the lines of some phases under `root`, with rejects and a JSON export.

    Without any population row the job stops before it changes anything: no
    line could be kept. The new lines are staged and validated first; then every
    (organization, year, phase) slice of the input is replaced, including slices
    that end up empty. Returns the staged new lines.
    """
    if population.isEmpty():
        raise ValueError("the population table is empty; stored budget lines are left as they are")
    lines = lines_from_ledger(ledger, population, places, phases)
    staged = replace_budget_slices(f"{root}/budget_lines", lines, _input_slices(ledger, phases))
    rejects = cut_lineage(lg.ledger_rejects(ledger, population, phases))
    for phase in phases:  # a phase without rejects gets an empty folder, so old ones never stay
        rejects.where(F.col("phase") == phase).drop("phase").write.mode("overwrite").parquet(f"{root}/ledger_rejects/phase={phase}")
    tag = "_".join(phases)
    sinks.export_json(staged.select(*bl.STORED_LINE_COLUMNS), f"{root}/exports/budget_lines_{tag}")
    return staged.select(*bl.STORED_LINE_COLUMNS)


def planned_budget(spark: SparkSession, tables: str) -> DataFrame:
    """Whole planned budget job."""
    return run_budget_phases(spark, tables, ("planned",))


def executed_budget(spark: SparkSession, tables: str) -> DataFrame:
    """Whole executed budget job."""
    return run_budget_phases(spark, tables, ("executed",))


def updated_budget(spark: SparkSession, tables: str) -> DataFrame:
    """Whole updated budget job."""
    return run_budget_phases(spark, tables, ("updated",))


def budget_from_files(spark: SparkSession, folder: str, tables: str) -> DataFrame:
    """Whole budget job from a folder of ledger CSV files, named pressupost_<organization>_<year>.csv.

    `tables` holds population and places. Files are checked and parsed once; the
    problems found in them and the lines that can't be loaded are stored beside
    the budget lines, whose slices are replaced as in `budget_refresh`."""
    root = store_path(spark, "file_budgets", folder)
    rows, rejects, problems = ledger_rows_of(read_csv_lines(spark, folder))
    problems.write.mode("overwrite").parquet(f"{root}/ledger_file_problems")
    rejects.write.mode("overwrite").parquet(f"{root}/ledger_file_rejects")
    ledger = cut_lineage(rows.withColumnRenamed("line_no", "line_id"))
    store_budget(ledger, read_table(spark, tables, "population"), read_table(spark, tables, "places"), lg.PHASES, root)
    return read_lines_at(spark, f"{root}/budget_lines")


def read_budget_lines(spark: SparkSession, tables: str) -> DataFrame:
    return read_lines_at(spark, f"{store_path(spark, 'budgets', tables)}/budget_lines")


def budget_refresh(spark: SparkSession, tables: str) -> DataFrame:
    """All three phases for every organization and year, then the category
    catalogue, totals, bubbles and annual data. Returns the stored lines."""
    root = store_path(spark, "budgets", tables)
    run_budget_phases(spark, tables, lg.PHASES)
    refresh_categories(spark, tables, f"{root}/categories")
    stored = read_budget_lines(spark, tables)
    sinks.write_snapshot(reports.budget_totals(stored), f"{root}/budget_totals")
    sinks.write_snapshot(reports.budget_bubbles(stored), f"{root}/budget_bubbles")
    sinks.write_snapshot(reports.annual_budget(stored), f"{root}/annual_budget")
    return read_budget_lines(spark, tables)


def custom_category_catalogue(spark: SparkSession, tables: str) -> DataFrame:
    """Custom category catalogue per organization, merged into the stored one.

    Labels with a code and no name are stored as rejects beside it."""
    refresh_categories(spark, tables, f"{store_path(spark, 'budgets', tables)}/categories")
    return cats.category_catalogue(_ledger(spark, tables))


def merge_catalogue(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Upsert a fresh category catalogue into a stored one, with an action per category."""
    return upsert(stored.select(*cats.CATALOGUE_COLUMNS), fresh.select(*cats.CATALOGUE_COLUMNS), cats.CATEGORY_KEY)


def refresh_categories(spark: SparkSession, tables: str, catalogue_path: str) -> DataFrame:
    """Upsert the freshly built catalogue into the stored one (a new snapshot)."""
    fresh = cats.category_catalogue(_ledger(spark, tables))
    merged = merge_catalogue(sinks.read_snapshot(spark, catalogue_path, CATALOGUE_SCHEMA), fresh)
    rejects = cats.category_rejects(_ledger(spark, tables))
    rejects.write.mode("overwrite").parquet(f"{catalogue_path}_rejects")
    return sinks.write_snapshot(merged, catalogue_path)


NAME_HISTORY_SCHEMA = StructType(
    [
        StructField("organization_id", StringType()),
        StructField("kind", StringType()),
        StructField("code", StringType()),
        StructField("name", StringType()),
        StructField("first_year", IntegerType()),
        StructField("renamed_year", IntegerType()),
        StructField("renames", IntegerType()),
    ]
)


def merge_yearly_names(ledger: DataFrame, history_path: str, buckets: int = 32) -> DataFrame:
    """Merge the category catalogue of each file year, oldest first, into a stored history of names.

    Only the buckets of categories that a year adds or renames are written.
    Years must come in order over all calls. Returns the history."""
    spark = ledger.sparkSession
    name = F.col("custom_name_translations")["ca"].alias("name")
    catalogues = cut_lineage(cats.category_catalogue(ledger, yearly=True).select(*cats.CATEGORY_KEY, name, "file_year"))
    for (year,) in catalogues.select("file_year").distinct().sort("file_year").collect():
        fresh = catalogues.where(F.col("file_year") == year).drop("file_year")
        merge_buckets(
            history_path, NAME_HISTORY_SCHEMA, fresh, cats.CATEGORY_KEY,
            lambda stored, new, year=year: cats.follow_names(stored, new, year), buckets,
        )
    return read_buckets(spark, history_path, NAME_HISTORY_SCHEMA)


def category_name_changes(spark: SparkSession, tables: str) -> DataFrame:
    """When each custom category first appeared and was last renamed, from an empty history on."""
    return merge_yearly_names(_ledger(spark, tables), new_folder(spark, "category_names"))


def budget_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Level-1 economic totals per organization, year, phase and kind."""
    return reports.budget_totals(all_stored_lines(spark, tables, areas=("economic",), cross=False))


def budget_bubbles(spark: SparkSession, tables: str) -> DataFrame:
    """Year-on-year series of level-2 lines."""
    return reports.budget_bubbles(all_stored_lines(spark, tables, cross=False))


def annual_budget(spark: SparkSession, tables: str) -> DataFrame:
    """Planned, updated and executed amounts side by side."""
    return reports.annual_budget(all_stored_lines(spark, tables))


def budget_reconciliation(spark: SparkSession, tables: str) -> DataFrame:
    """Level-1 totals of the economic, functional and custom trees of every budget, and the gaps between them."""
    return reports.budget_reconciliation(all_stored_lines(spark, tables, cross=False))


def execution_rate(spark: SparkSession, tables: str) -> DataFrame:
    """Executed share of the updated budget per line."""
    return reports.execution_rate(reports.annual_budget(all_stored_lines(spark, tables, cross=False)))


def per_capita_ranking(spark: SparkSession, tables: str) -> DataFrame:
    """Top ten organizations per inhabitant for each level-1 economic code."""
    return reports.per_capita_ranking(all_stored_lines(spark, tables, areas=("economic",), cross=False))

