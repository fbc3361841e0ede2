"""Jobs over landed CSV lines (`landed_lines`): format check, ledger quote
repair and load, yearly cost history and the three debt tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from civicledger.functions.amounts import MONEY, parse_amount
from civicledger.functions.text import strip
from civicledger.operators.merge import upsert
from civicledger.session import read_table, store_path
from civicledger.sources import landed_csv as lc
from civicledger.sources import sinks
from civicledger.sources.deliveries import load_delivery
from civicledger.sources.files import load_json_files

LEDGER_FILE_COLUMNS = [
    "TIPPARTIDA", "ANYACUM", "DESACUM", "PARCLSFUN_GRP", "PROGRAMA", "SUBPROGRAMA", "PRJNOM",
    "PARCAPITOL", "PARCLSECO_2D", "PARCLSECO_3D", "PARCLSECO", "PARCLSFUN_1D", "PARCLSFUN_2D", "PARCLSFUN",
    "IMPASSIG_V3", "IMPASSIG_V4", "IMPORTPRJPARDEFIN", "IMPORTPARDEFIN", "IMPORTPRJPARTOTAL", "IMPORTPARTOTAL",
]
COST_COLUMNS = [
    "ANY", "CODI_SERVEI", "SERVEI", "ACTIVITAT", "COST_DIRECTE", "COST_INDIRECTE", "INGRESSOS", "UNITATS",
    "OBSERVACIONS",
]

# Debt files: file prefix -> (published table name, columns).
DEBT_TABLES = {
    "deute_total": ("deute_total", ["DATA", "CONCEPTE", "IMPORT"]),
    "deute_entitat": ("deute_entitat", ["ENTITAT", "TIPUS", "IMPORT_VIU", "VENCIMENT"]),
    "evolucio": ("evolucio", ["ANY", "DEUTE_VIU", "RATI"]),
}

CATALOGUE_SCHEMA = StructType(
    [StructField(c, StringType()) for c in ("table_name", "name", "slug", "path")]
)


def _lines(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "landed_lines")


def csv_format_check(spark: SparkSession, tables: str) -> DataFrame:
    """Malformed lines and bad headers of every landed CSV file."""
    return lc.format_problems(lc.parsed(lc.decoded(_lines(spark, tables))))


def _ledger_lines(lines: DataFrame) -> DataFrame:
    return lc.decoded(lc.files_named(lines, "pressupost", with_year=True))


def ledger_quote_repair(spark: SparkSession, tables: str) -> DataFrame:
    """Ledger file lines with known phrases unquoted."""
    lines = _ledger_lines(_lines(spark, tables))
    fixed = lc.repair_quotes(F.col("text"))
    return lines.select("file_name", "line_no", fixed.alias("text"), (fixed != F.col("text")).alias("changed"))


def ledger_rows_of(lines: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Typed ledger rows from the lines of ledger files, rejected lines, and all format problems of the files."""
    lines = _ledger_lines(lines).withColumn("text", lc.repair_quotes(F.col("text")))
    parsed = lc.parsed(lines)
    rows, rejects = lc.bind_columns(parsed, LEDGER_FILE_COLUMNS)
    typed = lc.files_named(rows, "pressupost", with_year=True).select(
        "file_name", "line_no", "organization_id", "file_year", *LEDGER_FILE_COLUMNS
    )
    return typed, rejects, lc.format_problems(parsed)


def raw_ledger_load(spark: SparkSession, tables: str) -> DataFrame:
    rows, rejects, problems = ledger_rows_of(_lines(spark, tables))
    root = store_path(spark, "files", tables)
    problems.write.mode("overwrite").parquet(f"{root}/ledger_file_problems")
    rejects.write.mode("overwrite").parquet(f"{root}/ledger_file_rejects")
    return rows


def _named_rows(spark: SparkSession, tables: str, prefix: str, columns: list[str], with_year: bool) -> tuple[DataFrame, DataFrame]:
    return _rows_of(_lines(spark, tables), prefix, columns, with_year)


def _rows_of(lines: DataFrame, prefix: str, columns: list[str], with_year: bool) -> tuple[DataFrame, DataFrame]:
    lines = lc.decoded(lc.files_named(lines, prefix, with_year=with_year))
    rows, rejects = lc.bind_columns(lc.parsed(lines), columns)
    return lc.files_named(rows, prefix, with_year=with_year), rejects


def register_dataset(spark: SparkSession, root: str, table_name: str, name: str, slug: str) -> None:
    """Record a published table in the dataset catalogue (name, slug, table, path). `sinks.read_snapshot` reads it at its path."""
    path = f"{root}/datasets/{table_name}"
    catalogue_path = f"{root}/datasets_catalogue"
    entry = spark.createDataFrame([(table_name, name, slug, path)], CATALOGUE_SCHEMA)
    merged = upsert(sinks.read_snapshot(spark, catalogue_path, CATALOGUE_SCHEMA), entry, ["table_name"]).drop("action")
    sinks.write_snapshot(merged, catalogue_path)


def cost_history(spark: SparkSession, tables: str) -> DataFrame:
    """The service-cost files of all years as the next version of one named table."""
    root = store_path(spark, "files", tables)
    path = f"{root}/datasets/costos"
    rows, rejects = _named_rows(spark, tables, "costos", COST_COLUMNS, with_year=True)
    problems = lc.format_problems(lc.parsed(lc.decoded(lc.files_named(_lines(spark, tables), "costos", True))))
    problems.write.mode("overwrite").parquet(f"{root}/costos_problems")
    rejects.write.mode("overwrite").parquet(f"{root}/costos_rejects")
    cols = ["file_name", "line_no", "organization_id", *COST_COLUMNS]
    published = sinks.write_snapshot(rows.select(*cols), path)
    register_dataset(spark, root, "costos", "Costos dels serveis", "costos-serveis")
    return published


def load_cost_files(lines: DataFrame, store: str) -> DataFrame:
    """Bring the service-cost table in `store` up to date with a delivery of its yearly files; see `load_delivery`."""
    return load_delivery(lc.files_named(lines, "costos", with_year=True), lambda new: _rows_of(new, "costos", COST_COLUMNS, with_year=True), store)


def _debt_table(spark: SparkSession, tables: str, prefix: str) -> DataFrame:
    table, columns = DEBT_TABLES[prefix]
    root = store_path(spark, "files", tables)
    rows, rejects = _named_rows(spark, tables, prefix, columns, with_year=False)
    problems = lc.format_problems(lc.parsed(lc.decoded(lc.files_named(_lines(spark, tables), prefix))))
    problems.write.mode("overwrite").parquet(f"{root}/{table}_problems")
    rejects.write.mode("overwrite").parquet(f"{root}/{table}_rejects")
    cols = ["file_name", "line_no", "organization_id", *columns]
    published = sinks.write_snapshot(rows.select(*cols), f"{root}/datasets/{table}")
    register_dataset(spark, root, table, table.replace("_", " "), table.replace("_", "-"))
    return published


def debt_total_table(spark: SparkSession, tables: str) -> DataFrame:
    return _debt_table(spark, tables, "deute_total")


def debt_by_entity_table(spark: SparkSession, tables: str) -> DataFrame:
    return _debt_table(spark, tables, "deute_entitat")


def debt_evolution_table(spark: SparkSession, tables: str) -> DataFrame:
    return _debt_table(spark, tables, "evolucio")


#: Text of a number with a decimal comma, whose whole part may be grouped in threes by points.
_STRICT_NUMBER = r"^-?([0-9]+|[0-9]{1,3}(\.[0-9]{3})+)(,[0-9]+)?$"


def strict_amount(text: Column) -> Column:
    """A number with two decimals, rounded half away from zero; null for any other text."""
    stripped = strip(text)
    kept = F.regexp_extract(F.replace(stripped, F.lit("."), F.lit("")), r"^(-?[0-9]+(?:,[0-9]{1,3})?)", 1)  # the third decimal decides
    return F.when(stripped.rlike(_STRICT_NUMBER), F.round(F.translate(kept, ",", ".").try_cast("decimal(38,3)"), 2).try_cast(MONEY))


def debt_changes(evolution: DataFrame) -> DataFrame:
    """Debt and debt ratio of each organization and year beside those of the year before.

    Takes the yearly debt table: the last line of a repeated year counts. Rows
    whose year isn't four digits are left out. After a missing year the change is null."""
    year = strip(F.col("ANY"))
    rows = evolution.where(year.rlike("^[0-9]{4}$")).select(
        "organization_id", year.cast("int").alias("year"), "line_no",
        strict_amount(F.col("DEUTE_VIU")).alias("debt"), strict_amount(F.col("RATI")).alias("ratio"),
    )
    last = rows.groupBy("organization_id", "year").agg(F.max_by(F.struct("debt", "ratio"), "line_no").alias("now"))
    before = F.lag(F.struct("year", "now")).over(Window.partitionBy("organization_id").orderBy("year"))  # a few rows each
    last = last.withColumn("before", before).withColumn("before", F.when(F.col("before.year") == F.col("year") - 1, F.col("before.now")))
    figures = [
        c for name in ("debt", "ratio")
        for c in (
            F.col(f"now.{name}").alias(name), F.col(f"before.{name}").alias(f"previous_{name}"),
            (F.col(f"now.{name}") - F.col(f"before.{name}")).cast(MONEY).alias(f"{name}_change"),
        )
    ]
    return last.select("organization_id", "year", *figures)


def debt_evolution_changes(spark: SparkSession, tables: str) -> DataFrame:
    """Year-on-year change of debt and debt ratio, from the landed yearly debt files."""
    rows, _ = _named_rows(spark, tables, "evolucio", DEBT_TABLES["evolucio"][1], with_year=False)
    return debt_changes(rows)


def json_files_load(spark: SparkSession, folder: str) -> DataFrame:
    """Records of a folder of JSON files as JSON text; files without any are stored as rejects."""
    records, rejects = load_json_files(spark, folder)
    rejects.write.mode("overwrite").parquet(f"{store_path(spark, 'json_files', folder)}/rejects")
    return records


def unit_costs(costs: DataFrame) -> DataFrame:
    """Cost per unit of every service per organization and year.

    Amounts are text with a decimal comma; net cost = direct + indirect cost
    - income, and cost per unit = net cost / units (null without units).
    Rows of one service in a year are summed first.
    """
    units = F.regexp_extract(F.col("UNITATS"), r"^\s*([0-9]+)", 1)
    rows = costs.select(
        "organization_id",
        F.col("ANY").alias("year_text"),
        "CODI_SERVEI",
        "SERVEI",
        parse_amount(F.col("COST_DIRECTE")).alias("direct"),
        parse_amount(F.col("COST_INDIRECTE")).alias("indirect"),
        parse_amount(F.col("INGRESSOS")).alias("income"),
        F.when(units != "", units.try_cast("long")).alias("units"),
    )
    totals = rows.groupBy("organization_id", "year_text", "CODI_SERVEI").agg(
        F.min("SERVEI").alias("service"),
        F.sum("direct").alias("direct_cost"),
        F.sum("indirect").alias("indirect_cost"),
        F.sum("income").alias("income"),
        F.sum("units").alias("units"),
        F.count(F.lit(1)).alias("activities"),
    )
    net = F.coalesce(F.col("direct_cost"), F.lit(0)) + F.coalesce(F.col("indirect_cost"), F.lit(0)) - F.coalesce(
        F.col("income"), F.lit(0)
    )
    return totals.select(
        "organization_id",
        F.col("year_text").try_cast("int").alias("year"),
        F.col("CODI_SERVEI").alias("service_code"),
        "service",
        "activities",
        F.col("direct_cost").cast(MONEY).alias("direct_cost"),
        F.col("indirect_cost").cast(MONEY).alias("indirect_cost"),
        F.col("income").cast(MONEY).alias("income"),
        net.cast(MONEY).alias("net_cost"),
        "units",
        F.when(F.col("units") > 0, F.round(net / F.col("units"), 2)).cast(MONEY).alias("cost_per_unit"),
    )


def service_unit_costs(spark: SparkSession, tables: str) -> DataFrame:
    """Unit costs per organization, year and service from the landed cost files."""
    rows, _ = _named_rows(spark, tables, "costos", COST_COLUMNS, with_year=True)
    return unit_costs(rows)
