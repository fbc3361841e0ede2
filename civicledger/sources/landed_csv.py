"""Landed CSV files stored as raw lines (file_name, line_no, raw bytes).

Lines are decoded from ISO-8859-1 and split into fields with Spark's regular
expression functions, so every line is checked and parsed in whole-stage
code generation, each file's header is a tiny per-file table joined back, and
nothing depends on file sizes fitting in one task.

A well-formed line is a comma-separated list of fields, each either unquoted
with no double quote in it, or enclosed in double quotes with inner quotes
doubled. A file's lines must have distinct numbers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicledger import lookups

# Possessive quantifiers keep the regular expressions linear on long fields.
_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_LINE = rf"^{_FIELD}(?:,{_FIELD})*+$"
_FIELD_AT = r'(?<=^|,)("(?:[^"]++|"")*+"|[^",]*+)'


def decoded(lines: DataFrame, encoding: str = "ISO-8859-1") -> DataFrame:
    """Add `text`, the line decoded from its bytes."""
    return lines.withColumn("text", F.decode(F.col("raw"), encoding))


def is_well_formed(text: Column) -> Column:
    return F.coalesce(text.rlike(_LINE), F.lit(False))


def split_fields(text: Column, quoted_empty: bool = False) -> Column:
    """Fields of a well-formed line, unquoted; empty fields become null, with `quoted_empty` only those without quotes."""
    raw_fields = F.regexp_extract_all(text, F.lit(_FIELD_AT), F.lit(1))

    def unquote(f: Column) -> Column:
        body = F.when(
            f.startswith('"'), F.regexp_replace(F.regexp_extract(f, r'(?s)^"(.*)"$', 1), '""', '"')
        ).otherwise(f)
        return F.when((f != "") if quoted_empty else (body != ""), body)

    return F.transform(raw_fields, unquote)


def parsed(lines: DataFrame, text_col: str = "text", quoted_empty: bool = False) -> DataFrame:
    """Add `ok` (well formed), `fields` (array, null when not well formed) and `n_fields`."""
    text = F.col(text_col)
    ok = is_well_formed(text)
    return lines.withColumn("ok", ok).withColumn(
        "fields", F.when(ok, split_fields(text, quoted_empty))
    ).withColumn("n_fields", F.size("fields").cast("int"))


def headers(parsed_lines: DataFrame) -> DataFrame:
    """Header names and field count per file (from line 1)."""
    return parsed_lines.where(F.col("line_no") == 1).select(
        "file_name", F.col("fields").alias("header"), F.col("n_fields").alias("expected")
    )


def format_problems(parsed_lines: DataFrame) -> DataFrame:
    """One row per problem: quote, field_count or header (line 1)."""
    hdr = headers(parsed_lines)
    data = parsed_lines.where(F.col("line_no") >= 2).join(hdr, "file_name", "left")
    quote = data.where(~F.col("ok")).select(
        "file_name", "line_no", F.lit("quote").alias("reason"), F.lit(None).cast("int").alias("fields"), "expected"
    )
    count = data.where(F.col("ok") & ~F.col("n_fields").eqNullSafe(F.col("expected"))).select(
        "file_name", "line_no", F.lit("field_count").alias("reason"), F.col("n_fields").alias("fields"), "expected"
    )
    names = F.transform("header", lambda h: F.coalesce(h, F.lit("")))
    blank = F.exists(names, lambda h: F.trim(h) == "")
    bad_header = blank | (F.size(F.array_distinct(names)) != F.size(names))
    header_rows = parsed_lines.where(F.col("line_no") == 1)
    unparsable_header = header_rows.where(~F.col("ok")).select(
        "file_name", "line_no", F.lit("header").alias("reason"), F.lit(None).cast("int").alias("fields"),
        F.lit(None).cast("int").alias("expected"),
    )
    header = hdr.join(header_rows.select("file_name", "line_no"), "file_name").where(
        F.col("header").isNotNull() & bad_header
    ).select(
        "file_name", "line_no", F.lit("header").alias("reason"), F.col("expected").alias("fields"), "expected"
    )
    return quote.unionByName(count).unionByName(header).unionByName(unparsable_header)


def bind_columns(parsed_lines: DataFrame, columns: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Data lines whose field count equals their header's, with each output
    column taken from the field under the header of the same name (null when
    the header lacks it). Returns (rows, rejects)."""
    hdr = headers(parsed_lines)
    data = parsed_lines.where(F.col("line_no") >= 2).join(hdr, "file_name", "left")
    good = F.col("ok") & F.col("n_fields").eqNullSafe(F.col("expected"))

    def pick(name: str) -> Column:
        pos = F.array_position(F.col("header"), F.lit(name))
        return F.when(pos > 0, F.try_element_at(F.col("fields"), pos.cast("int")))

    rows = data.where(good).select("file_name", "line_no", *(pick(c).alias(c) for c in columns))
    rejects = data.where(~good).select(
        "file_name", "line_no",
        F.when(~F.col("ok"), F.lit("quote")).otherwise(F.lit("field_count")).alias("reason"),
    )
    return rows, rejects


def files_named(lines: DataFrame, prefix: str, with_year: bool = False) -> DataFrame:
    """Lines of files `<prefix>_<organization>[_<year>].csv`, with those parts as columns."""
    pattern = rf"^{prefix}_([0-9A-Za-z]+)_([0-9]{{4}})\.csv$" if with_year else rf"^{prefix}_([0-9A-Za-z]+)\.csv$"
    picked = lines.where(F.col("file_name").rlike(pattern)).withColumn(
        "organization_id", F.regexp_extract("file_name", pattern, 1)
    )
    if with_year:
        picked = picked.withColumn("file_year", F.regexp_extract("file_name", pattern, 2).cast("int"))
    return picked


def repair_quotes(text: Column, phrases: Sequence[str] = lookups.LEDGER_QUOTED_PHRASES) -> Column:
    """Replace every `"P"` by `P` for each phrase, in list order."""
    out = text
    for p in phrases:
        out = F.replace(out, F.lit(f'"{p}"'), F.lit(p))
    return out
