"""Converting investment source values into typed portal field values.

Works on the long form (project, uid, value) produced from the overlaid
records; each field type is one branch of a `when` chain or one equi-join,
and the branches are combined with `unionByName`.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from civicledger import lookups
from civicledger.functions.dates import flexible_date
from civicledger.functions.text import is_blank
from civicledger.operators import investments as inv

TABLE_ROW_TYPE = "array<map<string,variant>>"


def table_columns(field: dict) -> tuple[list[dict], int | None]:
    """Configured columns and the vocabulary id used for vocabulary cells.

    Vocabulary cells always use the field's first listed vocabulary id.
    """
    options = json.loads(field["options"] or "{}")
    conf = (options.get("configuration") or {}).get("plugin_configuration") or {}
    vocab_ids = conf.get("vocabulary_ids") or []
    return list(conf.get("columns") or []), (vocab_ids[0] if vocab_ids else None)


def _mapped_tables(fields: list[dict]) -> list[dict]:
    return [f for f in fields if f["field_type"] == "plugin" and f["plugin_type"] == "table" and f["source_key"]]


def _table_rows(overlaid: DataFrame, field: dict) -> DataFrame:
    """Rows of one table field: project_id, position, row, and the status code of `estats` rows, which it sorts."""
    rows = overlaid.select("project_id", F.posexplode(inv.record_list(field["source_key"], TABLE_ROW_TYPE)).alias("pos", "row"))
    if field["source_key"] != "estats":
        return rows.select("project_id", (F.col("pos") + 1).alias("position"), "row", F.lit(None).cast("string").alias("code"))
    code = F.try_variant_get(F.try_element_at(F.col("row"), F.lit("codi")), "$", "string")
    w = Window.partitionBy("project_id").orderBy(code.asc_nulls_first(), F.col("pos"))
    return rows.select(
        "project_id", F.row_number().over(w).alias("position"), F.map_filter("row", lambda k, v: k != "codi").alias("row"), code.alias("code")
    )


def _cell(column_id: str) -> tuple[Column, Column]:
    """Text of a cell, and the external id of its term: the row's status code, or else the text."""
    raw = F.try_variant_get(F.try_element_at(F.col("row"), F.lit(column_id)), "$", "string")
    return raw, F.coalesce(F.col("code"), raw)


def cell_terms(overlaid: DataFrame, fields: list[dict], terms: DataFrame) -> DataFrame:
    """Vocabulary cells of tables whose term doesn't exist yet, in the form that `new_terms` takes for lists."""
    cells = overlaid.sparkSession.createDataFrame([], "project_id bigint, position int, vocabulary_id bigint, source_id string, name string")
    for f in _mapped_tables(fields):
        columns, vocab_id = table_columns(f)
        for column in columns:
            if column.get("type") == "vocabulary" and vocab_id is not None:
                name, ref = _cell(column.get("id"))
                cells = cells.unionByName(_table_rows(overlaid, f).select(
                    "project_id", "position", F.lit(vocab_id).cast("bigint").alias("vocabulary_id"), ref.alias("source_id"), name.alias("name")
                ))
    known = inv.terms_by_external_id(terms).withColumnRenamed("external_id", "source_id")
    missing = cells.where(~is_blank(F.col("source_id")) & ~is_blank(F.col("name"))).join(known, ["vocabulary_id", "source_id"], "left_anti")
    return missing.withColumn("needs_term", F.lit(True))


def table_fields(overlaid: DataFrame, fields: list[dict], terms: DataFrame) -> DataFrame:
    """Rows of table-valued fields, normalized.

    Keeps the configured columns; vocabulary cells become term id text (by
    external id, the status code for `estats`), date cells ISO dates, other
    cells their text. `estats` rows are first sorted by status code. A field
    with no configured columns keeps its rows as they are.
    Output: (project_id, uid, position, row_json).
    """
    spark = overlaid.sparkSession
    by_ext = inv.terms_by_external_id(terms)
    parts: list[DataFrame] = []
    for f in _mapped_tables(fields):
        columns, vocab_id = table_columns(f)
        rows = _table_rows(overlaid, f)
        if not columns:
            parts.append(rows.select(
                "project_id", F.lit(f["uid"]).alias("uid"), F.col("position").cast("int"),
                F.to_json("row").alias("row_json"),
            ))
            continue
        cells: list[Column] = []
        joins = rows
        for col in columns:
            cid, ctype = col.get("id"), col.get("type")
            raw, ref = _cell(cid)
            if ctype == "vocabulary":
                alias = f"t_{cid}"
                lookup_df = by_ext.where(F.col("vocabulary_id") == F.lit(vocab_id)).select(
                    F.col("external_id").alias(f"{alias}_ext"), F.col("term_id").alias(alias)
                )
                joins = joins.withColumn(f"{alias}_ref", ref).join(
                    lookup_df, F.col(f"{alias}_ref") == F.col(f"{alias}_ext"), "left"
                )
                value = F.coalesce(F.col(alias).cast("string"), raw)  # a cell without a term keeps its text
            elif ctype == "date":
                value = F.date_format(flexible_date(raw), "yyyy-MM-dd")
            else:
                value = raw
            cells.append(F.struct(F.lit(cid).alias("k"), value.alias("v")))
        parts.append(joins.select(
            "project_id", F.lit(f["uid"]).alias("uid"), F.col("position").cast("int"),
            F.to_json(F.map_from_entries(F.array(*cells))).alias("row_json"),
        ))
    out = spark.createDataFrame([], "project_id bigint, uid string, position int, row_json string")
    for p in parts:
        out = out.unionByName(p)
    return out


def with_new_terms(terms: DataFrame, fresh_terms: DataFrame) -> DataFrame:
    columns = ["vocabulary_id", "external_id", "name", "name_ca", "id"]
    return terms.select(*columns).unionByName(fresh_terms.select(*columns))


ATTACHMENT_KEYS = {key for key, _ in lookups.ATTACHMENT_LISTS}


def _is_plain(field: dict) -> bool:
    """Whether a field takes its value without terms or table rows."""
    is_table = field["field_type"] == "plugin" and field["plugin_type"] == "table"
    return field["field_type"] != "vocabulary_options" and not is_table


def light_records(overlaid: DataFrame, fields: list[dict]) -> DataFrame:
    """Records without their attachments, which make up most of a document; only plain fields need these."""
    heavy = ATTACHMENT_KEYS - {f["source_key"] for f in fields if not _is_plain(f)}
    return overlaid.withColumn("record", F.map_filter("record", lambda k, v: ~k.isin(sorted(heavy))))


def field_values(
    overlaid: DataFrame, fields: list[dict], terms: DataFrame, fresh_terms: DataFrame, light: DataFrame | None = None
) -> DataFrame:
    """Every mapped field of every project as a typed portal value (JSON text).

    single-select -> term id (existing or newly created), multiple-select ->
    list of term id texts in source order (the `nom` without a vocabulary),
    localized_string -> {"ca": text}, date -> ISO date, table -> normalized
    rows, anything else unchanged. Output: (project_id, uid, field_type, value_json).
    `light` may give the records as `light_records` leaves them; then the whole
    ones are read only for fields that hold attachments.
    """
    whole, overlaid = overlaid, overlaid if light is None else light
    usable = [f for f in fields if f["uid"] not in lookups.DERIVED_FIELD_UIDS and f["source_key"]]
    single = inv.single_terms(overlaid, usable, terms)
    created = fresh_terms.select("vocabulary_id", F.col("name").alias("value"), F.col("id").alias("new_id")).where(
        F.col("external_id").isNull()
    )
    single_v = single.join(created, ["vocabulary_id", "value"], "left").select(
        "project_id", "uid", F.lit("vocabulary_options").alias("field_type"),
        F.to_json(F.array(F.coalesce("term_id", "new_id"))).alias("j"),
    ).select("project_id", "uid", "field_type", F.regexp_extract("j", r"(?s)^\[(.*)\]$", 1).alias("value_json"))

    multi = inv.multi_terms(overlaid, usable, terms)
    created_ext = fresh_terms.where(F.col("external_id").isNotNull()).select(
        "vocabulary_id", F.col("external_id").alias("source_id"), F.col("id").alias("new_id")
    )
    resolved = multi.join(created_ext, ["vocabulary_id", "source_id"], "left").select(
        "project_id", "uid", "position",
        F.when(F.col("vocabulary_id").isNull(), F.col("name"))
        .otherwise(F.coalesce("term_id", "new_id").cast("string")).alias("v"),
    )
    multi_fields = [f for f in usable if f["field_type"] == "vocabulary_options" and f["vocabulary_type"] == "multiple_select"]
    multi_rows = inv._field_rows(overlaid, multi_fields) if multi_fields else None
    if multi_rows is not None:
        lists = resolved.groupBy("project_id", "uid").agg(
            F.transform(F.array_sort(F.collect_list(F.struct("position", "v"))), lambda x: x.getField("v")).alias("l")
        )
        multi_v = multi_rows.select("project_id", "uid").join(lists, ["project_id", "uid"], "left").select(
            "project_id", "uid", F.lit("vocabulary_options").alias("field_type"),
            F.to_json(F.coalesce("l", F.array().cast("array<string>"))).alias("value_json"),
        )
    else:
        multi_v = None

    plain = [f for f in usable if _is_plain(f)]
    attached = [f for f in plain if f["source_key"] in ATTACHMENT_KEYS]
    parts = [single_v] + ([multi_v] if multi_v is not None else [])
    for records, chosen in ((overlaid, [f for f in plain if f not in attached]), (whole, attached)):
        if not chosen:
            continue
        # Text and date have projections of their own: repeated in every branch, they would exceed what can be compiled.
        rows = inv._field_rows(records, chosen).withColumn("source", F.try_variant_get("value", "$", "string"))
        rows = rows.withColumn("text", inv.value_rules(F.col("uid"), F.col("source")))
        is_date, text = F.col("field_type") == "date", F.col("text")
        rows = rows.withColumn("iso", F.when(is_date, F.date_format(flexible_date(text), "yyyy-MM-dd")))
        json_text = F.regexp_extract(F.to_json(F.array(text)), r"(?s)^\[(.*)\]$", 1)
        typed = (
            F.when(F.col("field_type") == "localized_string", F.to_json(F.create_map(F.lit("ca"), text)))
            .when(is_date & ~is_blank(text), F.coalesce(F.concat(F.lit('"'), "iso", F.lit('"')), F.lit("null")))
            .when(is_date | text.eqNullSafe(F.col("source")), F.to_json("value"))
            .when(text.isNull(), F.lit("null"))
            .otherwise(json_text)
        )
        parts.append(rows.select("project_id", "uid", "field_type", typed.alias("value_json")))
    tables = table_fields(overlaid, usable, with_new_terms(terms, fresh_terms))
    table_v = tables.groupBy("project_id", "uid").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("position", "row_json"))), lambda x: x.getField("row_json")).alias("rows")
    ).select(
        "project_id", "uid", F.lit("plugin").alias("field_type"),
        F.concat(F.lit("["), F.array_join("rows", ","), F.lit("]")).alias("value_json"),
    )
    mapped = _mapped_tables(usable)
    if mapped:  # a project without rows has an empty table
        every = inv._field_rows(overlaid, mapped).select("project_id", "uid", "field_type")
        parts.append(every.join(table_v.drop("field_type"), ["project_id", "uid"], "left").select(
            "project_id", "uid", "field_type", F.coalesce("value_json", F.lit("[]")).alias("value_json")
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


#: Attributes of a portal document that come from the project itself, not from a mapped field.
DERIVED_ATTRIBUTES = ("external_id", "title_translations", "tipus-projecte-tipus-concatenation", "gallery", "documents")


def project_documents(values: DataFrame, core: DataFrame, links: DataFrame, template: str = "{}") -> DataFrame:
    """One portal document per project, written over a template document.

    Field values become `data.attributes`, with the derived title, external id,
    type label and attachment lists added. What else the template (JSON) holds
    stays as it is. Keys are sorted so documents are byte-stable across runs.
    """
    outer = json.loads(template)
    data = outer.pop("data", {})
    preset = {k: v for k, v in data.pop("attributes", {}).items() if k not in DERIVED_ATTRIBUTES}
    as_text = lambda value: json.dumps(value, ensure_ascii=False)
    members = lambda held: "".join(f"{as_text(k)}:{as_text(v)}," for k, v in held.items())
    attrs = values.groupBy("project_id").agg(
        F.array_sort(F.collect_list(F.struct("uid", "value_json"))).alias("fields")
    )
    if preset:
        given = F.array(*(F.struct(F.lit(k).alias("uid"), F.lit(as_text(v)).alias("value_json")) for k, v in preset.items()))
        own = F.transform("fields", lambda x: x.getField("uid"))
        kept = F.filter(given, lambda x: ~F.array_contains(own, x.getField("uid")))
        attrs = attrs.withColumn("fields", F.array_sort(F.concat("fields", kept)))
    joined = attrs.join(core, "project_id", "inner").join(links, "project_id", "inner")
    field_json = F.transform(
        "fields",
        lambda x: F.concat(
            F.regexp_extract(F.to_json(F.array(x.getField("uid"))), r"(?s)^\[(.*)\]$", 1),
            F.lit(":"),
            F.coalesce(x.getField("value_json"), F.lit("null")),
        ),
    )
    derived = F.concat_ws(
        ",",
        F.concat(F.lit('"external_id":'), F.regexp_extract(F.to_json(F.array("external_id")), r"(?s)^\[(.*)\]$", 1)),
        F.concat(F.lit('"title_translations":'), F.to_json(F.create_map(F.lit("ca"), F.col("title_ca")))),
        F.concat(F.lit('"tipus-projecte-tipus-concatenation":'), F.to_json(F.create_map(F.lit("ca"), F.col("type_label")))),
        F.concat(F.lit('"gallery":'), F.to_json("gallery")),
        F.concat(F.lit('"documents":'), F.to_json("documents", {"ignoreNullFields": "false"})),
    )
    body = F.concat(
        F.lit(f'{{{members(outer)}"data":{{{members(data)}"attributes":{{'),
        F.concat_ws(",", F.array_join(F.filter(field_json, lambda s: ~s.startswith('"external_id":')), ","), derived),
        F.lit("}}}"),
    )
    return joined.select("project_id", "external_id", body.alias("document"))
