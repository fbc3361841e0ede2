"""Investment projects: index + detail documents + field metadata -> portal records.

Detail documents are parsed once into a `map<string, variant>` per project
(the overlaid source record). Field conversion works on the long form
(project, uid, value), so the plan does not grow with the number of fields,
and every lookup (field metadata, vocabulary terms, stored files) is an
equi-join. Attachment contents are reduced to their SHA-256 right after
extraction, so large base64 payloads never travel through a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from civicledger import lookups
from civicledger.functions.dates import flexible_date
from civicledger.functions.text import is_blank
from civicledger.session import cut_lineage

RECORD_LIST_KEY = {"new": "detallobrainv", "old": "detallobre2"}
FILE_SUFFIX = {"new": "-new.json", "old": ".json"}

ATTACHMENT_TYPE = "array<struct<id:bigint,codi:string,nom:string,filename:string,content:string>>"
LIST_ITEM_TYPE = "array<struct<id:string,nom:string>>"
STATUS_TYPE = "array<struct<codi:string,nom:string,data:string,descripcio:string>>"


def latest_index(index: DataFrame) -> DataFrame:
    """One entry per project id: the entry with the highest index position wins,
    even where its values are null."""
    cols = [c for c in index.columns if c != "id"]
    best = index.groupBy("id").agg(F.max_by(F.struct(*cols), F.col("index_pos")).alias("e"))
    return best.select("id", *(F.col(f"e.{c}").alias(c) for c in cols))


def detail_records(details: DataFrame, index_latest: DataFrame, layout: str = "new") -> tuple[DataFrame, DataFrame]:
    """The first record of each indexed project's document in the chosen layout.

    Returns (records, rejects): records carry `project_id`, `file_name` and the
    record as `map<string, variant>`; rejects list indexed ids without a document.
    File names must be unique: bodies are never shuffled to find copies.
    """
    docs = (
        details.where(F.col("layout") == layout)
        .where(F.col("file_name") == F.concat(F.col("project_id").cast("string"), F.lit(FILE_SUFFIX[layout])))
    )
    record = F.try_variant_get(
        F.try_parse_json("body"), f"$.items[0].{RECORD_LIST_KEY[layout]}[0]", "map<string,variant>"
    )
    parsed = docs.join(index_latest.select(F.col("id").alias("project_id")), "project_id", "left_semi").select(
        "project_id", "file_name",
        record.alias("record"),
    ).where(F.col("record").isNotNull())
    rejects = index_latest.select(F.col("id").alias("project_id")).join(parsed, "project_id", "left_anti").select(
        "project_id", F.lit(f"no_{layout}_document").alias("reason")
    )
    return parsed, rejects


def _variant_of(c: Column) -> Column:
    """A scalar column as a variant (null stays a JSON null)."""
    listed = F.to_json(F.array(c))
    return F.parse_json(F.substr(listed, F.lit(2), F.length(listed) - 2))


def overlay_index(records: DataFrame, index_latest: DataFrame, extra: Sequence[str] = lookups.INDEX_EXTRA_FIELDS) -> DataFrame:
    """Set the index's extra fields on each record; the index wins even with null."""
    idx = index_latest.select(F.col("id").alias("project_id"), *extra)
    extras = F.create_map(*(x for f in extra for x in (F.lit(f), _variant_of(F.col(f)))))
    kept = F.map_filter("record", lambda k, v: ~k.isin(list(extra)))
    return records.join(idx, "project_id", "inner").select(
        "project_id", "file_name", F.map_concat(kept, extras).alias("record")
    )


def source_values(overlaid: DataFrame) -> DataFrame:
    """Long form: one row per (project, source key), values as JSON text."""
    return overlaid.select("project_id", F.explode("record").alias("source_key", "value")).select(
        "project_id", "source_key", F.to_json("value").alias("value_json")
    )


def record_text(key: str) -> Column:
    """A record value as text (numbers print as JSON numbers); null when absent or null."""
    return F.try_variant_get(F.try_element_at(F.col("record"), F.lit(key)), "$", "string")


def record_list(key: str, element_type: str) -> Column:
    return F.try_variant_get(F.try_element_at(F.col("record"), F.lit(key)), "$", element_type)


def detail_summary(records: DataFrame) -> DataFrame:
    """File, code, sorted keys and attachment count of each raw record."""
    lists = [k for k, _ in lookups.ATTACHMENT_LISTS]
    count = sum(
        (F.coalesce(F.size(record_list(k, "array<variant>")), F.lit(0)) for k in lists), F.lit(0)
    )
    return records.select(
        "project_id", "file_name", record_text("codi").alias("record_codi"),
        F.array_sort(F.map_keys("record")).alias("record_keys"),
        count.cast("int").alias("attachments"),
    )


def schema_drift(overlaid: DataFrame, key_map: Sequence[tuple[str, str]] = lookups.INVESTMENT_KEY_MAP) -> DataFrame:
    """Source keys the key map does not know, with how many projects carry each."""
    known = [k for k, _ in key_map]
    keys = overlaid.select("project_id", F.explode(F.map_keys("record")).alias("source_key"))
    return keys.where(~F.col("source_key").isin(known)).groupBy("source_key").agg(
        F.count(F.lit(1)).alias("projects")
    )


def field_table(metadata: DataFrame, key_map: Sequence[tuple[str, str]] = lookups.INVESTMENT_KEY_MAP) -> list[dict]:
    """Field metadata as configuration: uid, type, source key (first mapped key),
    vocabulary id and options. The metadata has one row per field of the portal's
    form and does not grow with the data."""
    fields = metadata.select(
        "uid", "field_type", "options",
        F.get_json_object("options", "$.vocabulary_id").cast("bigint").alias("vocabulary_id"),
        F.get_json_object("options", "$.configuration.vocabulary_type").alias("vocabulary_type"),
        F.get_json_object("options", "$.configuration.plugin_type").alias("plugin_type"),
    )
    rows = fields.collect()
    first_key: dict[str, str] = {}
    for key, uid in key_map:
        first_key.setdefault(uid, key)
    return [dict(r.asDict(), source_key=first_key.get(r.uid)) for r in rows]


def value_rules(uid: Column, text: Column, rules: Sequence[tuple[str, str, str | None]] = lookups.INVESTMENT_VALUE_RULES) -> Column:
    """Exact per-field replacements (a rule may turn a value into null)."""
    out = text
    for rule_uid, value, replacement in reversed(rules):
        out = F.when((uid == rule_uid) & (text == value), F.lit(replacement).cast("string")).otherwise(out)
    return out


def _field_rows(overlaid: DataFrame, fields: list[dict]) -> DataFrame:
    """One row per (project, field) with the field's source value as variant."""
    entries = F.array(
        *(
            F.struct(
                F.lit(f["uid"]).alias("uid"),
                F.lit(f["field_type"]).alias("field_type"),
                F.lit(f["source_key"]).cast("string").alias("source_key"),
                F.lit(f["vocabulary_id"]).cast("bigint").alias("vocabulary_id"),
                F.try_element_at(F.col("record"), F.lit(f["source_key"]).cast("string")).alias("value"),
            )
            for f in fields
        )
    )
    return overlaid.select("project_id", F.inline(entries))  # no row carries the whole record


def terms_by_name(terms: DataFrame) -> DataFrame:
    """Smallest term id per (vocabulary, name), matching either name column."""
    names = terms.select(
        "vocabulary_id", "id", F.explode(F.array_distinct(F.array("name_ca", "name"))).alias("term_name")
    ).where(F.col("term_name").isNotNull())
    return names.groupBy("vocabulary_id", "term_name").agg(F.min("id").alias("term_id"))


def terms_by_external_id(terms: DataFrame) -> DataFrame:
    return terms.where(F.col("external_id").isNotNull()).groupBy("vocabulary_id", "external_id").agg(
        F.min("id").alias("term_id")
    )


def single_terms(overlaid: DataFrame, fields: list[dict], terms: DataFrame) -> DataFrame:
    """Single-select vocabulary fields resolved to term ids by name."""
    chosen = [f for f in fields if f["field_type"] == "vocabulary_options" and f["vocabulary_type"] == "single_select"]
    if not chosen:
        return overlaid.sparkSession.createDataFrame(
            [], "project_id bigint, uid string, source_key string, value string, term_id bigint, needs_term boolean, vocabulary_id bigint"
        )
    rows = _field_rows(overlaid, chosen)
    value = value_rules(F.col("uid"), F.try_variant_get("value", "$", "string"))
    valued = rows.select("project_id", "uid", "source_key", "vocabulary_id", value.alias("value"))
    matched = valued.join(
        terms_by_name(terms).withColumnRenamed("term_name", "value"), ["vocabulary_id", "value"], "left"
    )
    blank = is_blank(F.col("value"))
    return matched.select(
        "project_id", "uid", "source_key", "value",
        F.when(~blank, F.col("term_id")).alias("term_id"),
        (~blank & F.col("term_id").isNull()).alias("needs_term"),
        "vocabulary_id",
    )


def multi_terms(overlaid: DataFrame, fields: list[dict], terms: DataFrame) -> DataFrame:
    """Multiple-select fields, element by element in list order, to term ids by external id."""
    chosen = [f for f in fields if f["field_type"] == "vocabulary_options" and f["vocabulary_type"] == "multiple_select"]
    if not chosen:
        return overlaid.sparkSession.createDataFrame(
            [], "project_id bigint, uid string, position int, source_id string, name string, term_id bigint, needs_term boolean, vocabulary_id bigint"
        )
    rows = _field_rows(overlaid, chosen)
    items = rows.select(
        "project_id", "uid", "vocabulary_id",
        F.posexplode(F.try_variant_get("value", "$", LIST_ITEM_TYPE)).alias("pos", "item"),
    )
    flat = items.select(
        "project_id", "uid", "vocabulary_id", (F.col("pos") + 1).alias("position"),
        F.col("item.id").alias("source_id"), F.col("item.nom").alias("name"),
    )
    matched = flat.join(
        terms_by_external_id(terms).withColumnRenamed("external_id", "source_id"), ["vocabulary_id", "source_id"], "left"
    )
    return matched.select(
        "project_id", "uid", "position", "source_id", "name", "term_id",
        F.col("term_id").isNull().alias("needs_term"), "vocabulary_id",
    )


def new_terms(single: DataFrame, multi: DataFrame, terms: DataFrame) -> DataFrame:
    """Terms the projects use but the vocabulary lacks, each created once.

    The id is derived from the term key (64-bit hash placed above 2^62), so a
    rerun gives the same id without any global numbering step.
    """
    from_single = single.where("needs_term").select(
        "vocabulary_id", F.lit(None).cast("string").alias("external_id"), F.col("value").alias("name")
    ).distinct()
    from_multi = multi.where("needs_term").groupBy("vocabulary_id", F.col("source_id").alias("external_id")).agg(
        F.min_by("name", F.struct("project_id", "position")).alias("name")
    )
    missing = from_single.unionByName(from_multi)
    key_hash = F.xxhash64(
        F.col("vocabulary_id"), F.coalesce(F.col("external_id"), F.lit("\u0000")), F.coalesce(F.col("name"), F.lit("\u0000"))
    )
    base = F.lit(1 << 62).cast("bigint")
    return missing.select(
        "vocabulary_id", "external_id", "name", F.col("name").alias("name_ca"),
        (base + F.pmod(key_hash, base)).alias("id"),
    )


def core_attributes(overlaid: DataFrame) -> DataFrame:
    """External id (code), title, cleaned status and geometry, and the type label."""
    estat = record_text("estat")
    wkt = record_text("wkt")
    return overlaid.select(
        "project_id",
        record_text("codi").alias("external_id"),
        record_text("nom_projecte").alias("title_ca"),
        value_rules(F.lit("estat"), estat).alias("estat"),
        value_rules(F.lit("wkt"), wkt).alias("wkt"),
        F.concat(
            F.coalesce(record_text("tipus_projecte"), F.lit("")), F.lit(" - "), F.coalesce(record_text("tipus"), F.lit(""))
        ).alias("type_label"),
    )


def attachments(overlaid: DataFrame, lists: Sequence[tuple[str, str]] = lookups.ATTACHMENT_LISTS) -> DataFrame:
    """Gallery images and documents of each record, blank files dropped, content hashed."""
    entries = F.array(
        *(
            F.struct(
                F.lit(order).alias("key_order"), F.lit(key).alias("source_key"), F.lit(collection).alias("collection"),
                record_list(key, ATTACHMENT_TYPE).alias("items"),
            )
            for order, (key, collection) in enumerate(lists)
        )
    )
    per_list = overlaid.select("project_id", F.inline(entries))
    items = per_list.select(
        "project_id", "key_order", "source_key", "collection",
        F.posexplode("items").alias("pos", "a"),
    ).where(~is_blank(F.col("a.content")))
    w = Window.partitionBy("project_id", "collection").orderBy("key_order", "pos")
    content = F.translate(F.col("a.content"), "\r\n", "")
    return items.select(
        "project_id", "collection", "source_key",
        (F.col("pos") + 1).cast("int").alias("position"),
        F.row_number().over(w).cast("int").alias("collection_rank"),
        F.col("a.id").alias("attachment_id"),
        F.col("a.codi").alias("code"),
        F.col("a.nom").alias("name"),
        F.col("a.filename").alias("file_name"),
        content.alias("content"),
        F.sha2(content, 256).alias("content_sha256"),
        F.to_json(F.struct(F.col("a.id").alias("id"), F.col("a.codi").alias("code")), {"ignoreNullFields": "false"}).alias("description"),
    )


def attachment_links(overlaid: DataFrame, files: DataFrame, stored: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Ordered gallery URLs and document entries per project, from stored files.

    Returns (links, rejects): a project with any attachment that has no stored
    file has no link row and is rejected.
    """
    store = stored.groupBy("content_sha256").agg(
        F.min_by(F.struct("file_name", "url", "human_readable_url", "file_size"), F.col("file_id")).alias("f")
    )
    linked = files.drop("content").join(store, "content_sha256", "left")
    per_project = linked.groupBy("project_id").agg(
        F.count(F.when(F.col("f").isNull(), 1)).alias("missing"),
        F.array_sort(F.collect_list(F.when(
            F.col("collection") == "gallery", F.struct("collection_rank", F.col("f.url").alias("url"))
        ))).alias("g"),
        F.array_sort(F.collect_list(F.when(
            F.col("collection") == "documents",
            F.struct(
                "collection_rank",
                F.struct(
                    F.col("f.file_name").alias("file_name"), F.col("f.url").alias("url"),
                    F.col("f.human_readable_url").alias("human_readable_url"),
                    F.col("f.file_size").alias("file_size"), F.col("name").alias("nom"),
                ).alias("d"),
            ),
        ))).alias("docs"),
    )
    projects = overlaid.select("project_id")
    joined = projects.join(per_project, "project_id", "left")
    ok = F.coalesce(F.col("missing"), F.lit(0)) == 0
    links = joined.where(ok).select(
        "project_id",
        F.coalesce(F.transform("g", lambda x: x.getField("url")), F.array().cast("array<string>")).alias("gallery"),
        F.coalesce(
            F.transform("docs", lambda x: x.getField("d")),
            F.array().cast("array<struct<file_name:string,url:string,human_readable_url:string,file_size:bigint,nom:string>>"),
        ).alias("documents"),
    )
    rejects = joined.where(~ok).select("project_id", F.lit("attachment_not_stored").alias("reason"))
    return links, rejects


def status_history(overlaid: DataFrame) -> DataFrame:
    """The estats table sorted by code (ties in list order)."""
    items = overlaid.select("project_id", F.posexplode(record_list("estats", STATUS_TYPE)).alias("pos", "s"))
    w = Window.partitionBy("project_id").orderBy(F.col("s.codi").asc_nulls_first(), "pos")
    return items.select(
        "project_id",
        F.row_number().over(w).cast("int").alias("position"),
        F.col("s.codi").alias("status_id"), F.col("s.nom").alias("status_name"),
        F.col("s.data").alias("data"), F.col("s.descripcio").alias("descripcio"),
    )


def project_dates(overlaid: DataFrame, fields: list[dict]) -> tuple[DataFrame, DataFrame]:
    """Date fields normalized to ISO dates. Returns (dates, rejects)."""
    date_fields = [f for f in fields if f["field_type"] == "date"]
    spark = overlaid.sparkSession
    keyed = [f for f in date_fields if f["source_key"] is not None]
    unkeyed = [f for f in date_fields if f["source_key"] is None]
    unmapped = spark.createDataFrame([(f["uid"], "no_source_key") for f in unkeyed], "uid string, reason string")
    if not keyed:
        empty = spark.createDataFrame([], "project_id bigint, uid string, raw string, date date, status string")
        return empty, unmapped
    rows = _field_rows(overlaid, keyed)
    raw = F.try_variant_get("value", "$", "string")
    parsed = rows.select("project_id", "uid", raw.alias("raw")).withColumn("date", flexible_date(F.col("raw")))
    status = F.when(is_blank(F.col("raw")), "blank").when(F.col("date").isNotNull(), "ok").otherwise("invalid")
    dates = parsed.select(
        "project_id", "uid", "raw", F.when(status == "ok", F.col("date")).alias("date"), status.alias("status")
    )
    return dates, unmapped


def stale_projects(sources: DataFrame | Sequence[DataFrame], portal: DataFrame, allow_empty: bool = False) -> DataFrame:
    """Published projects whose code (`codi`) is in none of the source lists (null codes count as stale)."""
    lists = [sources] if isinstance(sources, DataFrame) else sources
    codes = reduce(DataFrame.unionByName, (s.select(F.col("codi").alias("external_id")) for s in lists))
    live = codes.where(F.col("external_id").isNotNull()).distinct()
    if not allow_empty and live.isEmpty():
        raise ValueError("no live project codes: refusing to mark every published project stale")
    return portal.join(live, "external_id", "left_anti").select("id", "external_id")


def sync_actions(portal: DataFrame, source_codes: DataFrame, stale: DataFrame) -> DataFrame:
    """delete / update / keep per published project, insert per new source code."""
    src = source_codes.select("external_id").where(F.col("external_id").isNotNull()).distinct()
    marked = portal.select("id", "external_id").join(
        stale.select("id", F.lit(True).alias("is_stale")), "id", "left"
    ).join(src.select("external_id", F.lit(True).alias("in_source")), "external_id", "left")
    action = (
        F.when(F.col("is_stale"), "delete").when(F.col("in_source"), "update").otherwise("keep")
    )
    existing = marked.select("id", "external_id", action.alias("action"))
    inserts = src.join(portal.select("external_id"), "external_id", "left_anti").select(
        F.lit(None).cast("bigint").alias("id"), "external_id", F.lit("insert").alias("action")
    )
    return existing.unionByName(inserts)


def sync_decisions(sources: dict[str, DataFrame], portal: DataFrame) -> DataFrame:
    """What to do with every project code, given any number of named source lists.

    Each list and the published projects have a column `external_id`. Adds for
    each list `in_<name>`, whether it holds the code, then `published`, the number
    of published projects with it, and `action`: delete if no list holds the
    code, insert if none is published, else update. Null codes in lists are
    ignored; published projects without a code are deleted. Codes compare exactly.
    If all lists are empty, an error is raised, for that would delete everything.
    """
    flags = [f"in_{name}" for name in sources]

    def marked(rows: DataFrame, flag: str | None) -> DataFrame:
        held = (F.lit(f == flag).alias(f) for f in flags)
        return rows.select("external_id", *held, F.lit(int(flag is None)).cast("long").alias("published"))

    lists = [marked(rows.where(F.col("external_id").isNotNull()), flag) for rows, flag in zip(sources.values(), flags)]
    codes = reduce(DataFrame.union, lists, marked(portal, None)).groupBy("external_id")
    codes = cut_lineage(codes.agg(*(F.bool_or(f).alias(f) for f in flags), F.sum("published").alias("published")))
    live = reduce(Column.__or__, (F.col(f) for f in flags), F.lit(False))
    if codes.where(live).isEmpty():
        raise ValueError("all source lists are empty: refusing to delete every published project")
    action = F.when(~live, "delete").when(F.col("published") == 0, "insert").otherwise("update")
    return codes.withColumn("action", action)


def synced_portal(portal: DataFrame, actions: DataFrame, source: DataFrame) -> DataFrame:
    """The published projects after the actions: deleted ones are gone, inserted ones
    have no id yet, and projects that the source holds carry its title."""
    titles = source.where(F.col("external_id").isNotNull()).groupBy("external_id").agg(F.min("title_ca").alias("new_title"))
    old = portal.select("id", "title")
    left = actions.where(F.col("action") != "delete").join(old, "id", "left").join(titles, "external_id", "left")
    title = F.when(F.col("action").isin("insert", "update"), F.coalesce("new_title", "title")).otherwise(F.col("title"))
    return left.select("id", "external_id", title.alias("title"))


def amounts_by_service(index_latest: DataFrame) -> DataFrame:
    """Projects and total index amount per managing service and project type."""
    return index_latest.groupBy("nom_servei_gestor", "tipus").agg(
        F.count(F.lit(1)).alias("projects"),
        F.count("import").alias("with_amount"),
        F.sum("import").cast("double").alias("total_import"),
    )
