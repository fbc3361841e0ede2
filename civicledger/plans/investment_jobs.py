"""Investment project jobs over a folder of landed tables.

Tables: `project_index`, `project_details`, `field_metadata`,
`vocabulary_terms`, `stored_files`, `portal_projects`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicledger.operators import investment_fields as fv
from civicledger.operators import investments as inv
from civicledger.session import cut_lineage, read_table, store_path
from civicledger.sources import sinks


def _index_latest(spark: SparkSession, tables: str) -> DataFrame:
    return inv.latest_index(read_table(spark, tables, "project_index"))


def _records(spark: SparkSession, tables: str, layout: str = "new") -> tuple[DataFrame, DataFrame]:
    return inv.detail_records(read_table(spark, tables, "project_details"), _index_latest(spark, tables), layout)


def _overlaid(spark: SparkSession, tables: str) -> DataFrame:
    records, _ = _records(spark, tables)
    return inv.overlay_index(records, _index_latest(spark, tables))


def _store_rejects(spark: SparkSession, tables: str, name: str, rejects: DataFrame) -> None:
    rejects.write.mode("overwrite").parquet(f"{store_path(spark, 'investments', tables)}/{name}_rejects")


def _fields(spark: SparkSession, tables: str) -> list[dict]:
    return inv.field_table(read_table(spark, tables, "field_metadata"))


def _terms(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "vocabulary_terms")


def project_index_latest(spark: SparkSession, tables: str) -> DataFrame:
    """Current index entry per project id (later entries win)."""
    return _index_latest(spark, tables).select(
        "id", "index_pos", "codi", "element", "import", "tipus", "tipus_projecte", "nom_servei_gestor"
    )


def project_detail_records(spark: SparkSession, tables: str) -> DataFrame:
    """One parsed detail record per indexed project (new layout); indexed projects without a document are stored as rejects."""
    records, missing = _records(spark, tables)
    _store_rejects(spark, tables, "detail_records", missing)
    return inv.detail_summary(records)


def project_source_values(spark: SparkSession, tables: str) -> DataFrame:
    """Overlaid source record of every project in long form."""
    return inv.source_values(_overlaid(spark, tables))


def project_schema_drift(spark: SparkSession, tables: str) -> DataFrame:
    return inv.schema_drift(_overlaid(spark, tables))


def project_single_terms(spark: SparkSession, tables: str) -> DataFrame:
    single = inv.single_terms(_overlaid(spark, tables), _fields(spark, tables), _terms(spark, tables))
    return single.select("project_id", "uid", "source_key", "value", "term_id", "needs_term")


def project_multi_terms(spark: SparkSession, tables: str) -> DataFrame:
    multi = inv.multi_terms(_overlaid(spark, tables), _fields(spark, tables), _terms(spark, tables))
    return multi.select("project_id", "uid", "position", "source_id", "name", "term_id", "needs_term")


def _new_terms(spark: SparkSession, tables: str, overlaid: DataFrame, fields: list[dict]) -> DataFrame:
    terms = _terms(spark, tables)
    return inv.new_terms(inv.single_terms(overlaid, fields, terms), inv.multi_terms(overlaid, fields, terms), terms)


def _document_terms(spark: SparkSession, tables: str, overlaid: DataFrame, fields: list[dict]) -> DataFrame:
    """New terms of select fields and of table cells, which the portal documents refer to."""
    terms = _terms(spark, tables)
    listed = inv.multi_terms(overlaid, fields, terms).where("needs_term")
    cells = fv.cell_terms(overlaid, fields, terms)
    return inv.new_terms(inv.single_terms(overlaid, fields, terms), listed.select(*cells.columns).unionByName(cells), terms)


def new_vocabulary_terms(spark: SparkSession, tables: str) -> DataFrame:
    """Missing vocabulary terms, each created once, appended to the stored vocabulary."""
    overlaid = _overlaid(spark, tables)
    fresh = _new_terms(spark, tables, overlaid, _fields(spark, tables))
    existing_ids = _terms(spark, tables).select("id")
    if not fresh.join(existing_ids, "id", "left_semi").isEmpty():
        raise ValueError("a new term id collides with an existing term id")
    if not fresh.groupBy("id").count().where(F.col("count") > 1).isEmpty():
        raise ValueError("two new terms share an id")
    root = store_path(spark, "investments", tables)
    vocabulary = _terms(spark, tables).select("id", "vocabulary_id", "external_id", "name", "name_ca").unionByName(
        fresh.select("id", "vocabulary_id", "external_id", "name", "name_ca")
    )
    sinks.write_snapshot(vocabulary, f"{root}/vocabulary_terms")
    return fresh.select("vocabulary_id", "external_id", "name", "name_ca", "id")


def project_core_attributes(spark: SparkSession, tables: str) -> DataFrame:
    return inv.core_attributes(_overlaid(spark, tables))


def project_attachments(spark: SparkSession, tables: str) -> DataFrame:
    return inv.attachments(_overlaid(spark, tables))


def project_attachment_links(spark: SparkSession, tables: str) -> DataFrame:
    overlaid = _overlaid(spark, tables)
    links, unlinked = inv.attachment_links(overlaid, inv.attachments(overlaid), read_table(spark, tables, "stored_files"))
    _store_rejects(spark, tables, "attachment_links", unlinked)
    return links


def project_status_history(spark: SparkSession, tables: str) -> DataFrame:
    return inv.status_history(_overlaid(spark, tables))


def project_table_fields(spark: SparkSession, tables: str) -> DataFrame:
    """Rows of table-valued fields with configured columns, term ids and ISO dates."""
    overlaid, fields = cut_lineage(_overlaid(spark, tables)), _fields(spark, tables)
    terms = fv.with_new_terms(_terms(spark, tables), _document_terms(spark, tables, overlaid, fields))
    return fv.table_fields(overlaid, fields, terms)


def project_dates(spark: SparkSession, tables: str) -> DataFrame:
    dates, unmapped = inv.project_dates(_overlaid(spark, tables), _fields(spark, tables))
    invalid = dates.where(F.col("status") == "invalid").select("project_id", "uid", F.lit("invalid_date").alias("reason"))
    _store_rejects(spark, tables, "dates", invalid.unionByName(unmapped.select("uid", "reason"), allowMissingColumns=True))
    return dates


def project_field_values(spark: SparkSession, tables: str) -> DataFrame:
    """Every mapped field of every project as a typed portal value."""
    overlaid = cut_lineage(_overlaid(spark, tables))  # documents are read and parsed once
    return _field_values(spark, tables, overlaid, _fields(spark, tables))[0]


def _field_values(spark: SparkSession, tables: str, overlaid: DataFrame, fields: list[dict]) -> tuple[DataFrame, DataFrame]:
    """Typed values and the new terms that they refer to, which are found once and stored."""
    light = cut_lineage(fv.light_records(overlaid, fields))
    fresh = cut_lineage(_document_terms(spark, tables, light, fields))
    return fv.field_values(overlaid, fields, _terms(spark, tables), fresh, light), fresh


def project_documents(spark: SparkSession, tables: str) -> DataFrame:
    """One portal JSON document per project."""
    overlaid = cut_lineage(_overlaid(spark, tables))
    values, _ = _field_values(spark, tables, overlaid, _fields(spark, tables))
    links, _ = inv.attachment_links(overlaid, inv.attachments(overlaid), read_table(spark, tables, "stored_files"))
    return fv.project_documents(values, inv.core_attributes(overlaid), links)


def investment_projects(spark: SparkSession, tables: str) -> DataFrame:
    """Whole investment job: documents per project plus new terms, attachments,
    drift and rejects, all written under the store; returns the documents."""
    root = store_path(spark, "investments", tables)
    records, missing = _records(spark, tables)
    overlaid = cut_lineage(inv.overlay_index(records, _index_latest(spark, tables)))
    fields = _fields(spark, tables)
    values, fresh = _field_values(spark, tables, overlaid, fields)
    files = inv.attachments(overlaid)
    links, unlinked = inv.attachment_links(overlaid, files, read_table(spark, tables, "stored_files"))
    dates, unmapped = inv.project_dates(overlaid, fields)
    documents = fv.project_documents(values, inv.core_attributes(overlaid), links)
    fresh.write.mode("overwrite").parquet(f"{root}/new_terms")
    files.drop("content").write.mode("overwrite").parquet(f"{root}/attachments")
    inv.schema_drift(overlaid).write.mode("overwrite").parquet(f"{root}/schema_drift")
    rejects = (
        missing.select(F.col("project_id"), F.lit(None).cast("string").alias("uid"), "reason")
        .unionByName(unlinked.select("project_id", F.lit(None).cast("string").alias("uid"), "reason"))
        .unionByName(dates.where(F.col("status") == "invalid").select("project_id", "uid", F.lit("invalid_date").alias("reason")))
        .unionByName(unmapped.select(F.lit(None).cast("bigint").alias("project_id"), "uid", "reason"))
    )
    rejects.write.mode("overwrite").parquet(f"{root}/rejects")
    return sinks.write_snapshot(documents, f"{root}/project_documents")


def stale_portal_projects(spark: SparkSession, tables: str) -> DataFrame:
    """Published projects whose code is in no source list."""
    return inv.stale_projects(read_table(spark, tables, "project_index"), read_table(spark, tables, "portal_projects"))


def sync_investment_projects(spark: SparkSession, tables: str) -> DataFrame:
    """insert / update / delete / keep actions against the published projects.

    The projects that remain, with the inserted ones, are stored as the new
    snapshot of the target; deleted ones are not in it."""
    overlaid = _overlaid(spark, tables)
    portal = read_table(spark, tables, "portal_projects")
    links, _ = inv.attachment_links(overlaid, inv.attachments(overlaid), read_table(spark, tables, "stored_files"))
    source = inv.core_attributes(overlaid).join(links.select("project_id"), "project_id", "left_semi")
    stale = inv.stale_projects(read_table(spark, tables, "project_index"), portal)
    actions = cut_lineage(inv.sync_actions(portal, source, stale))
    sinks.write_snapshot(inv.synced_portal(portal, actions, source), f"{store_path(spark, 'investments', tables)}/portal_projects")
    return actions


def multi_source_sync(spark: SparkSession, tables: str) -> DataFrame:
    """Insert, update or delete per project code, from the current index and the documents of the old layout."""
    old = read_table(spark, tables, "project_details").where("layout = 'old'")
    legacy = F.try_variant_get(F.try_parse_json("body"), "$.items[0].detallobre2[0].codi", "string")
    sources = {
        "current": read_table(spark, tables, "project_index").select(F.col("codi").alias("external_id")),
        "legacy": old.select(legacy.alias("external_id")),
    }
    return inv.sync_decisions(sources, read_table(spark, tables, "portal_projects"))


def investment_amounts_by_service(spark: SparkSession, tables: str) -> DataFrame:
    return inv.amounts_by_service(_index_latest(spark, tables))
