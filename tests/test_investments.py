"""Investment projects on made-up index entries, detail documents and field metadata."""

from __future__ import annotations

import hashlib
import json

import pytest
from pyspark.sql import functions as F

from civicledger.operators import investment_fields as fv
from civicledger.operators import investments as inv
from civicledger.plans import investment_jobs
from civicledger.session import cut_lineage

INDEX_SCHEMA = (
    "index_pos bigint, id bigint, codi string, element string, import double, tipus string, "
    "tipus_projecte string, nom_servei_gestor string"
)


def detail(pid, record, layout="new"):
    key = "detallobrainv" if layout == "new" else "detallobre2"
    name = f"{pid}-new.json" if layout == "new" else f"{pid}.json"
    return (pid, layout, name, json.dumps({"items": [{key: [record]}]}))


def fixture(spark):
    index = spark.createDataFrame(
        [
            (0, 1, "A", "Vell", 1.0, "Obra", "Via", "S1"),
            (1, 2, "C", "Arbre", None, "Obra", None, "S1"),
            (2, 1, "A", None, 2.0, "Obra", "Via", "S1"),
            (3, 3, "D", "x", 3.0, "Servei", "Via", None),
        ],
        INDEX_SCHEMA,
    )
    blank_doc = {"id": 9, "codi": "F9", "nom": "buit", "filename": "b.pdf", "content": "  "}
    doc = {"id": 7, "codi": "F7", "nom": "Doc", "filename": "d.pdf", "content": "QUJD\r\nREVG"}
    details = spark.createDataFrame(
        [
            detail(1, {"id": 1, "codi": "A", "element": "Detall", "estat": "-", "wkt": "POINT( )",
                       "nom_projecte": "Projecte u", "zones": [{"id": 5, "nom": "Zona Nova"}],
                       "documents": [doc, blank_doc], "data_inici": "5/3/2024", "extra_key": 1}),
            detail(2, {"id": 2, "codi": "C", "estat": "Nou estat", "zones": [{"id": 5, "nom": "Zona Nova"}],
                       "data_inici": "2024-13-01"}),
            detail(9, {"id": 9, "codi": "Z"}),
            detail(3, {"id": 3, "codi": "D"}, layout="old"),
        ],
        "project_id bigint, layout string, file_name string, body string",
    )
    metadata = spark.createDataFrame(
        [
            ("estat", "vocabulary_options", json.dumps({"vocabulary_id": 102, "configuration": {"vocabulary_type": "single_select"}})),
            ("zones", "vocabulary_options", json.dumps({"vocabulary_id": 105, "configuration": {"vocabulary_type": "multiple_select"}})),
            ("data-inici", "date", None),
            ("data-recepcio", "date", None),
            ("nom-projecte", "localized_string", None),
        ],
        "uid string, field_type string, options string",
    )
    terms = spark.createDataFrame(
        [(5001, 102, None, "Creat", "Creat"), (5002, 105, "6", "Zona Vella", None)],
        "id bigint, vocabulary_id bigint, external_id string, name string, name_ca string",
    )
    return index, details, metadata, terms


def overlaid(spark):
    index, details, _, _ = fixture(spark)
    latest = inv.latest_index(index)
    records, rejects = inv.detail_records(details, latest)
    return inv.overlay_index(records, latest), rejects


def test_records_overlay_and_rejects(spark):
    over, rejects = overlaid(spark)
    assert [r.project_id for r in rejects.collect()] == [3]
    values = {(r.project_id, r.source_key): json.loads(r.value_json) for r in inv.source_values(over).collect()}
    assert values[(1, "element")] is None  # the index wins even with null
    assert values[(1, "import")] == 2.0
    assert values[(2, "tipus_projecte")] is None
    assert (9, "codi") not in values
    drift = {r.source_key: r.projects for r in inv.schema_drift(over).collect()}
    assert drift == {"codi": 2, "extra_key": 1}


def test_core_attributes(spark):
    over, _ = overlaid(spark)
    core = {r.project_id: r for r in inv.core_attributes(over).collect()}
    assert core[1].external_id == "A" and core[1].estat == "Creat" and core[1].wkt is None
    assert core[2].type_label == " - Obra" and core[1].type_label == "Via - Obra"


def test_terms_and_new_terms(spark):
    over, _ = overlaid(spark)
    _, _, metadata, terms = fixture(spark)
    fields = inv.field_table(metadata)
    single = {(r.project_id, r.uid): (r.value, r.term_id, r.needs_term) for r in inv.single_terms(over, fields, terms).collect()}
    assert single[(1, "estat")] == ("Creat", 5001, False)
    assert single[(2, "estat")] == ("Nou estat", None, True)
    multi = inv.multi_terms(over, fields, terms)
    assert {(r.project_id, r.position, r.source_id, r.needs_term) for r in multi.collect()} == {
        (1, 1, "5", True), (2, 1, "5", True)}
    fresh = inv.new_terms(inv.single_terms(over, fields, terms), multi, terms).collect()
    keys = sorted((r.vocabulary_id, r.external_id, r.name) for r in fresh)
    assert keys == [(102, None, "Nou estat"), (105, "5", "Zona Nova")]
    assert len({r.id for r in fresh}) == 2 and all(r.id > 5002 for r in fresh)
    again = inv.new_terms(inv.single_terms(over, fields, terms), multi, terms).collect()
    assert {r.id for r in again} == {r.id for r in fresh}


def test_dates_and_field_values(spark):
    over, _ = overlaid(spark)
    _, _, metadata, terms = fixture(spark)
    fields = inv.field_table(metadata)
    dates, unmapped = inv.project_dates(over, fields)
    got = {(r.project_id, r.uid): (str(r.date), r.status) for r in dates.collect()}
    assert got == {(1, "data-inici"): ("2024-03-05", "ok"), (2, "data-inici"): ("None", "invalid")}
    assert [r.uid for r in unmapped.collect()] == ["data-recepcio"]
    fresh = inv.new_terms(inv.single_terms(over, fields, terms), inv.multi_terms(over, fields, terms), terms)
    values = {(r.project_id, r.uid): json.loads(r.value_json) for r in fv.field_values(over, fields, terms, fresh).collect()}
    assert values[(1, "estat")] == 5001
    assert values[(1, "nom-projecte")] == {"ca": "Projecte u"}
    assert values[(1, "data-inici")] == "2024-03-05"
    assert isinstance(values[(2, "zones")], list) and len(values[(2, "zones")]) == 1


def test_attachments_and_links(spark):
    over, _ = overlaid(spark)
    files = inv.attachments(over)
    rows = files.collect()
    assert len(rows) == 1
    a = rows[0]
    assert a.collection == "documents" and a.content == "QUJDREVG"
    assert a.content_sha256 == hashlib.sha256(b"QUJDREVG").hexdigest()
    assert json.loads(a.description) == {"id": 7, "code": "F7"}
    stored = spark.createDataFrame(
        [(1, a.content_sha256, "d.pdf", "https://files.example/1", "https://portal.example/1", 10)],
        "file_id bigint, content_sha256 string, file_name string, url string, human_readable_url string, file_size bigint",
    )
    links, rejects = inv.attachment_links(over, files, stored)
    got = {r.project_id: r for r in links.collect()}
    assert list(got[2].gallery) == [] and list(got[2].documents) == []
    assert got[1].documents[0].url == "https://files.example/1" and got[1].documents[0].nom == "Doc"
    assert rejects.count() == 0
    empty_store = stored.limit(0)
    links2, rejects2 = inv.attachment_links(over, files, empty_store)
    assert [r.project_id for r in rejects2.collect()] == [1]
    assert sorted(r.project_id for r in links2.collect()) == [2]


def test_stale_projects_and_sync(spark):
    index = spark.createDataFrame(
        [(0, 1, "A", None, None, None, None, None), (1, 2, "C", None, None, None, None, None),
         (2, 3, "D", None, None, None, None, None)],
        INDEX_SCHEMA,
    )
    portal = spark.createDataFrame([(10, "A"), (11, "B"), (12, "C"), (13, None), (14, "B")], "id bigint, external_id string")
    stale = inv.stale_projects(index, portal)
    assert sorted(r.id for r in stale.collect()) == [11, 13, 14]
    other = spark.createDataFrame([("B",), (None,)], "codi string")
    assert [r.id for r in inv.stale_projects([index, other], portal).collect()] == [13]
    source = spark.createDataFrame([("A",), ("D",)], "external_id string")
    actions = {(r.id, r.external_id): r.action for r in inv.sync_actions(portal, source, stale).collect()}
    assert actions == {(10, "A"): "update", (11, "B"): "delete", (12, "C"): "keep", (13, None): "delete",
                       (14, "B"): "delete", (None, "D"): "insert"}
    try:
        inv.stale_projects(index.limit(0), portal)
    except ValueError:
        pass
    else:
        raise AssertionError("an empty live code list must refuse to run")


def test_documents_are_written_over_a_template(spark):
    values = spark.createDataFrame([(1, "estat", "plugin", "7"), (1, "any", "plugin", None)], "project_id long, uid string, field_type string, value_json string")
    core = spark.createDataFrame([(1, "A-1", "Pla\u00e7a", "Obra")], "project_id long, external_id string, title_ca string, type_label string")
    links = spark.createDataFrame([(1, ["u"], [])], "project_id long, gallery array<string>, documents array<struct<url:string>>")
    template = {"meta": 1, "data": {"type": "projects", "attributes": {"estat": None, "zona": {"ca": "Nord"}, "gallery": None}}}
    own = {"estat": 7, "any": None, "external_id": "A-1", "title_translations": {"ca": "Pla\u00e7a"},
           "tipus-projecte-tipus-concatenation": {"ca": "Obra"}, "gallery": ["u"], "documents": []}
    [row] = fv.project_documents(values, core, links, json.dumps(template)).collect()
    assert json.loads(row.document) == {"meta": 1, "data": {"type": "projects", "attributes": own | {"zona": {"ca": "Nord"}}}}
    assert row.document.count('"estat"') == row.document.count('"gallery"') == 1
    [row] = fv.project_documents(values, core, links).collect()
    assert json.loads(row.document) == {"data": {"attributes": own}}


def test_index_texts_with_unusual_line_ends_are_kept(spark):
    records = spark.createDataFrame([(1, "1-new.json", '{"codi": "a"}')], "project_id long, file_name string, body string")
    records = records.select("project_id", "file_name", F.from_json("body", "map<string,variant>").alias("record"))
    index = spark.createDataFrame([(1, "x y\u0085\n")], "id long, element string")
    found = {r.source_key: r.value_json for r in inv.source_values(inv.overlay_index(records, index, ["element"])).collect()}
    assert json.loads(found["element"]) == "x y\u0085\n"


def test_sync_decisions_from_several_lists(spark):
    codes = lambda *c: spark.createDataFrame([(x,) for x in c], "external_id string")
    lists = {"new": codes("a", "a", None, "b "), "old": codes("c", "b"), "none": codes()}
    found = {tuple(r) for r in inv.sync_decisions(lists, codes("a", "a", "c", "d", None, "b")).collect()}
    assert found == {
        ("a", True, False, False, 2, "update"), ("b ", True, False, False, 0, "insert"), ("b", False, True, False, 1, "update"),
        ("c", False, True, False, 1, "update"), ("d", False, False, False, 1, "delete"), (None, False, False, False, 1, "delete"),
    }
    with pytest.raises(ValueError, match="empty"):
        inv.sync_decisions({"new": codes(None)}, codes("a"))


def test_field_values_do_not_depend_on_where_attachments_are_read(spark, tiny_dir):
    overlaid = cut_lineage(investment_jobs._overlaid(spark, tiny_dir))
    fields, terms = investment_jobs._fields(spark, tiny_dir), investment_jobs._terms(spark, tiny_dir)
    light = fv.light_records(overlaid, fields)
    assert light.where("map_contains_key(record, 'imagen_principal')").isEmpty()
    whole = fv.field_values(overlaid, fields, terms, terms.limit(0))
    split = fv.field_values(overlaid, fields, terms, terms.limit(0), light)
    assert whole.where("uid = 'imagen-principal' and value_json like '%content%'").count() > 0
    assert whole.exceptAll(split).isEmpty() and split.exceptAll(whole).isEmpty()
