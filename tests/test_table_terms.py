"""Status names in project tables refer to vocabulary terms, which are created where they lack."""

from __future__ import annotations

import json

from civicledger.operators import investment_fields as fv
from civicledger.operators import investments as inv

COLUMNS = [{"id": "nom", "type": "vocabulary"}, {"id": "data", "type": "date"}]
FIELD = {
    "uid": "estats", "field_type": "plugin", "plugin_type": "table", "source_key": "estats", "vocabulary_id": None, "vocabulary_type": None,
    "options": json.dumps({"configuration": {"plugin_configuration": {"vocabulary_ids": [9], "columns": COLUMNS}}}),
}


def test_table_cells_get_old_and_new_terms(spark):
    rows = [{"codi": "b", "nom": "Obra", "data": "3/2/2024"}, {"codi": "a", "nom": "Inici", "data": ""}, {"codi": "c", "nom": None}]
    overlaid = spark.createDataFrame([(1, json.dumps({"estats": rows}))], "project_id long, body string").selectExpr(
        "project_id", "from_json(body, 'map<string,variant>') as record"
    )
    terms = spark.createDataFrame([(5, 9, "a", "Inici", "Inici")], "id long, vocabulary_id long, external_id string, name string, name_ca string")
    fresh = inv.new_terms(inv.single_terms(overlaid, [FIELD], terms), fv.cell_terms(overlaid, [FIELD], terms), terms)
    (created,) = fresh.collect()
    assert (created.vocabulary_id, created.external_id, created.name) == (9, "b", "Obra")
    (value,) = fv.field_values(overlaid, [FIELD], terms, fresh).collect()
    assert json.loads(value.value_json) == [{"nom": "5", "data": None}, {"nom": str(created.id), "data": "2024-02-03"}, {"nom": None, "data": None}]
