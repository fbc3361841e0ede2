"""Strategic plans on a small hand-written node list, and tree walks against brute force."""

from __future__ import annotations

import random

from civicledger.lookups import PLAN_TYPES, PlanType
from civicledger.operators import strategic_plans as sp

NODE_SCHEMA = (
    "id string, plan_type string, id_plan string, id_parent string, nivell string, es_fulla string, "
    "nom string, codi string, codi_tipus string, descripcio string, progres string, "
    "l_estats array<struct<codi:string,nom:string>>, "
    "l_dates array<struct<literal:string,data:string>>, "
    "l_comentaris array<struct<data:string,valor:string>>, "
    "l_trimestres array<struct<literal:string,estat:string,valor:string>>, "
    "l_valoracions string, nom_responsable string, NomOUAct string"
)


def node(id_, parent, level, leaf, tipus, statuses, progres, plan="P1", plan_type="PAM", **extra):
    row = dict(
        id=id_, plan_type=plan_type, id_plan=plan, id_parent=parent, nivell=level, es_fulla=leaf,
        nom=f"Node {id_}", codi=f"c{id_}", codi_tipus=tipus, descripcio=None, progres=progres,
        l_estats=statuses, l_dates=None, l_comentaris=None, l_trimestres=None,
        l_valoracions=None, nom_responsable=None, NomOUAct=None,
    )
    row.update(extra)
    return row


def worked_nodes(spark, extra=()):
    rows = [
        node("1", None, "1", "0", "PLA", [], "0"),
        node("2", "1", "2", "0", "EIX", [], "0"),
        node("3", "2", "3", "1", "ACT", [{"codi": "CURS", "nom": "En curs"}], "40",
             l_comentaris=[{"data": "02/03/2024", "valor": "b"}, {"data": "15/01/2024", "valor": "a"}],
             l_trimestres=[{"literal": "1er Trimestre", "estat": "RETARD", "valor": "25"}],
             l_dates=[{"literal": "Data inici real", "data": "3/2/2024"}, {"literal": "Altres", "data": "1/1/2020"}],
             l_valoracions='"Alta"', nom_responsable='[{"nom": "Persona", "id": 5}]', NomOUAct="[]"),
        node("4", "2", "3", "1", "ACT", [], "0"),
        node("5", "2", "3", "1", "ACT", [], "0.0"),
        *extra,
    ]
    return spark.createDataFrame([tuple(r[c.split()[0]] for c in NODE_SCHEMA.split(", ")) for r in rows], NODE_SCHEMA)


def test_worked_plan(spark):
    nodes = worked_nodes(spark)
    levels = {r.id_plan: (r.project_level, r.detected) for r in sp.project_levels(nodes).collect()}
    assert levels == {"P1": ("3", True)}
    lv = sp.project_levels(nodes)
    projects = {r.external_id: r for r in sp.plan_projects(nodes, lv).collect()}
    assert sorted(projects) == ["3", "5"]
    assert projects["3"].status_external_id == "CURS" and projects["3"].progress == 40.0
    assert projects["5"].status_external_id == "unknown" and projects["5"].progress == 0.0
    cats = {r.external_id: (r.slug, r.parent_id) for r in sp.category_terms(nodes, lv).collect()}
    assert cats == {"2": ("eix-2", "1")}
    proj_nodes = sp.project_nodes(nodes, lv)
    comments = {r.external_id: r.custom_field_paragraph_l_comentaris for r in sp.plan_comment_digests(proj_nodes).collect()}
    assert comments["3"] == "* 15/1/2024: a\n* 2/3/2024: b" and comments["5"] is None
    quarters = {r.external_id: r.custom_field_paragraph_l_trimestres for r in sp.plan_quarter_digests(proj_nodes).collect()}
    assert quarters["3"] == "* 1 Trim: Retard/Dificultats / 25%"
    dates = {r.external_id: r for r in sp.plan_dates(proj_nodes).collect()}
    assert dates["3"].has_dates and str(dates["3"].starts_at) == "2024-02-03" and dates["3"].ends_at is None
    assert not dates["5"].has_dates
    fields = {r.external_id: r for r in sp.custom_fields(proj_nodes).collect()}
    assert fields["3"].custom_field_vocabulary_options_l_valoracions == "Alta"
    assert fields["3"].custom_field_vocabulary_options_nom_responsable == "Persona"
    assert fields["3"].custom_field_vocabulary_options_nomouact == "Indeterminat"
    statuses = {(r.codi, r.nom) for r in sp.status_terms(nodes).collect()}
    assert statuses == {("CURS", "En curs")}


def test_leaves_on_two_levels_fall_back_to_configured_level(spark):
    nodes = worked_nodes(spark, extra=[node("6", "2", "2", "1", "ACT", [], "5")])
    levels = {r.id_plan: (r.project_level, r.detected) for r in sp.project_levels(nodes).collect()}
    assert levels == {"P1": ("7", False)}


def _random_forest(rnd, n, plans=3):
    rows = []
    for i in range(n):
        plan = f"P{i % plans}"
        same = [r for r in rows if r["id_plan"] == plan]
        if not same or rnd.random() < 0.1:
            parent = None if rnd.random() < 0.7 else f"missing{i}"
        else:
            parent = rnd.choice(same[-8:])["id"] if rnd.random() < 0.8 else rnd.choice(same)["id"]
        rows.append(node(str(i), parent, "2", "0", "ACT", [], str(rnd.randint(0, 120)), plan=plan))
    return rows


def test_tree_paths_match_brute_force(spark):
    rnd = random.Random(3)
    rows = _random_forest(rnd, 120)
    nodes = spark.createDataFrame([tuple(r[c.split()[0]] for c in NODE_SCHEMA.split(", ")) for r in rows], NODE_SCHEMA)
    got = {r.id: (r.root_id, r.depth, list(r.path), r.orphan) for r in sp.tree_paths(nodes).collect()}
    by_id = {(r["id_plan"], r["id"]): r for r in rows}
    for r in rows:
        path = [r["id"]]
        cur = r
        while cur["id_parent"] is not None and (cur["id_plan"], cur["id_parent"]) in by_id:
            cur = by_id[(cur["id_plan"], cur["id_parent"])]
            path.insert(0, cur["id"])
        assert got[r["id"]] == (path[0], len(path), path, cur["id_parent"] is not None)


def test_progress_rollup_matches_brute_force(spark):
    rnd = random.Random(5)
    rows = _random_forest(rnd, 60, plans=2)
    nodes = spark.createDataFrame([tuple(r[c.split()[0]] for c in NODE_SCHEMA.split(", ")) for r in rows], NODE_SCHEMA)
    project_ids = {r["id"] for r in rows if int(r["id"]) % 3 == 0}
    projects = spark.createDataFrame(
        [(r["id_plan"], r["id"], float(r["progres"])) for r in rows if r["id"] in project_ids],
        "id_plan string, external_id string, progress double",
    )
    got = {r.id: (r.projects, r.mean_progress, r.done) for r in sp.progress_rollup(nodes, projects, sp.tree_paths(nodes)).collect()}
    by_id = {r["id"]: r for r in rows}

    def ancestors(r):
        seen = []
        cur = r
        while cur["id_parent"] in by_id and by_id[cur["id_parent"]]["id_plan"] == cur["id_plan"]:
            cur = by_id[cur["id_parent"]]
            seen.append(cur["id"])
        return seen

    below = {r["id"]: [] for r in rows}
    for r in rows:
        if r["id"] in project_ids:
            for a in ancestors(r):
                below[a].append(float(r["progres"]))
    for r in rows:
        if r["id"] in project_ids:
            assert r["id"] not in got
            continue
        vals = below[r["id"]]
        mean = sum(vals) / len(vals) if vals else None
        n, m, d = got[r["id"]]
        assert n == len(vals) and d == sum(v >= 100 for v in vals)
        assert (m is None and mean is None) or abs(m - mean) < 1e-9


def test_plan_document_writes_nulls_and_leaves_out_missing_lists(spark, tiny_dir):
    import json

    nodes = spark.read.parquet(f"{tiny_dir}/plan_nodes.parquet")
    by_id = {r.id: r for r in nodes.collect()}
    documents = [json.loads(r[-1]) for r in sp.plan_documents(nodes).collect()]
    projects = [p for d in documents for p in _lists_of_projects(d)]
    assert projects
    for project in projects:
        has_dates = bool(by_id[project["external_id"]].l_dates)
        assert ("starts_at" in project) == has_dates and ("ends_at" in project) == has_dates
        assert "progress" in project and "en" in project["name_translations"]
    assert any(value is None for p in projects for value in p.values())


def test_each_plan_type_has_its_own_fields(spark):
    import json

    nodes = worked_nodes(spark, [node("9", None, "1", "1", "ACT", [{"codi": "FET", "nom": "Fet"}], "100", plan="P2", plan_type="short",
                                      l_dates=[{"literal": "Data inici real", "data": "3/2/2024"}],
                                      l_comentaris=[{"data": "02/03/2024", "valor": "b"}])])
    short = PlanType("short", "1", False, vocabulary_fields=(), string_fields=("codi",), extractors=("comments",))
    rows = sp.project_documents(nodes, sp.project_levels(nodes), [*PLAN_TYPES, short]).collect()
    projects = {r.external_id: json.loads(r.document) for r in rows}
    assert projects["9"] == {
        "external_id": "9", "visibility_level": "published", "moderation_stage": "approved",
        "name_translations": {"ca": "Node 9", "en": None, "es": None},
        "category_external_id": None, "status_external_id": "FET", "progress": 100.0,
        "custom_field_string_codi": "c9", "custom_field_paragraph_l_comentaris": "* 2/3/2024: b",
    }
    assert {"starts_at", "custom_field_string_descripcio", "custom_field_paragraph_l_trimestres"} <= set(projects["3"])
    bare = short._replace(string_fields=(), extractors=())
    [row] = sp.project_documents(nodes, sp.project_levels(nodes), [bare]).where("external_id = '9'").collect()
    assert not any(k.startswith("custom") for k in json.loads(row.document))


def _lists_of_projects(value):
    if isinstance(value, dict):
        if "visibility_level" in value:
            yield value
        value = list(value.values())
    if isinstance(value, list):
        for item in value:
            yield from _lists_of_projects(item)
