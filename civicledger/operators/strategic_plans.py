"""Strategic plans: flat node lists -> projects, vocabularies and request documents.

All plans live in one DataFrame keyed by `id_plan`. Per-plan facts (the
project level) come from one small aggregate joined back; everything else is
row-local array expressions on the node lists, so the only shuffles are that
aggregate, the status `distinct` and the tree walks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicledger import lookups
from civicledger.functions.dates import day_first_date
from civicledger.functions.text import is_blank, lookup, slug
from civicledger.session import cut_lineage

def project_levels(
    nodes: DataFrame, plan_types: Sequence[lookups.PlanType] = lookups.PLAN_TYPES
) -> DataFrame:
    """Per plan: the single level shared by all leaves, else the configured level."""
    per_plan = nodes.groupBy("id_plan").agg(
        F.first("plan_type").alias("plan_type"),
        F.collect_set(F.when(F.col("es_fulla") == "1", F.col("nivell"))).alias("leaf_levels"),
    )
    configured = lookup([(t.name, t.level) for t in plan_types], F.col("plan_type"))
    detected = F.size("leaf_levels") == 1
    return per_plan.select(
        "id_plan",
        "plan_type",
        F.when(detected, F.get("leaf_levels", 0)).otherwise(configured).alias("project_level"),
        detected.alias("detected"),
    )


def _with_level(nodes: DataFrame, levels: DataFrame) -> DataFrame:
    return nodes.join(levels.select("id_plan", "project_level"), "id_plan", "inner")


def leading_number(c: Column) -> Column:
    """Leading decimal number of a text as double; 0.0 when there is none."""
    digits = F.regexp_extract(c, r"^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+))", 1)
    return F.coalesce(F.when(digits != "", digits.try_cast("double")), F.lit(0.0))


def project_nodes(nodes: DataFrame, levels: DataFrame) -> DataFrame:
    """Nodes at their plan's project level, without empty placeholders (blank
    first status and progress exactly '0')."""
    first_code = F.get(F.col("l_estats"), 0).getField("codi")
    placeholder = is_blank(first_code) & F.coalesce(F.col("progres") == "0", F.lit(False))
    return _with_level(nodes, levels).where((F.col("nivell") == F.col("project_level")) & ~placeholder)


def plan_projects(nodes: DataFrame, levels: DataFrame) -> DataFrame:
    """Portal projects with status, category and progress."""
    first_code = F.get(F.col("l_estats"), 0).getField("codi")
    return project_nodes(nodes, levels).select(
        "id_plan",
        F.col("id").alias("external_id"),
        F.lit("published").alias("visibility_level"),
        F.lit("approved").alias("moderation_stage"),
        F.col("nom").alias("name_ca"),
        F.col("id_parent").alias("category_external_id"),
        F.coalesce(first_code, F.lit("unknown")).alias("status_external_id"),
        leading_number(F.col("progres")).alias("progress"),
    )


def field_slug(name: str) -> str:
    """Output-name slug of a configured field name (lower-case, `_` kept)."""
    return "".join(ch if ch.isalnum() or ch in "_-" else "-" for ch in name.lower()).strip("-")


def vocabulary_value(json_text: Column, default: str = lookups.PLAN_VOCABULARY_DEFAULT) -> Column:
    """A JSON string gives itself; a list gives its first element's `nom`; else the default."""
    v = F.try_parse_json(json_text)
    as_string = F.when(F.schema_of_variant(v) == "STRING", F.try_variant_get(v, "$", "string"))
    first_name = F.when(
        F.schema_of_variant(v).startswith("ARRAY"), F.try_variant_get(v, "$[0].nom", "string")
    )
    return F.coalesce(as_string, first_name, F.lit(default))


def custom_fields(
    projects: DataFrame,
    vocabulary_fields: Sequence[str] = lookups.PLAN_VOCABULARY_FIELDS,
    string_fields: Sequence[str] = lookups.PLAN_STRING_FIELDS,
) -> DataFrame:
    """Vocabulary-like and plain text custom fields of project nodes."""
    return projects.select(
        F.col("id").alias("external_id"),
        *(
            vocabulary_value(F.col(f)).alias(f"custom_field_vocabulary_options_{field_slug(f)}")
            for f in vocabulary_fields
        ),
        *(F.col(f).alias(f"custom_field_string_{field_slug(f)}") for f in string_fields),
    )


def plan_dates(
    projects: DataFrame, labels: Sequence[tuple[str, str]] = lookups.PLAN_DATE_LABELS
) -> DataFrame:
    """Planned and actual dates picked from the labelled date list."""
    has = F.coalesce(F.size("l_dates") > 0, F.lit(False))

    def pick(label: str) -> Column:
        entry = F.get(F.filter("l_dates", lambda x: x.getField("literal") == label), 0)
        return F.when(has, day_first_date(entry.getField("data")))

    return projects.select(
        F.col("id").alias("external_id"), has.alias("has_dates"), *(pick(lbl).alias(out) for lbl, out in labels)
    )


def comment_digest(comments: Column) -> Column:
    """Comments sorted by date (unreadable dates last, ties in source order),
    rendered as `* D/M/YYYY: text` lines; null for a null or empty list."""
    indexed = F.transform(
        comments,
        lambda c, i: F.struct(
            day_first_date(c.getField("data")).isNull().cast("int").alias("unreadable"),
            day_first_date(c.getField("data")).alias("d"),
            i.alias("pos"),
            c.getField("data").alias("raw"),
            c.getField("valor").alias("valor"),
        ),
    )
    ordered = F.sort_array(indexed)

    def render(x: Column) -> Column:
        d = x.getField("d")
        when_text = F.when(
            d.isNotNull(),
            F.concat_ws("/", F.dayofmonth(d).cast("string"), F.month(d).cast("string"), F.year(d).cast("string")),
        ).otherwise(F.coalesce(x.getField("raw"), F.lit("")))
        return F.concat(F.lit("* "), when_text, F.lit(": "), F.coalesce(x.getField("valor"), F.lit("")))

    return F.when(F.size(comments) > 0, F.array_join(F.transform(ordered, render), "\n"))


def plan_comment_digests(projects: DataFrame) -> DataFrame:
    return projects.select(
        F.col("id").alias("external_id"),
        comment_digest(F.col("l_comentaris")).alias("custom_field_paragraph_l_comentaris"),
    )


def quarter_digest(
    quarters: Column,
    quarter_labels: Sequence[tuple[str, str]] = lookups.QUARTER_LABELS,
    states: Sequence[tuple[str, str]] = lookups.QUARTER_STATES,
) -> Column:
    """Quarterly follow-up in source order as `* Q: S / V%` lines; null for a null or empty list."""

    def render(x: Column) -> Column:
        return F.concat(
            F.lit("* "),
            F.coalesce(lookup(quarter_labels, x.getField("literal")), F.lit("")),
            F.lit(": "),
            F.coalesce(lookup(states, x.getField("estat")), F.lit("")),
            F.lit(" / "),
            F.coalesce(x.getField("valor"), F.lit("")),
            F.lit("%"),
        )

    return F.when(F.size(quarters) > 0, F.array_join(F.transform(quarters, render), "\n"))


def plan_quarter_digests(projects: DataFrame) -> DataFrame:
    return projects.select(
        F.col("id").alias("external_id"),
        quarter_digest(F.col("l_trimestres")).alias("custom_field_paragraph_l_trimestres"),
    )


def category_terms(nodes: DataFrame, levels: DataFrame) -> DataFrame:
    """Inner tree nodes (neither the root level nor the project level) as category terms."""
    inner = _with_level(nodes, levels).where((F.col("nivell") != "1") & (F.col("nivell") != F.col("project_level")))
    return inner.select(
        "id_plan",
        F.col("id").alias("external_id"),
        F.col("nom").alias("name_ca"),
        slug(F.concat(F.coalesce(F.col("codi_tipus"), F.lit("")), F.lit("-"), F.col("id"))).alias("slug"),
        F.col("id_parent").alias("parent_id"),
    )


def status_terms(nodes: DataFrame) -> DataFrame:
    """Distinct (codi, nom) statuses used anywhere in each plan's tree."""
    statuses = nodes.select("id_plan", F.explode("l_estats").alias("s")).where(F.col("s").isNotNull())
    return (
        statuses.select("id_plan", F.col("s.codi").alias("codi"), F.col("s.nom").alias("nom"))
        .distinct()
        .select(
            "id_plan", "codi", "nom",
            F.col("codi").alias("slug"), F.col("codi").alias("external_id"), F.col("nom").alias("name_ca"),
        )
    )


def tree_paths(nodes: DataFrame) -> DataFrame:
    """Path from the top of its tree to every node, by pointer doubling.

    Each round joins every node to the current top of its partial path and
    prepends that top's own partial path, so the covered depth doubles per
    round: a tree of depth D needs about log2(D) rounds, each a hash join on
    (id_plan, id). Nodes whose path is complete are set aside. A path that would
    meet one of its own nodes again stops there: its top has a parent still, so
    the nodes of a cycle and those below it are reported as orphans. Lineage is
    cut every round by staging the state in the shared checkpoint folder.
    """
    base = nodes.select("id_plan", "id", "id_parent")
    known = nodes.select(F.col("id_plan").alias("k_plan"), F.col("id").alias("k_id"))
    start = base.join(
        known, (F.col("id_plan") == F.col("k_plan")) & (F.col("id_parent") == F.col("k_id")), "left"
    ).select(
        "id_plan", "id", "id_parent",
        F.array(F.col("id")).alias("path"),
        # The id whose parent link is still to be followed, null once the top is reached.
        F.when(F.col("k_id").isNotNull(), F.col("id_parent")).alias("next_id"),
    )
    state = cut_lineage(start)
    while not state.where(F.col("next_id").isNotNull()).isEmpty():
        hop = state.select(
            F.col("id_plan").alias("h_plan"), F.col("id").alias("h_id"),
            F.col("path").alias("h_path"), F.col("next_id").alias("h_next"),
        )
        joined = state.where(F.col("next_id").isNotNull()).join(
            hop, (F.col("id_plan") == F.col("h_plan")) & (F.col("next_id") == F.col("h_id"))
        )
        meets_itself = F.arrays_overlap("h_path", "path")
        moved = joined.select(
            "id_plan", "id", "id_parent",
            F.when(meets_itself, F.col("path")).otherwise(F.concat("h_path", "path")).alias("path"),
            F.when(~meets_itself, F.col("h_next")).alias("next_id"),
        )
        state = cut_lineage(moved.unionByName(state.where(F.col("next_id").isNull())))
    top = F.get(F.col("path"), 0)
    parents = nodes.select(
        F.col("id_plan").alias("t_plan"), F.col("id").alias("top_id"), F.col("id_parent").alias("top_parent")
    )
    return state.join(parents, (F.col("id_plan") == F.col("t_plan")) & (top == F.col("top_id")), "left").select(
        "id", "id_plan", top.alias("root_id"), F.size("path").alias("depth"), "path",
        F.col("top_parent").isNotNull().alias("orphan"),
    )


def progress_rollup(nodes: DataFrame, projects: DataFrame, paths: DataFrame) -> DataFrame:
    """Projects below every non-project node (any depth) and their mean progress."""
    project_ids = projects.select("id_plan", F.col("external_id").alias("id"), "progress")
    below = (
        paths.join(project_ids, ["id_plan", "id"], "inner")
        .select("id_plan", "progress", F.explode(F.slice("path", 1, F.size("path") - 1)).alias("ancestor"))
    )
    sums = below.groupBy("id_plan", "ancestor").agg(
        F.count(F.lit(1)).alias("projects"),
        F.avg("progress").alias("mean_progress"),
        F.count(F.when(F.col("progress") >= 100, 1)).alias("done"),
    )
    others = nodes.select("id", "id_plan").join(project_ids.select("id_plan", "id"), ["id_plan", "id"], "left_anti")
    joined = others.join(sums.withColumnRenamed("ancestor", "id"), ["id_plan", "id"], "left")
    return joined.select(
        "id", "id_plan",
        F.coalesce(F.col("projects"), F.lit(0)).alias("projects"),
        F.col("mean_progress").cast("double").alias("mean_progress"),
        F.coalesce(F.col("done"), F.lit(0)).alias("done"),
    )


def date_columns(labels: Sequence[tuple[str, str]] = lookups.PLAN_DATE_LABELS) -> list[tuple[str, Column]]:
    """Planned and actual dates as document fields."""
    has = F.coalesce(F.size("l_dates") > 0, F.lit(False))

    def labelled(label: str) -> Column:
        return F.get(F.filter("l_dates", lambda x: x.getField("literal") == label), 0)

    return [(name, F.when(has, day_first_date(labelled(label).getField("data")))) for label, name in labels]


def quarter_columns() -> list[tuple[str, Column]]:
    return [("custom_field_paragraph_l_trimestres", quarter_digest(F.col("l_trimestres")))]


def comment_columns() -> list[tuple[str, Column]]:
    return [("custom_field_paragraph_l_comentaris", comment_digest(F.col("l_comentaris")))]


# Named field extractors a plan type can list; each gives named row-local columns.
PLAN_EXTRACTORS = {
    "dates": date_columns,
    "quarters": quarter_columns,
    "comments": comment_columns,
}


def _inside(json_text: Column) -> Column:
    """The fields of a JSON object without its braces; null if there are none."""
    return F.nullif(F.substr(json_text, F.lit(2), F.length(json_text) - 2), F.lit(""))


def _custom_fields_text(settings: lookups.PlanType) -> Column:
    """Custom fields of a project node as its plan type lists them, as JSON fields.

    Of two extractors that give the same field the later one counts.
    """
    copied = [
        *(vocabulary_value(F.col(f)).alias(f"custom_field_vocabulary_options_{field_slug(f)}") for f in settings.vocabulary_fields),
        *(F.col(f).alias(f"custom_field_string_{field_slug(f)}") for f in settings.string_fields),
    ]
    found = {field: (name, column) for name in settings.extractors for field, column in PLAN_EXTRACTORS[name]()}
    dates = [column.alias(field) for field, (name, column) in found.items() if name == "dates"]
    digests = [column.alias(field) for field, (name, column) in found.items() if name != "dates"]
    parts = []
    if copied:
        parts.append(_inside(F.to_json(F.struct(*copied), {"ignoreNullFields": "false"})))
    if dates:
        parts.append(F.when(F.size("l_dates") > 0, _inside(F.to_json(F.struct(*dates), {"ignoreNullFields": "false"}))))
    if digests:
        parts.append(_inside(F.to_json(F.struct(*digests))))
    return F.concat_ws(",", *parts) if parts else F.lit("")


def project_documents(
    nodes: DataFrame, levels: DataFrame, plan_types: Sequence[lookups.PlanType] = lookups.PLAN_TYPES
) -> DataFrame:
    """One JSON object per project: the fields that all have, and the custom fields of its plan type.

    A plan of another type gets the default custom fields. All fields are
    row-local expressions over the project node, with no joins back on its id.
    """
    usual = lookups.PlanType("", "", False)
    custom = _custom_fields_text(usual)
    for settings in plan_types:
        if settings[3:] != usual[3:]:
            custom = F.when(F.col("plan_type") == settings.name, _custom_fields_text(settings)).otherwise(custom)
    no_text = F.lit(None).cast("string")
    common = F.struct(
        F.col("id").alias("external_id"),
        F.lit("published").alias("visibility_level"),
        F.lit("approved").alias("moderation_stage"),
        F.create_map(F.lit("ca"), F.col("nom"), F.lit("en"), no_text, F.lit("es"), no_text).alias("name_translations"),
        F.col("id_parent").alias("category_external_id"),
        F.coalesce(F.get(F.col("l_estats"), 0).getField("codi"), F.lit("unknown")).alias("status_external_id"),
        leading_number(F.col("progres")).alias("progress"),
    )
    fields = F.concat_ws(",", _inside(F.to_json(common, {"ignoreNullFields": "false"})), F.nullif(custom, F.lit("")))
    return project_nodes(nodes, levels).select(
        "id_plan", F.col("id").alias("external_id"), F.concat(F.lit("{"), fields, F.lit("}")).alias("document")
    )


def plan_documents(
    nodes: DataFrame, plan_types: Sequence[lookups.PlanType] = lookups.PLAN_TYPES
) -> DataFrame:
    """One request document per plan: both vocabularies, the reset flag and all projects.

    Lists are ordered by external id so a document is the same on every run.
    Fields without a value are written as null, which clears them in the portal;
    dates, comments and quarters are left out if the node has no list of them.
    """
    levels = project_levels(nodes, plan_types)
    per_plan_projects = project_documents(nodes, levels, plan_types).groupBy("id_plan").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("external_id", "document"))),
                    lambda x: x.getField("document")).alias("projects")
    )

    def names(col: str) -> Column:
        return F.create_map(F.lit("ca"), F.col(col), F.lit("en"), F.lit(None).cast("string"),
                            F.lit("es"), F.lit(None).cast("string"))

    cats = category_terms(nodes, levels).groupBy("id_plan").agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct(
                "external_id",
                F.to_json(F.struct(names("name_ca").alias("name_translations"), "slug", "parent_id", "external_id"),
                          {"ignoreNullFields": "false"}).alias("j")))),
            lambda x: x.getField("j"),
        ).alias("categories")
    )
    stats = status_terms(nodes).groupBy("id_plan").agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct(
                "codi", "nom",
                F.to_json(F.struct(names("name_ca").alias("name_translations"), "slug", "external_id"),
                          {"ignoreNullFields": "false"}).alias("j")))),
            lambda x: x.getField("j"),
        ).alias("statuses")
    )
    reset = lookup([(t.name, "true" if t.reset else "false") for t in plan_types], F.col("plan_type"))
    plans = levels.select("id_plan", "plan_type", (F.coalesce(reset, F.lit("false")) == "true").alias("reset_plan"))
    doc = (
        plans.join(per_plan_projects, "id_plan", "left")
        .join(cats, "id_plan", "left")
        .join(stats, "id_plan", "left")
    )

    def json_list(c: str) -> Column:
        return F.concat(F.lit("["), F.array_join(F.coalesce(F.col(c), F.array().cast("array<string>")), ","), F.lit("]"))

    body = F.concat(
        F.lit('{"data":{"attributes":{"categories_vocabulary_terms":'), json_list("categories"),
        F.lit(',"statuses_vocabulary_terms":'), json_list("statuses"),
        F.lit(',"reset_plan":'), F.when(F.col("reset_plan"), "true").otherwise("false"),
        F.lit(',"projects":'), json_list("projects"),
        F.lit("}}}"),
    )
    return doc.select(
        "id_plan", "plan_type", "reset_plan",
        F.coalesce(F.size("projects"), F.lit(0)).alias("projects"),
        F.coalesce(F.size("categories"), F.lit(0)).alias("categories"),
        F.coalesce(F.size("statuses"), F.lit(0)).alias("statuses"),
        body.alias("document"),
    )
