"""Strategic plan jobs over a folder of landed tables (`plan_nodes`)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicledger import lookups
from civicledger.operators import strategic_plans as sp
from civicledger.operators.merge import upsert
from civicledger.session import read_table, store_path
from civicledger.sources import sinks


def _nodes(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "plan_nodes")


def _levels_and_nodes(spark: SparkSession, tables: str) -> tuple[DataFrame, DataFrame]:
    nodes = _nodes(spark, tables)
    return nodes, sp.project_levels(nodes)


def plan_project_levels(spark: SparkSession, tables: str) -> DataFrame:
    """Project level of every plan."""
    return sp.project_levels(_nodes(spark, tables))


def plan_projects(spark: SparkSession, tables: str) -> DataFrame:
    """Portal projects of every plan."""
    return sp.plan_projects(*_levels_and_nodes(spark, tables))


def plan_project_custom_fields(spark: SparkSession, tables: str) -> DataFrame:
    return sp.custom_fields(sp.project_nodes(*_levels_and_nodes(spark, tables)))


def plan_project_dates(spark: SparkSession, tables: str) -> DataFrame:
    return sp.plan_dates(sp.project_nodes(*_levels_and_nodes(spark, tables)))


def plan_comment_digests(spark: SparkSession, tables: str) -> DataFrame:
    return sp.plan_comment_digests(sp.project_nodes(*_levels_and_nodes(spark, tables)))


def plan_quarter_digests(spark: SparkSession, tables: str) -> DataFrame:
    return sp.plan_quarter_digests(sp.project_nodes(*_levels_and_nodes(spark, tables)))


def plan_category_terms(spark: SparkSession, tables: str) -> DataFrame:
    return sp.category_terms(*_levels_and_nodes(spark, tables))


def plan_status_terms(spark: SparkSession, tables: str) -> DataFrame:
    return sp.status_terms(_nodes(spark, tables))


def plan_documents(spark: SparkSession, tables: str) -> DataFrame:
    """One request document per plan."""
    return sp.plan_documents(_nodes(spark, tables))


def plan_tree_paths(spark: SparkSession, tables: str) -> DataFrame:
    return sp.tree_paths(_nodes(spark, tables))


def plan_progress_rollup(spark: SparkSession, tables: str) -> DataFrame:
    nodes, levels = _levels_and_nodes(spark, tables)
    return sp.progress_rollup(nodes, sp.plan_projects(nodes, levels), sp.tree_paths(nodes))


UPSERT_COLUMNS = ["id_plan", "external_id", "name_ca", "status_external_id", "progress"]


def merge_plan_projects(stored: DataFrame, fresh: DataFrame, plan_types: DataFrame) -> DataFrame:
    """Merge fresh plan projects into the stored ones per plan.

    Stored projects missing from the fresh list are kept, except in plans whose
    type resets the plan, where they are dropped.
    """
    reset_types = [t.name for t in lookups.PLAN_TYPES if t.reset]
    stored = stored.select(*UPSERT_COLUMNS).join(plan_types, "id_plan", "left")
    fresh = fresh.select(*UPSERT_COLUMNS).join(plan_types, "id_plan", "left")
    merged = upsert(
        stored, fresh, ["id_plan", "external_id"], compare=["name_ca", "status_external_id", "progress"],
        drop_unmatched_target=F.coalesce(F.col("plan_type").isin(reset_types), F.lit(False)),
    )
    return merged.select(*UPSERT_COLUMNS, "action")


def strategic_plans(spark: SparkSession, tables: str) -> DataFrame:
    """Whole plan job: build every plan's projects and vocabularies, export one
    request document per plan, then merge the projects into the stored ones.
    Returns the per-plan documents."""
    root = store_path(spark, "plans", tables)
    nodes, levels = _levels_and_nodes(spark, tables)
    documents = sinks.write_snapshot(sp.plan_documents(nodes), f"{root}/plan_documents")
    fresh = sp.plan_projects(nodes, levels)
    stored_path = f"{root}/plan_projects"
    stored = sinks.read_snapshot(spark, stored_path, fresh.select(*UPSERT_COLUMNS).schema)
    merged = merge_plan_projects(stored, fresh, levels.select("id_plan", "plan_type"))
    sinks.write_snapshot(merged.drop("action"), stored_path)
    return documents
