"""DuckDB SQL that states what some queries return, used to test the Spark jobs.

Each `<query>.sql` file is one SELECT over the landed tables registered as
views under their own names. Markers are expanded before use:
`/*TOP_CATEGORIES*/` and `/*KEY_MAP*/` become VALUES lists of the top-group
dictionary and of the investment field key map, and
markers such as `/*LABEL_AMOUNTS*/` the body of another query, so SQL can use
it as a common table expression.
"""

from __future__ import annotations

from importlib import resources

from civicledger import lookups


def _quote(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def _top_categories() -> str:
    return "VALUES " + ", ".join(f"({_quote(n)}, {_quote(c)})" for n, c in lookups.TOP_CATEGORIES)


def _key_map() -> str:
    return "VALUES " + ", ".join(
        f"({_quote(k)}, {_quote(u)}, {i})" for i, (k, u) in enumerate(lookups.INVESTMENT_KEY_MAP)
    )


def _raw(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


# Marker -> the SQL file whose query it stands for.
_SHARED = {
    "/*LABEL_AMOUNTS*/": "ledger_label_amounts",
    "/*INVOICES*/": "invoices",
    "/*INVOICE_DATES*/": "invoice_dates",
    "/*PLAN_LEVELS*/": "plan_project_levels",
    "/*INDEX_LATEST*/": "project_index_latest",
    "/*ECONOMIC_LINES*/": "economic_budget_lines",
    "/*CUSTOM_LINES*/": "custom_budget_lines",
    "/*FUNCTIONAL_LINES*/": "functional_budget_lines",
    "/*CROSS_LINES*/": "planned_cross_lines",
    "/*ANNUAL_BUDGET*/": "annual_budget",
    "/*BUDGET_TOTALS*/": "budget_totals",
    "/*BUDGET_BUBBLES*/": "budget_bubbles",
    "/*PLAN_PROJECTS*/": "plan_projects",
    "/*PROJECT_RECORDS*/": "project_records",
    "/*STORED_LINES*/": "stored_budget_lines",
    "/*PROJECT_ATTACHMENTS*/": "project_attachments",
    "/*PROJECT_ATTACHMENT_LINKS*/": "project_attachment_links",
    "/*PROJECT_CORE*/": "project_core_attributes",
    "/*STALE_PROJECTS*/": "stale_portal_projects",
}
# SQL files that only serve as building blocks of other queries.
_PARTS = {"invoices", "project_records", "stored_budget_lines"}


def load(name: str) -> str:
    sql = _raw(name)
    changed = True
    while changed:
        changed = False
        for marker, part in _SHARED.items():
            if marker in sql:
                sql = sql.replace(marker, _raw(part))
                changed = True
    return sql.replace("/*TOP_CATEGORIES*/", _top_categories()).replace("/*KEY_MAP*/", _key_map())


# Statements that leave out a column SQL cannot state: invoice ids are content
# hashes, and a supplier's display name is any one of its names.
PARTIAL = {
    "supplier_invoices": ("invoice_id",),
    "invoice_stream_ingest": ("invoice_id",),
    "provider_spend_summary": ("provider_name",),
}


def reference_sql(complete_only: bool = False) -> dict[str, str]:
    """Query name -> DuckDB SQL, for every query that has one.

    With `complete_only`, statements that leave out some output column are
    not returned.
    """
    names = sorted(
        p.name[: -len(".sql")] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql")
    )
    return {n: load(n) for n in names if n not in _PARTS and not (complete_only and n in PARTIAL)}
