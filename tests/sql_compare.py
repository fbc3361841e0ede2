"""Compare a Spark query with its DuckDB reference SQL over the same tables."""

from __future__ import annotations

import glob
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb

from civicledger.plans import budget_jobs, file_jobs, investment_jobs, invoice_jobs, plan_jobs
from civicledger.streaming import invoice_ingest, ledger_corrections

JOB_MODULES = (budget_jobs, invoice_jobs, plan_jobs, investment_jobs, file_jobs, invoice_ingest, ledger_corrections)


def job(name: str):
    for module in JOB_MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    if isinstance(v, Decimal):
        return ("d", str(v.quantize(Decimal("0.01"))) if v == v.quantize(Decimal("0.01")) else str(v.normalize()))
    if isinstance(v, float):
        return ("f", None) if math.isnan(v) else ("f", round(v, 6))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, int) and not isinstance(v, bool):
        return ("d", str(Decimal(v).quantize(Decimal("0.01"))))
    return v


def compare(spark, tables_dir: str, name: str, sql: str) -> tuple[int, int, list, list]:
    """(missing in Spark, extra in Spark, sample missing, sample extra) by column name."""
    cols, expected = duckdb_rows(tables_dir, sql)
    df = job(name)(spark, tables_dir)
    got = [tuple(r[c] for c in cols) for r in df.select(*cols).collect()]
    e = Counter(tuple(_norm(v) for v in row) for row in expected)
    g = Counter(tuple(_norm(v) for v in row) for row in got)
    missing = e - g
    extra = g - e
    return sum(missing.values()), sum(extra.values()), list(missing)[:3], list(extra)[:3]
