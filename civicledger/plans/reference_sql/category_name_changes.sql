WITH top_groups(name, code) AS (/*TOP_CATEGORIES*/),
labels AS (
    SELECT l.organization_id, l.file_year, l.line_id, v.pos,
        CASE regexp_replace(l.TIPPARTIDA, '^[\s\x0B\x00]+|[\s\x0B\x00]+$', '', 'g')
            WHEN 'Despeses' THEN 'expense' WHEN 'Ingressos' THEN 'income' END AS kind,
        CASE v.pos WHEN 0 THEN l.PROGRAMA WHEN 1 THEN l.SUBPROGRAMA ELSE l.PRJNOM END AS label
    FROM ledger_rows l CROSS JOIN (VALUES (0), (1), (2)) v(pos)
),
candidates AS (
    SELECT organization_id, kind, regexp_extract(label, '^([0-9-]*[0-9-])-', 1) AS code,
        regexp_extract(label, '^[0-9-]*[0-9-]-([^\n]*)', 1) AS name, 0 AS is_seed, file_year, line_id, pos
    FROM labels
    WHERE kind IS NOT NULL AND regexp_matches(label, '^[0-9-]*[0-9-]-[^\n]')
    UNION ALL
    SELECT o.organization_id, k.kind, t.code, t.name, 1, o.file_year, 0, 0
    FROM (SELECT DISTINCT organization_id, file_year FROM ledger_rows) o
    CROSS JOIN (VALUES ('expense'), ('income')) k(kind)
    CROSS JOIN top_groups t
),
yearly AS (
    SELECT organization_id, kind, code, file_year, name FROM candidates
    QUALIFY row_number() OVER (
        PARTITION BY organization_id, kind, code, file_year ORDER BY is_seed DESC, line_id, pos) = 1
),
followed AS (
    SELECT *, lag(name) OVER (PARTITION BY organization_id, kind, code ORDER BY file_year) AS previous FROM yearly
)
SELECT organization_id, kind, code, arg_max(name, file_year) AS name, min(file_year) AS first_year,
    max(file_year) FILTER (WHERE name <> previous) AS renamed_year,
    count(*) FILTER (WHERE name <> previous) AS renames
FROM followed GROUP BY organization_id, kind, code
