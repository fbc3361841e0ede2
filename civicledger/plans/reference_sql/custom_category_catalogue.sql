WITH top_groups(name, code) AS (/*TOP_CATEGORIES*/),
orgs AS (SELECT DISTINCT organization_id FROM ledger_rows),
seeds AS (
    SELECT o.organization_id, k.kind, t.code, t.name, 1 AS is_seed, 0 AS file_year, 0 AS line_id, 0 AS pos
    FROM orgs o
    CROSS JOIN (VALUES ('expense'), ('income')) k(kind)
    CROSS JOIN top_groups t
),
labels AS (
    SELECT l.organization_id, l.file_year, l.line_id, v.pos,
        CASE regexp_replace(l.TIPPARTIDA, '^[\s\x0B\x00]+|[\s\x0B\x00]+$', '', 'g')
            WHEN 'Despeses' THEN 'expense' WHEN 'Ingressos' THEN 'income' END AS kind,
        CASE v.pos WHEN 0 THEN l.PROGRAMA WHEN 1 THEN l.SUBPROGRAMA ELSE l.PRJNOM END AS label
    FROM ledger_rows l CROSS JOIN (VALUES (0), (1), (2)) v(pos)
),
coded AS (
    SELECT organization_id, kind, file_year, line_id, pos,
        regexp_extract(label, '^([0-9-]*[0-9-])-', 1) AS code,
        regexp_extract(label, '^[0-9-]*[0-9-]-([^\n]*)', 1) AS name
    FROM labels
    WHERE kind IS NOT NULL AND regexp_matches(label, '^[0-9-]*[0-9-]-')
),
candidates AS (
    SELECT organization_id, kind, code, name, 0 AS is_seed, file_year, line_id, pos FROM coded WHERE name <> ''
    UNION ALL
    SELECT * FROM seeds
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY organization_id, kind, code
        ORDER BY is_seed DESC, file_year DESC, line_id ASC, pos ASC) AS rn
    FROM candidates
)
SELECT organization_id, 'custom' AS area_name, kind, code, MAP {'ca': name, 'es': name} AS custom_name_translations
FROM ranked WHERE rn = 1
