WITH top_groups(name, code) AS (/*TOP_CATEGORIES*/),
labels AS (
    SELECT l.line_id, l.organization_id, v.source_column,
        regexp_replace(CASE v.source_column
            WHEN 'PROGRAMA' THEN PROGRAMA WHEN 'SUBPROGRAMA' THEN SUBPROGRAMA WHEN 'PRJNOM' THEN PRJNOM
            WHEN 'PARCLSFUN_GRP' THEN PARCLSFUN_GRP WHEN 'PARCAPITOL' THEN PARCAPITOL
            WHEN 'PARCLSECO_2D' THEN PARCLSECO_2D WHEN 'PARCLSECO_3D' THEN PARCLSECO_3D
            WHEN 'PARCLSECO' THEN PARCLSECO WHEN 'PARCLSFUN_1D' THEN PARCLSFUN_1D
            WHEN 'PARCLSFUN_2D' THEN PARCLSFUN_2D WHEN 'PARCLSFUN' THEN PARCLSFUN END,
            '^[\s\x0B\x00]+|[\s\x0B\x00]+$', '', 'g') AS label
    FROM ledger_rows l
    CROSS JOIN (VALUES ('PROGRAMA'), ('SUBPROGRAMA'), ('PRJNOM'), ('PARCLSFUN_GRP'), ('PARCAPITOL'),
        ('PARCLSECO_2D'), ('PARCLSECO_3D'), ('PARCLSECO'), ('PARCLSFUN_1D'), ('PARCLSFUN_2D'), ('PARCLSFUN'))
        v(source_column)
)
SELECT organization_id, source_column, label, count(*) AS row_count, min(line_id) AS first_line_id
FROM labels
WHERE label IS NOT NULL AND label <> ''
  AND NOT regexp_full_match(label, '([I0-9-]+)-(.+)')
  AND label NOT IN (SELECT name FROM top_groups)
GROUP BY ALL
