WITH src AS (
    SELECT *,
        CASE regexp_replace(TIPPARTIDA, '^[\s\x0B\x00]+|[\s\x0B\x00]+$', '', 'g')
            WHEN 'Despeses' THEN 'expense' WHEN 'Ingressos' THEN 'income' END AS kind,
        regexp_replace(DESACUM, '^[\s\x0B\x00]+|[\s\x0B\x00]+$', '', 'g') AS stage,
        TRY_CAST(NULLIF(regexp_extract(ANYACUM, '^([0-9]+)', 1), '') AS BIGINT) = file_year AS year_ok,
        NULLIF(regexp_extract(PARCAPITOL, '^([0-9]+)-', 1), '') AS chapter,
        CASE WHEN file_year IN (2025, 2026) THEN IMPASSIG_V3 ELSE IMPASSIG_V4 END AS planned_text
    FROM ledger_rows
),
phased AS (
    SELECT *, 'planned' AS phase, planned_text AS custom_text, planned_text AS other_text FROM src
    WHERE planned_text IS NOT NULL AND NOT regexp_full_match(planned_text, '[\s\x0B\x00]*')
    UNION ALL
    SELECT *, 'executed', IMPORTPRJPARTOTAL, IMPORTPARTOTAL FROM src
    WHERE coalesce(year_ok, false) AND (
        (kind = 'expense' AND stage = 'Obligaciones Reconocidas')
        OR (kind = 'income' AND stage = 'Derechos Reconocidos Netos'))
    UNION ALL
    SELECT *, 'updated', IMPORTPRJPARDEFIN, IMPORTPARDEFIN FROM src
    WHERE coalesce(year_ok, false) AND stage = 'Presupuesto Actual'
      AND IMPORTPARDEFIN IS NOT NULL AND NOT regexp_full_match(IMPORTPARDEFIN, '[\s\x0B\x00]*')
),
labelled AS (
    SELECT p.line_id, p.organization_id, p.file_year AS year, p.phase, p.kind, p.chapter,
        v.area, v.source_column,
        CASE v.source_column
            WHEN 'PROGRAMA' THEN PROGRAMA WHEN 'SUBPROGRAMA' THEN SUBPROGRAMA WHEN 'PRJNOM' THEN PRJNOM
            WHEN 'PARCLSFUN_GRP' THEN PARCLSFUN_GRP WHEN 'PARCAPITOL' THEN PARCAPITOL
            WHEN 'PARCLSECO_2D' THEN PARCLSECO_2D WHEN 'PARCLSECO_3D' THEN PARCLSECO_3D
            WHEN 'PARCLSECO' THEN PARCLSECO WHEN 'PARCLSFUN_1D' THEN PARCLSFUN_1D
            WHEN 'PARCLSFUN_2D' THEN PARCLSFUN_2D WHEN 'PARCLSFUN' THEN PARCLSFUN END AS label,
        CASE WHEN v.area = 'custom' THEN p.custom_text ELSE p.other_text END AS amount_text
    FROM phased p
    CROSS JOIN (VALUES
        ('custom', 'PROGRAMA'), ('custom', 'SUBPROGRAMA'), ('custom', 'PRJNOM'), ('custom', 'PARCLSFUN_GRP'),
        ('economic', 'PARCAPITOL'), ('economic', 'PARCLSECO_2D'), ('economic', 'PARCLSECO_3D'),
        ('economic', 'PARCLSECO'), ('functional', 'PARCLSFUN_1D'), ('functional', 'PARCLSFUN_2D'),
        ('functional', 'PARCLSFUN')) v(area, source_column)
),
admitted AS (
    SELECT *, regexp_replace(label, '^[\s\x0B\x00]+|[\s\x0B\x00]+$', '', 'g') AS stripped
    FROM labelled
    WHERE label IS NOT NULL AND NOT regexp_full_match(label, '[\s\x0B\x00]*')
      AND kind IS NOT NULL AND amount_text IS NOT NULL
      AND (phase <> 'planned' OR chapter IS NOT NULL)
),
top_groups(name, code) AS (/*TOP_CATEGORIES*/)
SELECT a.line_id, a.organization_id, a.year, a.phase, a.kind, a.area, a.source_column,
    CASE WHEN regexp_full_match(a.stripped, '([I0-9-]+)-(.+)')
         THEN regexp_extract(a.stripped, '^([I0-9-]+)-(.+)$', 1)
         ELSE coalesce(t.code, '') END AS code,
    a.chapter,
    coalesce(round(TRY_CAST(NULLIF(regexp_extract(replace(a.amount_text, ',', '.'),
        '^[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)', 0), '') AS DECIMAL(38, 10)), 2), 0)::DECIMAL(18, 2) AS amount
FROM admitted a
LEFT JOIN top_groups t ON t.name = a.stripped
