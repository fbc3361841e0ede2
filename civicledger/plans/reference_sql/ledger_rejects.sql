WITH src AS (
    SELECT *,
        CASE regexp_replace(TIPPARTIDA, '^[\s\x0B\x00]+|[\s\x0B\x00]+$', '', 'g')
            WHEN 'Despeses' THEN 'expense' WHEN 'Ingressos' THEN 'income' END AS kind,
        regexp_replace(DESACUM, '^[\s\x0B\x00]+|[\s\x0B\x00]+$', '', 'g') AS stage,
        coalesce(TRY_CAST(NULLIF(regexp_extract(ANYACUM, '^([0-9]+)', 1), '') AS BIGINT) = file_year, false) AS year_ok,
        NULLIF(regexp_extract(PARCAPITOL, '^([0-9]+)-', 1), '') AS chapter,
        CASE WHEN file_year IN (2025, 2026) THEN IMPASSIG_V3 ELSE IMPASSIG_V4 END AS planned_text,
        (coalesce(NOT regexp_full_match(PROGRAMA, '[\s\x0B\x00]*'), false)
            OR coalesce(NOT regexp_full_match(SUBPROGRAMA, '[\s\x0B\x00]*'), false)
            OR coalesce(NOT regexp_full_match(PRJNOM, '[\s\x0B\x00]*'), false)
            OR coalesce(NOT regexp_full_match(PARCLSFUN_GRP, '[\s\x0B\x00]*'), false)) AS custom_labelled,
        (coalesce(NOT regexp_full_match(PARCAPITOL, '[\s\x0B\x00]*'), false)
            OR coalesce(NOT regexp_full_match(PARCLSECO_2D, '[\s\x0B\x00]*'), false)
            OR coalesce(NOT regexp_full_match(PARCLSECO_3D, '[\s\x0B\x00]*'), false)
            OR coalesce(NOT regexp_full_match(PARCLSECO, '[\s\x0B\x00]*'), false)
            OR coalesce(NOT regexp_full_match(PARCLSFUN_1D, '[\s\x0B\x00]*'), false)
            OR coalesce(NOT regexp_full_match(PARCLSFUN_2D, '[\s\x0B\x00]*'), false)
            OR coalesce(NOT regexp_full_match(PARCLSFUN, '[\s\x0B\x00]*'), false)) AS other_labelled
    FROM ledger_rows
),
phased AS (
    SELECT *, 'planned' AS phase, planned_text AS custom_text, planned_text AS other_text FROM src
    WHERE planned_text IS NOT NULL AND NOT regexp_full_match(planned_text, '[\s\x0B\x00]*')
    UNION ALL
    SELECT *, 'executed', IMPORTPRJPARTOTAL, IMPORTPARTOTAL FROM src
    WHERE year_ok AND coalesce(CASE
        WHEN kind = 'expense' THEN stage = 'Obligaciones Reconocidas'
        WHEN kind = 'income' THEN stage = 'Derechos Reconocidos Netos'
        ELSE stage IN ('Obligaciones Reconocidas', 'Derechos Reconocidos Netos') END, false)
    UNION ALL
    SELECT *, 'updated', IMPORTPRJPARDEFIN, IMPORTPARDEFIN FROM src
    WHERE year_ok AND coalesce(stage = 'Presupuesto Actual', false)
      AND IMPORTPARDEFIN IS NOT NULL AND NOT regexp_full_match(IMPORTPARDEFIN, '[\s\x0B\x00]*')
),
flagged AS (
    SELECT *,
        kind IS NOT NULL AND (phase <> 'planned' OR chapter IS NOT NULL) AS admitted,
        custom_text IS NOT NULL AND NOT regexp_full_match(replace(custom_text, ',', '.'), '[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)') AS custom_partial,
        other_text IS NOT NULL AND NOT regexp_full_match(replace(other_text, ',', '.'), '[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)') AS other_partial
    FROM phased
),
row_reasons AS (
    SELECT line_id, organization_id, file_year AS year, phase, 'unknown_kind' AS reason FROM flagged WHERE kind IS NULL
    UNION ALL
    SELECT line_id, organization_id, file_year, phase, 'no_chapter' FROM flagged WHERE phase = 'planned' AND chapter IS NULL
    UNION ALL
    SELECT line_id, organization_id, file_year, phase, 'null_amount' FROM flagged
    WHERE phase <> 'planned' AND ((custom_labelled AND custom_text IS NULL) OR (other_labelled AND other_text IS NULL))
    UNION ALL
    SELECT line_id, organization_id, file_year, phase, 'partial_amount' FROM flagged
    WHERE admitted AND ((custom_labelled AND custom_partial) OR (other_labelled AND other_partial))
),
pop AS (SELECT DISTINCT organization_id, year FROM population),
slices AS (
    SELECT DISTINCT l.organization_id, l.file_year AS year, ph.phase
    FROM ledger_rows l CROSS JOIN (VALUES ('planned'), ('executed'), ('updated')) ph(phase)
),
missing AS (
    SELECT s.* FROM slices s
    WHERE NOT EXISTS (SELECT 1 FROM pop p WHERE p.organization_id = s.organization_id AND p.year = s.year)
      AND (s.phase <> 'planned'
           OR NOT EXISTS (SELECT 1 FROM pop p WHERE p.organization_id = s.organization_id AND p.year = s.year - 1))
)
SELECT * FROM row_reasons
UNION ALL
SELECT CAST(NULL AS BIGINT) AS line_id, organization_id, year, phase, 'no_population' AS reason FROM missing
