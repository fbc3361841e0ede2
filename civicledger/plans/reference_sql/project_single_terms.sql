WITH latest AS (/*INDEX_LATEST*/),
rec AS (SELECT * FROM (/*PROJECT_RECORDS*/)),
keymap(source_key, uid, ord) AS (/*KEY_MAP*/),
first_key AS (SELECT uid, arg_min(source_key, ord) AS source_key FROM keymap GROUP BY uid),
fields AS (
    SELECT m.uid, f.source_key, TRY_CAST(json_extract_string(m.options, '$.vocabulary_id') AS BIGINT) AS vocabulary_id
    FROM field_metadata m LEFT JOIN first_key f USING (uid)
    WHERE m.field_type = 'vocabulary_options'
      AND json_extract_string(m.options, '$.configuration.vocabulary_type') = 'single_select'
),
vals AS (
    SELECT rec.project_id, f.uid, f.source_key, f.vocabulary_id,
        CASE f.source_key
            WHEN 'element' THEN l.element WHEN 'tipus' THEN l.tipus WHEN 'tipus_projecte' THEN l.tipus_projecte
            WHEN 'nom_servei_gestor' THEN l.nom_servei_gestor WHEN 'import' THEN CAST(l."import" AS VARCHAR)
            ELSE rec.r ->> ('$.' || f.source_key) END AS raw
    FROM rec JOIN latest l ON l.id = rec.project_id CROSS JOIN fields f
),
valued AS (
    SELECT *, CASE WHEN uid = 'estat' AND raw = '-' THEN 'Creat' ELSE raw END AS value FROM vals
),
matched AS (
    SELECT v.*, (SELECT min(t.id) FROM vocabulary_terms t
                 WHERE t.vocabulary_id = v.vocabulary_id AND (t.name_ca = v.value OR t.name = v.value)) AS match
    FROM valued v
)
SELECT project_id, uid, source_key, value,
    CASE WHEN value IS NULL OR regexp_full_match(value, '[\s\x0B\x00]*') THEN NULL ELSE match END AS term_id,
    NOT (value IS NULL OR regexp_full_match(value, '[\s\x0B\x00]*')) AND match IS NULL AS needs_term
FROM matched
