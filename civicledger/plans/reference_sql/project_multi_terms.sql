WITH rec AS (SELECT * FROM (/*PROJECT_RECORDS*/)),
keymap(source_key, uid, ord) AS (/*KEY_MAP*/),
first_key AS (SELECT uid, arg_min(source_key, ord) AS source_key FROM keymap GROUP BY uid),
fields AS (
    SELECT m.uid, f.source_key, TRY_CAST(json_extract_string(m.options, '$.vocabulary_id') AS BIGINT) AS vocabulary_id
    FROM field_metadata m LEFT JOIN first_key f USING (uid)
    WHERE m.field_type = 'vocabulary_options'
      AND json_extract_string(m.options, '$.configuration.vocabulary_type') = 'multiple_select'
),
lists AS (
    SELECT rec.project_id, f.uid, f.vocabulary_id, rec.r -> ('$.' || f.source_key) AS items
    FROM rec CROSS JOIN fields f
    WHERE json_type(rec.r -> ('$.' || f.source_key)) = 'ARRAY'
),
items AS (
    SELECT l.project_id, l.uid, l.vocabulary_id, g.pos, g.item FROM lists l,
        LATERAL (SELECT generate_subscripts(from_json(l.items, '["JSON"]'), 1) AS pos,
                        unnest(from_json(l.items, '["JSON"]')) AS item) g
)
SELECT i.project_id, i.uid, i.pos::INTEGER AS position, i.item ->> '$.id' AS source_id, i.item ->> '$.nom' AS name,
    (SELECT min(t.id) FROM vocabulary_terms t
     WHERE t.vocabulary_id = i.vocabulary_id AND t.external_id = i.item ->> '$.id') AS term_id,
    (SELECT min(t.id) FROM vocabulary_terms t
     WHERE t.vocabulary_id = i.vocabulary_id AND t.external_id = i.item ->> '$.id') IS NULL AS needs_term
FROM items i
