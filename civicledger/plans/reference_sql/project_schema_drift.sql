WITH rec AS (SELECT * FROM (/*PROJECT_RECORDS*/)),
keymap(source_key, uid, ord) AS (/*KEY_MAP*/),
keys AS (SELECT project_id, unnest(json_keys(r)) AS source_key FROM rec)
SELECT source_key, count(*) AS projects FROM keys
WHERE source_key NOT IN (SELECT source_key FROM keymap)
GROUP BY source_key
