WITH rec AS (SELECT * FROM (/*PROJECT_RECORDS*/)),
lists(key_order, source_key, collection) AS (VALUES
    (0, 'imagen_principal', 'gallery'), (1, 'imagenes_i_documents', 'gallery'), (2, 'imagenes', 'gallery'),
    (3, 'documents', 'documents')),
arrays AS (
    SELECT rec.project_id, l.key_order, l.source_key, l.collection, rec.r -> ('$.' || l.source_key) AS items
    FROM rec CROSS JOIN lists l
    WHERE json_type(rec.r -> ('$.' || l.source_key)) = 'ARRAY'
),
items AS (
    SELECT a.project_id, a.key_order, a.source_key, a.collection, g.pos, g.item FROM arrays a,
        LATERAL (SELECT generate_subscripts(from_json(a.items, '["JSON"]'), 1) AS pos,
                        unnest(from_json(a.items, '["JSON"]')) AS item) g
),
kept AS (
    SELECT *, replace(replace(item ->> '$.content', chr(13), ''), chr(10), '') AS content FROM items
    WHERE item ->> '$.content' IS NOT NULL AND NOT regexp_full_match(item ->> '$.content', '[\s\x0B\x00]*')
)
SELECT project_id, collection, source_key, pos::INTEGER AS position,
    row_number() OVER (PARTITION BY project_id, collection ORDER BY key_order, pos)::INTEGER AS collection_rank,
    TRY_CAST(item ->> '$.id' AS BIGINT) AS attachment_id, item ->> '$.codi' AS code, item ->> '$.nom' AS name,
    item ->> '$.filename' AS file_name, content, sha256(content) AS content_sha256,
    json_object('id', TRY_CAST(item ->> '$.id' AS BIGINT), 'code', item ->> '$.codi')::VARCHAR AS description
FROM kept
