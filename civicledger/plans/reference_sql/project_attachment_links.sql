WITH rec AS (SELECT * FROM (/*PROJECT_RECORDS*/)),
files AS (/*PROJECT_ATTACHMENTS*/),
store AS (
    SELECT content_sha256, arg_min({'file_name': file_name, 'url': url, 'human_readable_url': human_readable_url,
        'file_size': file_size}, file_id) AS f
    FROM stored_files GROUP BY content_sha256
),
linked AS (SELECT files.*, store.f FROM files LEFT JOIN store USING (content_sha256)),
missing AS (SELECT DISTINCT project_id FROM linked WHERE f IS NULL)
SELECT rec.project_id,
    coalesce((SELECT list(l.f.url ORDER BY l.collection_rank) FROM linked l
              WHERE l.project_id = rec.project_id AND l.collection = 'gallery'), []) AS gallery,
    coalesce((SELECT list({'file_name': l.f.file_name, 'url': l.f.url, 'human_readable_url': l.f.human_readable_url,
                           'file_size': l.f.file_size, 'nom': l.name} ORDER BY l.collection_rank)
              FROM linked l WHERE l.project_id = rec.project_id AND l.collection = 'documents'), []) AS documents
FROM rec
WHERE rec.project_id IN (SELECT id FROM project_index)
  AND rec.project_id NOT IN (SELECT project_id FROM missing)
