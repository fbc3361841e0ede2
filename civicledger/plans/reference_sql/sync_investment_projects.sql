WITH links AS (/*PROJECT_ATTACHMENT_LINKS*/),
core AS (/*PROJECT_CORE*/),
source_codes AS (
    SELECT DISTINCT external_id FROM core
    WHERE project_id IN (SELECT project_id FROM links) AND external_id IS NOT NULL
),
stale AS (/*STALE_PROJECTS*/)
SELECT p.id, p.external_id,
    CASE WHEN p.id IN (SELECT id FROM stale) THEN 'delete'
         WHEN p.external_id IN (SELECT external_id FROM source_codes) THEN 'update'
         ELSE 'keep' END AS action
FROM portal_projects p
UNION ALL
SELECT CAST(NULL AS BIGINT), s.external_id, 'insert' FROM source_codes s
WHERE s.external_id NOT IN (SELECT external_id FROM portal_projects WHERE external_id IS NOT NULL)
