WITH lists AS (
    SELECT codi AS external_id, 'current' AS list FROM project_index
    UNION ALL
    SELECT json_extract_string(body, '$.items[0].detallobre2[0].codi'), 'legacy' FROM project_details WHERE layout = 'old'
),
codes AS (
    SELECT external_id, list FROM lists WHERE external_id IS NOT NULL
    UNION ALL
    SELECT external_id, 'published' FROM portal_projects
),
marked AS (
    SELECT external_id, bool_or(list = 'current') AS in_current, bool_or(list = 'legacy') AS in_legacy,
        count(*) FILTER (WHERE list = 'published') AS published
    FROM codes GROUP BY external_id
)
SELECT *, CASE WHEN NOT in_current AND NOT in_legacy THEN 'delete' WHEN published = 0 THEN 'insert' ELSE 'update' END AS action
FROM marked
