WITH levels AS (/*PLAN_LEVELS*/),
nodes AS (
    SELECT n.*, l.project_level,
        CASE WHEN len(n.l_estats) > 0 THEN n.l_estats[1].codi END AS first_code
    FROM plan_nodes n JOIN levels l USING (id_plan)
    WHERE n.nivell = l.project_level
)
SELECT id_plan, id AS external_id, 'published' AS visibility_level, 'approved' AS moderation_stage,
    nom AS name_ca, id_parent AS category_external_id, coalesce(first_code, 'unknown') AS status_external_id,
    coalesce(TRY_CAST(NULLIF(regexp_extract(progres, '^[\s\x0B\x00]*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+))', 1), '') AS DOUBLE), 0.0) AS progress
FROM nodes
WHERE NOT ((first_code IS NULL OR regexp_full_match(first_code, '[\s\x0B\x00]*')) AND coalesce(progres = '0', false))
