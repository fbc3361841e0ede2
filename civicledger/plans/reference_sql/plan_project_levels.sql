WITH per_plan AS (
    SELECT id_plan, first(plan_type) AS plan_type,
        list_distinct(list(nivell) FILTER (WHERE es_fulla = '1')) AS leaf_levels
    FROM plan_nodes GROUP BY id_plan
)
SELECT id_plan, plan_type,
    CASE WHEN len(leaf_levels) = 1 THEN leaf_levels[1]
         WHEN plan_type = 'PAM' THEN '7' WHEN plan_type = 'urban_agenda_2030' THEN '4' END AS project_level,
    len(leaf_levels) = 1 AS detected
FROM per_plan
