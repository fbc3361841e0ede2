WITH RECURSIVE walk(id, id_plan, top_id, top_parent, path) AS (
    SELECT id, id_plan, id, id_parent, [id] FROM plan_nodes
    UNION ALL
    SELECT w.id, w.id_plan, p.id, p.id_parent, list_prepend(p.id, w.path)
    FROM walk w JOIN plan_nodes p ON p.id_plan = w.id_plan AND p.id = w.top_parent
),
tops AS (
    SELECT * FROM walk w
    WHERE NOT EXISTS (SELECT 1 FROM plan_nodes p WHERE p.id_plan = w.id_plan AND p.id = w.top_parent)
)
SELECT id, id_plan, path[1] AS root_id, len(path)::INTEGER AS depth, path, top_parent IS NOT NULL AS orphan
FROM tops
