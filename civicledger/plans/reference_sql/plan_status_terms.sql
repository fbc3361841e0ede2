WITH s AS (SELECT id_plan, unnest(l_estats) AS e FROM plan_nodes)
SELECT DISTINCT id_plan, e.codi AS codi, e.nom AS nom, e.codi AS slug, e.codi AS external_id, e.nom AS name_ca
FROM s WHERE e IS NOT NULL
