WITH levels AS (/*PLAN_LEVELS*/)
SELECT n.id_plan, n.id AS external_id, n.nom AS name_ca,
    trim(regexp_replace(regexp_replace(strip_accents(lower(coalesce(n.codi_tipus, '') || '-' || n.id)),
        '[^a-z0-9_-]+', '-', 'g'), '-{2,}', '-', 'g'), '-') AS slug,
    n.id_parent AS parent_id
FROM plan_nodes n JOIN levels l USING (id_plan)
WHERE n.nivell <> '1' AND n.nivell <> l.project_level
