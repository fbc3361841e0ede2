WITH projects AS (
    SELECT n.*,
        TRY_CAST(n.l_valoracions AS JSON) AS jv, TRY_CAST(n.nom_responsable AS JSON) AS jr,
        TRY_CAST(n.NomOUAct AS JSON) AS ju
    FROM plan_nodes n
    JOIN (/*PLAN_PROJECTS*/) p ON p.id_plan = n.id_plan AND p.external_id = n.id
)
SELECT id AS external_id,
    coalesce(CASE json_type(jv) WHEN 'VARCHAR' THEN jv ->> '$' WHEN 'ARRAY' THEN jv ->> '$[0].nom' END, 'Indeterminat')
        AS custom_field_vocabulary_options_l_valoracions,
    coalesce(CASE json_type(jr) WHEN 'VARCHAR' THEN jr ->> '$' WHEN 'ARRAY' THEN jr ->> '$[0].nom' END, 'Indeterminat')
        AS custom_field_vocabulary_options_nom_responsable,
    coalesce(CASE json_type(ju) WHEN 'VARCHAR' THEN ju ->> '$' WHEN 'ARRAY' THEN ju ->> '$[0].nom' END, 'Indeterminat')
        AS custom_field_vocabulary_options_nomouact,
    codi AS custom_field_string_codi,
    descripcio AS custom_field_string_descripcio
FROM projects
