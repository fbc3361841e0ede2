WITH latest AS (/*INDEX_LATEST*/),
rec AS (SELECT * FROM (/*PROJECT_RECORDS*/))
SELECT rec.project_id, rec.r ->> '$.codi' AS external_id, rec.r ->> '$.nom_projecte' AS title_ca,
    CASE WHEN rec.r ->> '$.estat' = '-' THEN 'Creat' ELSE rec.r ->> '$.estat' END AS estat,
    CASE WHEN rec.r ->> '$.wkt' = 'POINT( )' THEN NULL ELSE rec.r ->> '$.wkt' END AS wkt,
    coalesce(l.tipus_projecte, '') || ' - ' || coalesce(l.tipus, '') AS type_label
FROM rec JOIN latest l ON l.id = rec.project_id
