SELECT d.project_id, d.file_name, (d.body::JSON) -> '$.items[0].detallobrainv[0]' AS r
FROM (SELECT DISTINCT project_id, layout, file_name, body FROM project_details) d
WHERE d.layout = 'new' AND d.file_name = CAST(d.project_id AS VARCHAR) || '-new.json'
  AND d.project_id IN (SELECT id FROM project_index)
  AND json_type((d.body::JSON) -> '$.items[0].detallobrainv[0]') = 'OBJECT'
