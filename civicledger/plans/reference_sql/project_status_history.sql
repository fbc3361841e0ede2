WITH rec AS (SELECT * FROM (/*PROJECT_RECORDS*/) WHERE json_type(r, '$.estats') = 'ARRAY'),
items AS (
    SELECT rec.project_id, g.pos, g.s FROM rec,
        LATERAL (
            SELECT generate_subscripts(from_json(rec.r -> '$.estats', '["JSON"]'), 1) AS pos,
                unnest(from_json(rec.r -> '$.estats', '["JSON"]')) AS s
        ) g
)
SELECT project_id,
    row_number() OVER (PARTITION BY project_id ORDER BY s ->> '$.codi' ASC NULLS FIRST, pos)::INTEGER AS position,
    s ->> '$.codi' AS status_id, s ->> '$.nom' AS status_name, s ->> '$.data' AS data, s ->> '$.descripcio' AS descripcio
FROM items
