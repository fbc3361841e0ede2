WITH projects AS (
    SELECT n.* FROM plan_nodes n
    JOIN (/*PLAN_PROJECTS*/) p ON p.id_plan = n.id_plan AND p.external_id = n.id
),
items AS (
    SELECT p.id, g.pos, g.c FROM projects p,
        LATERAL (SELECT generate_subscripts(p.l_comentaris, 1) AS pos, unnest(p.l_comentaris) AS c) g
),
dated AS (
    SELECT *,
        CASE WHEN regexp_full_match(c.data, '\s*[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\s*') THEN TRY_CAST(
            regexp_extract(c.data, '/([0-9]{4})', 1) || '-' || lpad(regexp_extract(c.data, '/([0-9]{1,2})/', 1), 2, '0')
            || '-' || lpad(regexp_extract(c.data, '^\s*([0-9]{1,2})/', 1), 2, '0') AS DATE) END AS d
    FROM items
),
rendered AS (
    SELECT id, pos, d,
        '* ' || CASE WHEN d IS NOT NULL THEN day(d)::VARCHAR || '/' || month(d)::VARCHAR || '/' || year(d)::VARCHAR
                     ELSE coalesce(c.data, '') END
        || ': ' || coalesce(c.valor, '') AS line
    FROM dated
)
SELECT p.id AS external_id,
    CASE WHEN len(p.l_comentaris) > 0 THEN
        (SELECT string_agg(r.line, chr(10) ORDER BY r.d IS NULL, r.d, r.pos) FROM rendered r WHERE r.id = p.id) END
        AS custom_field_paragraph_l_comentaris
FROM projects p
