WITH projects AS (
    SELECT n.* FROM plan_nodes n
    JOIN (/*PLAN_PROJECTS*/) p ON p.id_plan = n.id_plan AND p.external_id = n.id
),
quarters(literal, label) AS (VALUES
    ('1er Trimestre', '1 Trim'), ('2on Trimestre', '2 Trim'), ('3er Trimestre', '3 Trim'), ('4rt Trimestre', '4 Trim')),
states(estat, label) AS (VALUES
    ('EVOLUCIONA', 'Evoluciona adequadament'), ('SENSE', 'Sense informació'),
    ('RETARD', 'Retard/Dificultats'), ('DIFICULTATS', 'Greus dificultats')),
items AS (
    SELECT p.id, g.pos, g.q FROM projects p,
        LATERAL (SELECT generate_subscripts(p.l_trimestres, 1) AS pos, unnest(p.l_trimestres) AS q) g
),
rendered AS (
    SELECT i.id, i.pos,
        '* ' || coalesce(qu.label, '') || ': ' || coalesce(st.label, '') || ' / ' || coalesce(i.q.valor, '') || '%' AS line
    FROM items i
    LEFT JOIN quarters qu ON qu.literal = i.q.literal
    LEFT JOIN states st ON st.estat = i.q.estat
)
SELECT p.id AS external_id,
    CASE WHEN len(p.l_trimestres) > 0 THEN
        (SELECT string_agg(r.line, chr(10) ORDER BY r.pos) FROM rendered r WHERE r.id = p.id) END
        AS custom_field_paragraph_l_trimestres
FROM projects p
