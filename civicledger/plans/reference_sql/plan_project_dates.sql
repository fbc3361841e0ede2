WITH projects AS (
    SELECT n.* FROM plan_nodes n
    JOIN (/*PLAN_PROJECTS*/) p ON p.id_plan = n.id_plan AND p.external_id = n.id
),
picked AS (
    SELECT id, coalesce(len(l_dates) > 0, false) AS has_dates,
        list_filter(l_dates, lambda d: d.literal = 'Data inici prevista')[1].data AS a,
        list_filter(l_dates, lambda d: d.literal = 'Data final prevista')[1].data AS b,
        list_filter(l_dates, lambda d: d.literal = 'Data inici real')[1].data AS c,
        list_filter(l_dates, lambda d: d.literal = 'Data final real')[1].data AS e
    FROM projects
),
parts AS (
    SELECT id, has_dates,
        regexp_extract(a, '^\s*([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\s*$', ['d', 'm', 'y']) AS pa,
        regexp_extract(b, '^\s*([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\s*$', ['d', 'm', 'y']) AS pb,
        regexp_extract(c, '^\s*([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\s*$', ['d', 'm', 'y']) AS pc,
        regexp_extract(e, '^\s*([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\s*$', ['d', 'm', 'y']) AS pe
    FROM picked
)
SELECT id AS external_id, has_dates,
    CASE WHEN has_dates AND pa.y <> '' THEN TRY_CAST(pa.y || '-' || lpad(pa.m, 2, '0') || '-' || lpad(pa.d, 2, '0') AS DATE) END
        AS custom_field_date_data_inici_prevista,
    CASE WHEN has_dates AND pb.y <> '' THEN TRY_CAST(pb.y || '-' || lpad(pb.m, 2, '0') || '-' || lpad(pb.d, 2, '0') AS DATE) END
        AS custom_field_date_data_final_prevista,
    CASE WHEN has_dates AND pc.y <> '' THEN TRY_CAST(pc.y || '-' || lpad(pc.m, 2, '0') || '-' || lpad(pc.d, 2, '0') AS DATE) END
        AS starts_at,
    CASE WHEN has_dates AND pe.y <> '' THEN TRY_CAST(pe.y || '-' || lpad(pe.m, 2, '0') || '-' || lpad(pe.d, 2, '0') AS DATE) END
        AS ends_at
FROM parts
