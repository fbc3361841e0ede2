WITH rec AS (SELECT * FROM (/*PROJECT_RECORDS*/)),
keymap(source_key, uid, ord) AS (/*KEY_MAP*/),
first_key AS (SELECT uid, arg_min(source_key, ord) AS source_key FROM keymap GROUP BY uid),
fields AS (
    SELECT m.uid, f.source_key FROM field_metadata m JOIN first_key f USING (uid) WHERE m.field_type = 'date'
),
raws AS (
    SELECT rec.project_id, f.uid, rec.r ->> ('$.' || f.source_key) AS raw FROM rec CROSS JOIN fields f
),
parsed AS (
    SELECT *,
        coalesce(
            CASE WHEN regexp_full_match(raw, '\s*[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\s*') THEN TRY_CAST(
                regexp_extract(raw, '([0-9]{4})-', 1) || '-' || lpad(regexp_extract(raw, '-([0-9]{1,2})-', 1), 2, '0')
                || '-' || lpad(regexp_extract(raw, '-([0-9]{1,2})\s*$', 1), 2, '0') AS DATE) END,
            CASE WHEN regexp_full_match(raw, '\s*[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\s*') THEN TRY_CAST(
                regexp_extract(raw, '/([0-9]{4})', 1) || '-' || lpad(regexp_extract(raw, '/([0-9]{1,2})/', 1), 2, '0')
                || '-' || lpad(regexp_extract(raw, '^\s*([0-9]{1,2})/', 1), 2, '0') AS DATE) END,
            CASE WHEN regexp_full_match(raw, '\s*[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}\s*') THEN TRY_CAST(
                regexp_extract(raw, '-([0-9]{4})', 1) || '-' || lpad(regexp_extract(raw, '-([0-9]{1,2})-', 1), 2, '0')
                || '-' || lpad(regexp_extract(raw, '^\s*([0-9]{1,2})-', 1), 2, '0') AS DATE) END
        ) AS d
    FROM raws
)
SELECT project_id, uid, raw,
    CASE WHEN raw IS NULL OR regexp_full_match(raw, '[\s\x0B\x00]*') THEN NULL ELSE d END AS date,
    CASE WHEN raw IS NULL OR regexp_full_match(raw, '[\s\x0B\x00]*') THEN 'blank'
         WHEN d IS NOT NULL THEN 'ok' ELSE 'invalid' END AS status
FROM parsed
