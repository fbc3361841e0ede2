WITH months(token, m) AS (VALUES
    ('GEN.', 1), ('FEBR.', 2), ('MARÇ', 3), ('ABR.', 4), ('MAIG', 5), ('JUNY', 6),
    ('JUL.', 7), ('AG.', 8), ('SET.', 9), ('OCT.', 10), ('NOV.', 11), ('DES.', 12),
    ('JAN', 1), ('FEB', 2), ('MAR', 3), ('APR', 4), ('MAY', 5), ('JUN', 6),
    ('JUL', 7), ('AUG', 8), ('SEP', 9), ('OCT', 10), ('NOV', 11), ('DEC', 12)),
parts AS (
    SELECT row_id,
        string_split(DATA_FRA, '-') AS f, string_split(DATA_PAGAMENT, '-') AS p
    FROM invoice_rows
),
pieces AS (
    SELECT row_id,
        CASE WHEN len(f) >= 3 THEN coalesce(TRY_CAST(NULLIF(regexp_extract(f[1], '^[0-9]+'), '') AS BIGINT), 0) END AS fd,
        regexp_replace(f[2], '^[\s\x0B\x00]+|[\s\x0B\x00]+$', '', 'g') AS fm,
        CASE WHEN len(f) >= 3 THEN coalesce(TRY_CAST(NULLIF(regexp_extract(f[3], '^[0-9]+'), '') AS BIGINT), 0) END AS fy,
        CASE WHEN len(p) >= 3 THEN coalesce(TRY_CAST(NULLIF(regexp_extract(p[1], '^[0-9]+'), '') AS BIGINT), 0) END AS pd,
        regexp_replace(p[2], '^[\s\x0B\x00]+|[\s\x0B\x00]+$', '', 'g') AS pm,
        CASE WHEN len(p) >= 3 THEN coalesce(TRY_CAST(NULLIF(regexp_extract(p[3], '^[0-9]+'), '') AS BIGINT), 0) END AS py
    FROM parts
)
SELECT x.row_id,
    CASE WHEN x.fy BETWEEN 1 AND 9999 AND x.fd BETWEEN 1 AND 31
         THEN TRY_CAST(printf('%04d-%02d-%02d', x.fy, mf.m, x.fd) AS DATE) END AS date,
    CASE WHEN x.py BETWEEN 1 AND 9999 AND x.pd BETWEEN 1 AND 31
         THEN TRY_CAST(printf('%04d-%02d-%02d', x.py, mp.m, x.pd) AS DATE) END AS payment_date
FROM pieces x
LEFT JOIN months mf ON mf.token = x.fm
LEFT JOIN months mp ON mp.token = x.pm
