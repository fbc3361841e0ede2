WITH dated AS (
    SELECT i.organization_id, i.ESTAT_FRA, i.IMPORT, d.date
    FROM invoice_rows i JOIN (/*INVOICE_DATES*/) d USING (row_id)
),
status AS (
    SELECT organization_id,
        CASE WHEN date IS NULL THEN 'bad_date'
             WHEN ESTAT_FRA IN ('Abonament compensat', 'Proposta pagament', 'Retornada a proveïdor') THEN 'skipped_state'
             WHEN ESTAT_FRA IS NULL OR IMPORT IS NULL THEN 'rejected'
             ELSE 'ok' END AS s
    FROM dated
)
SELECT organization_id, count(*) AS rows_read,
    count(*) FILTER (WHERE s = 'ok') AS transformed,
    count(*) FILTER (WHERE s = 'bad_date') AS skipped_date,
    count(*) FILTER (WHERE s = 'skipped_state') AS skipped_state,
    count(*) FILTER (WHERE s = 'rejected') AS rejected
FROM status GROUP BY organization_id
