WITH rows AS (
    SELECT i.row_id, i.organization_id, i.DATA_FRA, i.ESTAT_FRA, i.IMPORT, d.date, d.payment_date,
        CASE WHEN d.date IS NULL THEN 'bad_date'
             WHEN i.ESTAT_FRA IN ('Abonament compensat', 'Proposta pagament', 'Retornada a proveïdor') THEN 'skipped_state'
             WHEN i.ESTAT_FRA IS NULL OR i.IMPORT IS NULL THEN 'rejected'
             ELSE 'ok' END AS status
    FROM invoice_rows i JOIN (/*INVOICE_DATES*/) d USING (row_id)
),
reasons AS (
    SELECT *, 'bad_date' AS reason FROM rows WHERE status = 'bad_date'
    UNION ALL SELECT *, 'skipped_state' FROM rows WHERE status = 'skipped_state'
    UNION ALL SELECT *, 'null_state' FROM rows WHERE status = 'rejected' AND ESTAT_FRA IS NULL
    UNION ALL SELECT *, 'null_amount' FROM rows WHERE status = 'rejected' AND IMPORT IS NULL
    UNION ALL SELECT *, 'early_year' FROM rows
        WHERE status = 'ok' AND (coalesce(year(date) < 1900, false) OR coalesce(year(payment_date) < 1900, false))
    UNION ALL SELECT *, 'partial_amount' FROM rows
        WHERE status = 'ok' AND NOT regexp_full_match(replace(IMPORT, ',', '.'), '[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)')
)
SELECT row_id, reason, organization_id, DATA_FRA, ESTAT_FRA, IMPORT FROM reasons
