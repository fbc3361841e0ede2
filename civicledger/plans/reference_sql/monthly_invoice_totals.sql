WITH inv AS (/*INVOICES*/)
SELECT location_id, date_trunc('month', date)::DATE AS month,
    count(*) AS invoices, sum(value)::DECIMAL(18, 2) AS total_value,
    count(*) FILTER (WHERE paid) AS paid_invoices,
    coalesce(sum(value) FILTER (WHERE paid), 0)::DECIMAL(18, 2) AS paid_value
FROM inv GROUP BY ALL
