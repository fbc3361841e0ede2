WITH inv AS (/*INVOICES*/)
SELECT location_id, provider_id, year(date) AS year,
    count(*) AS invoices, sum(value)::DECIMAL(18, 2) AS total_value,
    coalesce(sum(value) FILTER (WHERE paid), 0)::DECIMAL(18, 2) AS paid_value,
    min(date) AS first_date, max(date) AS last_date
FROM inv GROUP BY location_id, provider_id, year(date)
