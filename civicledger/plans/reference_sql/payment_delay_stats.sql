WITH inv AS (/*INVOICES*/),
paid AS (
    SELECT location_id, year(date) AS year, date_diff('day', date, payment_date) AS delay
    FROM inv WHERE paid AND payment_date IS NOT NULL
),
ordered AS (
    SELECT *, row_number() OVER (PARTITION BY location_id, year ORDER BY delay) AS pos,
        count(*) OVER (PARTITION BY location_id, year) AS n
    FROM paid
)
SELECT location_id, year, count(*) AS paid_invoices, avg(delay)::DOUBLE AS mean_days,
    min(delay) FILTER (WHERE pos * 2 >= n)::INTEGER AS median_days,
    max(delay)::INTEGER AS max_days, count(*) FILTER (WHERE delay < 0) AS negative
FROM ordered GROUP BY location_id, year
