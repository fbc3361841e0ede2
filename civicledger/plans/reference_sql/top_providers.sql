WITH inv AS (/*INVOICES*/),
summary AS (
    SELECT location_id, provider_id, year(date) AS year, count(*) AS invoices, sum(value)::DECIMAL(18, 2) AS total_value
    FROM inv WHERE provider_id IS NOT NULL GROUP BY ALL
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY location_id, year ORDER BY total_value DESC, provider_id COLLATE "binary" ASC) AS rank
    FROM summary
)
SELECT location_id, year, rank, provider_id, invoices, total_value FROM ranked WHERE rank <= 10
