WITH inv AS (
    SELECT location_id, value, nullif(provider_name, '') AS name, upper(nullif(provider_name, '')) AS upper_name,
        upper(nullif(provider_id, '')) AS own_id
    FROM (/*INVOICES*/)
),
owners AS (
    SELECT upper_name, min(own_id) AS owner_id FROM inv WHERE upper_name IS NOT NULL
    GROUP BY upper_name HAVING count(DISTINCT own_id) = 1
),
filled AS (
    SELECT i.*, coalesce(i.own_id, o.owner_id) AS tax_id,
        CASE WHEN coalesce(i.own_id, o.owner_id) IS NULL THEN i.upper_name END AS unidentified
    FROM inv i LEFT JOIN owners o USING (upper_name)
),
spellings AS (
    SELECT tax_id, unidentified, name, row_number() OVER (
        PARTITION BY tax_id, unidentified ORDER BY count(*) DESC, name COLLATE "binary") AS place
    FROM filled WHERE name IS NOT NULL GROUP BY tax_id, unidentified, name
)
SELECT f.tax_id, max(s.name) AS name, count(DISTINCT f.upper_name) AS names,
    count(DISTINCT f.location_id) AS organizations, count(*) AS invoices,
    count(*) FILTER (WHERE f.own_id IS NULL AND f.tax_id IS NOT NULL) AS filled_invoices,
    sum(f.value)::DECIMAL(18, 2) AS total_value
FROM filled f
LEFT JOIN spellings s ON s.place = 1 AND s.tax_id IS NOT DISTINCT FROM f.tax_id
    AND s.unidentified IS NOT DISTINCT FROM f.unidentified
GROUP BY f.tax_id, f.unidentified
