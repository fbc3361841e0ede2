WITH lines AS (/*ECONOMIC_LINES*/),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY year, phase, kind, code ORDER BY amount_per_inhabitant DESC, organization_id ASC) AS rank
    FROM lines WHERE level = 1
)
SELECT year, phase, kind, code, rank, organization_id, amount_per_inhabitant, amount
FROM ranked WHERE rank <= 10
