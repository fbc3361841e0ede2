WITH lines AS (/*ECONOMIC_LINES*/),
pop AS (SELECT organization_id, year, max(population) AS population FROM population GROUP BY ALL),
used AS (
    SELECT l.*, CASE WHEN l.phase = 'planned' THEN coalesce(p0.population, p1.population) ELSE p0.population END AS population
    FROM lines l
    LEFT JOIN pop p0 ON p0.organization_id = l.organization_id AND p0.year = l.year
    LEFT JOIN pop p1 ON p1.organization_id = l.organization_id AND p1.year = l.year - 1
    WHERE l.level = 1
),
totals AS (
    SELECT organization_id, year, phase, kind, sum(amount) AS total_amount, max(population) AS population,
        count(*) AS lines
    FROM used GROUP BY ALL
)
SELECT organization_id, year, phase, kind, total_amount::DECIMAL(18, 2) AS total_amount, population,
    (sign(CAST(total_amount * 100 AS HUGEINT)) * ((abs(CAST(total_amount * 100 AS HUGEINT)) * 2 + population)
        // (2 * population)))::DECIMAL(18, 0) * 0.01 AS total_per_inhabitant,
    lines
FROM totals
