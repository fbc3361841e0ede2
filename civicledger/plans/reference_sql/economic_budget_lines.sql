WITH amounts AS (/*LABEL_AMOUNTS*/),
pop AS (
    SELECT organization_id, year, max(population) AS population FROM population GROUP BY ALL
),
org_years AS (SELECT DISTINCT organization_id, year FROM amounts),
phase_pop AS (
    SELECT o.organization_id, o.year, ph.phase,
        CASE WHEN ph.phase = 'planned' THEN coalesce(p0.population, p1.population) ELSE p0.population END AS population
    FROM org_years o
    CROSS JOIN (VALUES ('planned'), ('executed'), ('updated')) ph(phase)
    LEFT JOIN pop p0 ON p0.organization_id = o.organization_id AND p0.year = o.year
    LEFT JOIN pop p1 ON p1.organization_id = o.organization_id AND p1.year = o.year - 1
),
totals AS (
    SELECT organization_id, year, phase, kind, code, sum(amount) AS amount
    FROM amounts WHERE area = 'economic'  GROUP BY ALL
),
candidates AS (
    SELECT *, CASE WHEN length(code) <= 1 THEN '' ELSE substr(code, 1, length(code) - 1) END AS parent_code
    FROM totals WHERE length(code) <= 3 AND amount <> 0
),
kept AS (
    SELECT c.* FROM candidates c
    WHERE EXISTS (
        SELECT 1 FROM totals s
        WHERE s.organization_id = c.organization_id AND s.year = c.year AND s.phase = c.phase AND s.kind = c.kind
          AND s.code <> c.code AND s.code <> c.parent_code AND starts_with(s.code, c.parent_code))
),
lines AS (
    SELECT k.*, p.population FROM kept k
    JOIN phase_pop p ON p.organization_id = k.organization_id AND p.year = k.year AND p.phase = k.phase
    WHERE p.population IS NOT NULL
)
SELECT organization_id, year, phase, kind, 'economic' AS type, code, length(code) AS level, parent_code,
    amount::DECIMAL(18, 2) AS amount,
    (sign(CAST(amount * 100 AS HUGEINT)) * ((abs(CAST(amount * 100 AS HUGEINT)) * 2 + population) // (2 * population)))::DECIMAL(18, 0) * 0.01 AS amount_per_inhabitant
FROM lines
