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
    SELECT organization_id, year, phase, kind, area, code, chapter, sum(amount) AS amount
    FROM amounts WHERE phase = 'planned' AND area IN ('custom', 'functional') GROUP BY ALL
),
lines AS (
    SELECT t.*, p.population FROM totals t
    JOIN phase_pop p ON p.organization_id = t.organization_id AND p.year = t.year AND p.phase = t.phase
    WHERE p.population IS NOT NULL
)
SELECT organization_id, year, phase, kind, 'economic-' || area AS type, chapter AS code,
    CASE WHEN area = 'custom' THEN code END AS custom_code,
    CASE WHEN area = 'functional' THEN code END AS functional_code,
    1 AS level, CAST(NULL AS VARCHAR) AS parent_code,
    amount::DECIMAL(18, 2) AS amount,
    (sign(CAST(amount * 100 AS HUGEINT)) * ((abs(CAST(amount * 100 AS HUGEINT)) * 2 + population) // (2 * population)))::DECIMAL(18, 0) * 0.01 AS amount_per_inhabitant
FROM lines
