WITH amounts AS (/*LABEL_AMOUNTS*/),
top_groups(name, code) AS (/*TOP_CATEGORIES*/),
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
    FROM amounts WHERE area = 'custom' GROUP BY ALL
),
contrib AS (
    SELECT a.organization_id, a.year, a.phase, a.kind, a.code, a.line_id, t.code AS group_code
    FROM amounts a
    JOIN ledger_rows l ON l.line_id = a.line_id
    LEFT JOIN top_groups t ON t.name = regexp_replace(l.PARCLSFUN_GRP, '^[\s\x0B\x00]+|[\s\x0B\x00]+$', '', 'g')
    WHERE a.area = 'custom' AND length(a.code) = 4
),
parent_planned AS (
    SELECT organization_id, year, phase, kind, code, group_code FROM (
        SELECT *, row_number() OVER (PARTITION BY organization_id, year, phase, kind, code ORDER BY line_id DESC) AS rn
        FROM contrib WHERE phase = 'planned') WHERE rn = 1
),
parent_other AS (
    SELECT organization_id, year, phase, code, group_code FROM (
        SELECT *, row_number() OVER (PARTITION BY organization_id, year, phase, code ORDER BY line_id DESC) AS rn
        FROM contrib WHERE phase <> 'planned') WHERE rn = 1
),
lines AS (
    SELECT t.organization_id, t.year, t.phase, t.kind, 'custom' AS type, t.code,
        CASE WHEN length(t.code) <= 3 THEN 1 WHEN length(t.code) = 4 THEN 2 ELSE 3 END AS level,
        CASE WHEN length(t.code) = 4 THEN (CASE WHEN t.phase = 'planned' THEN pp.group_code ELSE po.group_code END)
             WHEN length(t.code) = 5 THEN substr(t.code, 1, 4) END AS parent_code,
        t.amount, p.population
    FROM totals t
    JOIN phase_pop p ON p.organization_id = t.organization_id AND p.year = t.year AND p.phase = t.phase
    LEFT JOIN parent_planned pp ON pp.organization_id = t.organization_id AND pp.year = t.year
        AND pp.phase = t.phase AND pp.kind = t.kind AND pp.code = t.code
    LEFT JOIN parent_other po ON po.organization_id = t.organization_id AND po.year = t.year
        AND po.phase = t.phase AND po.code = t.code
    WHERE length(t.code) BETWEEN 1 AND 5 AND p.population IS NOT NULL
)
SELECT organization_id, year, phase, kind, type, code, level, parent_code,
    amount::DECIMAL(18, 2) AS amount,
    (sign(CAST(amount * 100 AS HUGEINT)) * ((abs(CAST(amount * 100 AS HUGEINT)) * 2 + population) // (2 * population)))::DECIMAL(18, 0) * 0.01 AS amount_per_inhabitant
FROM lines
