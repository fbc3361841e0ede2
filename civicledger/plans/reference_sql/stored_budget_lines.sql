WITH lines AS (
    SELECT organization_id, year, phase, kind, type, code, level, parent_code, CAST(NULL AS VARCHAR) AS custom_code,
        CAST(NULL AS VARCHAR) AS functional_code, amount, amount_per_inhabitant FROM (/*CUSTOM_LINES*/)
    UNION ALL
    SELECT organization_id, year, phase, kind, type, code, level, parent_code, NULL, NULL, amount, amount_per_inhabitant
    FROM (/*ECONOMIC_LINES*/)
    UNION ALL
    SELECT organization_id, year, phase, kind, type, code, level, parent_code, NULL, NULL, amount, amount_per_inhabitant
    FROM (/*FUNCTIONAL_LINES*/)
    UNION ALL
    SELECT organization_id, year, phase, kind, type, code, level, parent_code, custom_code, functional_code, amount,
        amount_per_inhabitant
    FROM (/*CROSS_LINES*/)
),
pop AS (SELECT organization_id, year, max(population) AS population FROM population GROUP BY ALL)
SELECT l.organization_id, pl.ine_code, pl.province_id, pl.autonomy_id, l.year,
    CASE WHEN l.phase = 'planned' THEN coalesce(p0.population, p1.population) ELSE p0.population END AS population,
    l.phase, l.kind, l.type, l.code, l.level, l.parent_code, l.custom_code, l.functional_code, l.amount,
    l.amount_per_inhabitant
FROM lines l
LEFT JOIN places pl ON pl.organization_id = l.organization_id
LEFT JOIN pop p0 ON p0.organization_id = l.organization_id AND p0.year = l.year
LEFT JOIN pop p1 ON p1.organization_id = l.organization_id AND p1.year = l.year - 1
