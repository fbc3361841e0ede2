WITH lines AS (
    SELECT organization_id, year, phase, kind, type, code, CAST(NULL AS VARCHAR) AS custom_code,
        CAST(NULL AS VARCHAR) AS functional_code, amount, amount_per_inhabitant FROM (/*CUSTOM_LINES*/)
    UNION ALL
    SELECT organization_id, year, phase, kind, type, code, NULL, NULL, amount, amount_per_inhabitant
    FROM (/*ECONOMIC_LINES*/)
    UNION ALL
    SELECT organization_id, year, phase, kind, type, code, NULL, NULL, amount, amount_per_inhabitant
    FROM (/*FUNCTIONAL_LINES*/)
    UNION ALL
    SELECT organization_id, year, phase, kind, type, code, custom_code, functional_code, amount, amount_per_inhabitant
    FROM (/*CROSS_LINES*/)
)
SELECT organization_id, year, kind, type, code, custom_code, functional_code,
    max(amount) FILTER (WHERE phase = 'planned') AS planned_amount,
    max(amount) FILTER (WHERE phase = 'updated') AS updated_amount,
    max(amount) FILTER (WHERE phase = 'executed') AS executed_amount,
    max(amount_per_inhabitant) FILTER (WHERE phase = 'planned') AS planned_per_inhabitant,
    max(amount_per_inhabitant) FILTER (WHERE phase = 'updated') AS updated_per_inhabitant,
    max(amount_per_inhabitant) FILTER (WHERE phase = 'executed') AS executed_per_inhabitant
FROM lines
GROUP BY organization_id, year, kind, type, code, custom_code, functional_code
