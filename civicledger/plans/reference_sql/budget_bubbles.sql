WITH lines AS (
    SELECT organization_id, year, phase, kind, type, code, amount FROM (/*CUSTOM_LINES*/) WHERE level = 2
    UNION ALL
    SELECT organization_id, year, phase, kind, type, code, amount FROM (/*ECONOMIC_LINES*/) WHERE level = 2
    UNION ALL
    SELECT organization_id, year, phase, kind, type, code, amount FROM (/*FUNCTIONAL_LINES*/) WHERE level = 2
)
SELECT l.organization_id, l.phase, l.kind, l.type, l.code, l.year, l.amount, p.amount AS previous_amount,
    (l.amount - p.amount)::DECIMAL(18, 2) AS change,
    CASE WHEN p.amount <> 0 THEN ((l.amount - p.amount)::DOUBLE / p.amount::DOUBLE) END AS change_ratio
FROM lines l
LEFT JOIN lines p ON p.organization_id = l.organization_id AND p.phase = l.phase AND p.kind = l.kind
    AND p.type = l.type AND p.code = l.code AND p.year = l.year - 1
