WITH annual AS (/*ANNUAL_BUDGET*/)
SELECT 'totals' AS report, organization_id, year, phase, kind, NULL AS type, NULL AS code, NULL AS custom_code,
    NULL AS functional_code, total_amount AS amount, NULL AS previous_amount
FROM (/*BUDGET_TOTALS*/)
UNION ALL
SELECT 'bubbles', organization_id, year, phase, kind, type, code, NULL, NULL, amount, previous_amount
FROM (/*BUDGET_BUBBLES*/)
UNION ALL
SELECT 'annual', organization_id, year, p.phase, kind, type, code, custom_code, functional_code,
    CASE p.phase WHEN 'planned' THEN planned_amount WHEN 'updated' THEN updated_amount ELSE executed_amount END AS shown, NULL
FROM annual CROSS JOIN (VALUES ('planned'), ('updated'), ('executed')) p(phase)
WHERE shown IS NOT NULL
