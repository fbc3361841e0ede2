WITH annual AS (/*ANNUAL_BUDGET*/)
SELECT organization_id, year, kind, type, code, updated_amount, executed_amount,
    CASE WHEN updated_amount <> 0 THEN (executed_amount::DOUBLE / updated_amount::DOUBLE) END AS execution_rate
FROM annual
WHERE type IN ('custom', 'economic', 'functional') AND updated_amount IS NOT NULL AND executed_amount IS NOT NULL
