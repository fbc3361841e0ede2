WITH lines AS (/*STORED_LINES*/),
totals AS (
    SELECT organization_id, year, phase, kind,
        sum(amount) FILTER (WHERE type = 'economic') AS e, sum(amount) FILTER (WHERE type = 'functional') AS f,
        sum(amount) FILTER (WHERE type = 'custom') AS c
    FROM lines WHERE level = 1 AND type IN ('economic', 'functional', 'custom') GROUP BY ALL
)
SELECT organization_id, year, phase, kind, e::DECIMAL(18, 2) AS economic_amount, f::DECIMAL(18, 2) AS functional_amount,
    c::DECIMAL(18, 2) AS custom_amount, (e - f)::DECIMAL(18, 2) AS functional_gap, (e - c)::DECIMAL(18, 2) AS custom_gap
FROM totals
