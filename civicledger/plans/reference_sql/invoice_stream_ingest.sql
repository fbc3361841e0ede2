SELECT row_id, location_id, province_id, autonomous_region_id, value, date, provider_id, provider_name, payment_date,
    paid, subject, freelance, CAST(NULL AS VARCHAR) AS economic_budget_line_code,
    CAST(NULL AS VARCHAR) AS functional_budget_line_code
FROM (/*INVOICES*/)
