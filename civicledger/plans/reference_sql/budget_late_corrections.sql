SELECT organization_id, year, phase, kind, type, code, custom_code, functional_code, level, parent_code, amount,
    amount_per_inhabitant
FROM (/*STORED_LINES*/)
