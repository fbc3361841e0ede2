WITH inv AS (/*INVOICES*/),
ok AS (
    SELECT *, date_trunc('month', date)::DATE AS dated, date_trunc('month', payment_date)::DATE AS paid_in
    FROM inv WHERE date >= DATE '1900-01-01' AND (NOT paid OR payment_date >= DATE '1900-01-01')
),
months AS (SELECT location_id, dated AS month FROM ok UNION SELECT location_id, paid_in FROM ok WHERE paid),
marked AS (
    SELECT m.location_id, m.month, o.value,
        o.paid AND o.paid_in = m.month AS paid_now,
        o.date <= last_day(m.month) AND (NOT o.paid OR o.payment_date > last_day(m.month)) AS pending,
        date_diff('day', o.date, o.payment_date) AS paid_days, date_diff('day', o.date, last_day(m.month)) AS wait
    FROM months m JOIN ok o USING (location_id)
),
sums AS (
    SELECT location_id, month,
        coalesce(sum(value) FILTER (WHERE paid_now), 0) AS p, coalesce(sum(value * paid_days) FILTER (WHERE paid_now), 0) AS pd,
        coalesce(sum(value) FILTER (WHERE pending), 0) AS w, coalesce(sum(value * wait) FILTER (WHERE pending), 0) AS wd
    FROM marked GROUP BY ALL
)
SELECT location_id, month, p::DECIMAL(18, 2) AS paid_value, CASE WHEN p <> 0 THEN pd::DOUBLE / p::DOUBLE END AS paid_days,
    w::DECIMAL(18, 2) AS pending_value, CASE WHEN w <> 0 THEN wd::DOUBLE / w::DOUBLE END AS pending_days,
    CASE WHEN p + w <> 0 THEN (pd + wd)::DOUBLE / (p + w)::DOUBLE END AS average_days
FROM sums
