WITH lines AS (
    -- Only commas and double quotes matter here; casting bytes to text escapes the quote as \x22.
    SELECT DISTINCT file_name, line_no, replace(CAST(raw AS VARCHAR), '\x22', '"') AS text FROM landed_lines
),
parsed AS (
    SELECT file_name, line_no, text,
        regexp_full_match(text, '("([^"]|"")*"|[^",]*)(,("([^"]|"")*"|[^",]*))*') AS ok,
        regexp_replace(text, '"([^"]|"")*"', 'q', 'g') AS unquoted
    FROM lines
),
counted AS (
    SELECT *, CASE WHEN ok THEN (length(unquoted) - length(replace(unquoted, ',', '')) + 1)::INTEGER END AS n
    FROM parsed
),
headers AS (
    SELECT file_name, n AS expected, ok,
        string_split(regexp_replace(text, '"([^"]|"")*"', 'q', 'g'), ',') AS names
    FROM counted WHERE line_no = 1
)
SELECT c.file_name, c.line_no, 'quote' AS reason, CAST(NULL AS INTEGER) AS fields, h.expected
FROM counted c LEFT JOIN headers h USING (file_name)
WHERE c.line_no >= 2 AND NOT c.ok
UNION ALL
SELECT c.file_name, c.line_no, 'field_count', c.n, h.expected
FROM counted c LEFT JOIN headers h USING (file_name)
WHERE c.line_no >= 2 AND c.ok AND c.n IS DISTINCT FROM h.expected
UNION ALL
SELECT file_name, 1, 'header', expected, expected FROM headers
WHERE ok AND (len(list_filter(names, lambda x: trim(x) = '')) > 0 OR len(list_distinct(names)) <> len(names))
UNION ALL
SELECT file_name, 1, 'header', NULL, NULL FROM headers WHERE NOT ok
