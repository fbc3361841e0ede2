SELECT min(row_id) AS first_row_id, organization_id, count(*) AS copies, list_sort(list(row_id)) AS row_ids
FROM invoice_rows
GROUP BY organization_id, DATA_FRA, DATA_PAGAMENT, ESTAT_FRA, IMPORT, NIF_PROV, NOM_PROV, CONCEPTE_FRA
HAVING count(*) >= 2
