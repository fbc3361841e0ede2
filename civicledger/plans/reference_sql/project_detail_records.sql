SELECT project_id, file_name, r ->> '$.codi' AS record_codi, list_sort(json_keys(r)) AS record_keys,
    (coalesce(json_array_length(r, '$.imagen_principal'), 0) + coalesce(json_array_length(r, '$.imagenes_i_documents'), 0)
     + coalesce(json_array_length(r, '$.imagenes'), 0) + coalesce(json_array_length(r, '$.documents'), 0))::INTEGER
        AS attachments
FROM (/*PROJECT_RECORDS*/)
