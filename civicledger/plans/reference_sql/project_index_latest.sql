SELECT id, index_pos, codi, element, "import", tipus, tipus_projecte, nom_servei_gestor FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY index_pos DESC) AS rn FROM project_index
) WHERE rn = 1
