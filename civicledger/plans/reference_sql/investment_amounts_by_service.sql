WITH latest AS (/*INDEX_LATEST*/)
SELECT nom_servei_gestor, tipus, count(*) AS projects, count("import") AS with_amount,
    sum("import")::DOUBLE AS total_import
FROM latest GROUP BY nom_servei_gestor, tipus
