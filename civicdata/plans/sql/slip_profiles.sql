-- Slip profile rows of current declarations with an establishment in town 6291.
WITH cur AS (SELECT max(Pgdasd_ID_Declaracao) AS id FROM pgdas_declaracao
             GROUP BY substr(Cnpjmatriz, 1, 8), PA),
     loc AS (SELECT DISTINCT id_pgdas AS id FROM pgdas_estabelecimento WHERE Cod_TOM = '6291')
SELECT p.*
FROM pgdas_perfil_das p
WHERE p.id_pgdas IN (SELECT id FROM cur) AND p.id_pgdas IN (SELECT id FROM loc)
