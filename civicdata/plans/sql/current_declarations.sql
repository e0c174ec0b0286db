-- Current declarations of companies with an establishment in town 6291, once per id.
WITH cur AS (SELECT max(Pgdasd_ID_Declaracao) AS id FROM pgdas_declaracao
             GROUP BY substr(Cnpjmatriz, 1, 8), PA),
     loc AS (SELECT DISTINCT id_pgdas AS id FROM pgdas_estabelecimento WHERE Cod_TOM = '6291')
SELECT DISTINCT d.*
FROM pgdas_declaracao d
WHERE d.Pgdasd_ID_Declaracao IN (SELECT id FROM cur) AND d.Pgdasd_ID_Declaracao IN (SELECT id FROM loc)
