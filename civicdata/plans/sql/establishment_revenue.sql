-- Activity rows of current declarations, once per distinct establishment of the declaration in town 6291.
WITH cur AS (SELECT max(Pgdasd_ID_Declaracao) AS id FROM pgdas_declaracao
             GROUP BY substr(Cnpjmatriz, 1, 8), PA),
     loc AS (SELECT DISTINCT id_pgdas, CNPJ FROM pgdas_estabelecimento WHERE Cod_TOM = '6291')
SELECT a.*
FROM pgdas_atividade a
JOIN loc ON loc.id_pgdas = a.id_pgdas
WHERE a.id_pgdas IN (SELECT id FROM cur)
