-- Size of every town's tax reports.
WITH towns AS (SELECT DISTINCT Cod_TOM, TRY_CAST(Cod_TOM AS BIGINT) AS code FROM pgdas_estabelecimento WHERE Cod_TOM IS NOT NULL),
e AS (SELECT Cod_TOM, count(*) AS n FROM (SELECT CNPJ, PA, arg_max(Cod_TOM, id_pgdas) AS Cod_TOM FROM pgdas_estabelecimento GROUP BY 1, 2) GROUP BY 1),
cur AS (SELECT DISTINCT Cod_TOM, id_pgdas FROM pgdas_estabelecimento WHERE id_pgdas IN
        (SELECT max(Pgdasd_ID_Declaracao) FROM pgdas_declaracao GROUP BY substr(Cnpjmatriz, 1, 8), PA)),
d AS (SELECT Cod_TOM, count(*) AS n FROM cur GROUP BY 1),
r AS (SELECT TRY_CAST(p.Cod_TOM AS BIGINT) AS code, count(DISTINCT (f.CNPJ, f.PA)) AS n
      FROM pgdas_faixa f JOIN pgdas_estabelecimento p USING (id_pgdas)
      WHERE f.registro = '03110' AND f.Cod_TOM = '' AND TRY_CAST(f.ISS AS BIGINT) = 11 GROUP BY 1),
g AS (SELECT TRY_CAST(cod_munic AS BIGINT) AS code, count(DISTINCT NumDas) AS n
      FROM das_detalhe WHERE NumDas IN (SELECT NumDas FROM das_guia) GROUP BY 1),
p AS (SELECT Cod_TOM, count(DISTINCT num_guia) AS n FROM cur JOIN pgdas_perfil_das USING (id_pgdas)
      WHERE num_guia IN (SELECT numero_das FROM das_pagamento) GROUP BY 1)
SELECT towns.Cod_TOM, coalesce(e.n, 0) AS estabelecimentos, coalesce(d.n, 0) AS declaracoes, coalesce(r.n, 0) AS retidas,
  coalesce(g.n, 0) AS guias, coalesce(p.n, 0) AS guias_pagas
FROM towns LEFT JOIN e ON e.Cod_TOM = towns.Cod_TOM LEFT JOIN d ON d.Cod_TOM = towns.Cod_TOM LEFT JOIN r ON r.code = towns.code
LEFT JOIN g ON g.code = towns.code LEFT JOIN p ON p.Cod_TOM = towns.Cod_TOM
