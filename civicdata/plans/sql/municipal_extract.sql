-- Establishments whose latest filing of the period (ranked over all towns) lies in town 6291.
SELECT id_pgdas, CNPJ, PA, Uf, Cod_TOM
FROM (SELECT *, row_number() OVER (PARTITION BY CNPJ, PA ORDER BY id_pgdas DESC) AS rn
      FROM pgdas_estabelecimento)
WHERE rn = 1 AND Cod_TOM = '6291'
