-- Establishment row of the latest filing per establishment and period.
SELECT id_pgdas, CNPJ, PA, Uf, Cod_TOM
FROM (SELECT *, row_number() OVER (PARTITION BY CNPJ, PA ORDER BY id_pgdas DESC) AS rn
      FROM pgdas_estabelecimento)
WHERE rn = 1
