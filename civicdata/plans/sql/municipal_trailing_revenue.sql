-- Revenue of the twelve months before each declaration that is the latest filing of an establishment in the town.
WITH filed AS (
  SELECT DISTINCT Pgdasd_ID_Declaracao AS id_pgdas, left(Cnpjmatriz, 8) AS root, PA, Rpa,
         CAST(left(PA, 4) AS INT) * 12 + CAST(substr(PA, 5, 2) AS INT) AS month
  FROM pgdas_declaracao WHERE regexp_full_match(PA, '[0-9]{4}(0[1-9]|1[0-2])')),
current AS (SELECT * FROM filed QUALIFY row_number() OVER (PARTITION BY root, PA ORDER BY id_pgdas DESC) = 1),
records AS (
  SELECT f.id_pgdas, f.PA, coalesce(sum(c.Rpa), 0) AS rbt12
  FROM filed f LEFT JOIN current c ON c.root = f.root AND c.month BETWEEN f.month - 12 AND f.month - 1 GROUP BY 1, 2),
latest AS (
  SELECT CNPJ, PA, id_pgdas, Cod_TOM FROM pgdas_estabelecimento
  QUALIFY row_number() OVER (PARTITION BY CNPJ, PA ORDER BY id_pgdas DESC) = 1)
SELECT r.id_pgdas, r.PA, CAST(r.rbt12 AS DOUBLE) AS rbt12 FROM latest l JOIN records r USING (id_pgdas) WHERE l.Cod_TOM = '6291'
