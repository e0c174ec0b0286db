-- Declaration columns once per establishment whose latest filing of the period lies in town 6291.
WITH ranked AS (SELECT *, row_number() OVER (PARTITION BY CNPJ, PA ORDER BY id_pgdas DESC) AS rn
                FROM pgdas_estabelecimento),
     scope AS (SELECT * FROM ranked WHERE rn = 1 AND Cod_TOM = '6291'),
     d AS (SELECT DISTINCT * FROM pgdas_declaracao)
SELECT d.* FROM scope s JOIN d ON d.Pgdasd_ID_Declaracao = s.id_pgdas
