-- Activity rows of the declarations in the municipal assessment of town 6291, once per assessment row.
WITH ranked AS (SELECT *, row_number() OVER (PARTITION BY CNPJ, PA ORDER BY id_pgdas DESC) AS rn
                FROM pgdas_estabelecimento),
     scope AS (SELECT * FROM ranked WHERE rn = 1 AND Cod_TOM = '6291'),
     d AS (SELECT DISTINCT * FROM pgdas_declaracao),
     a AS (SELECT d.Pgdasd_ID_Declaracao FROM scope s JOIN d ON d.Pgdasd_ID_Declaracao = s.id_pgdas)
SELECT t.* FROM pgdas_atividade t JOIN a ON t.id_pgdas = a.Pgdasd_ID_Declaracao
