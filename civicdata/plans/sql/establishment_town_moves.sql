-- Establishments whose latest filing of a period names another town than its earliest filing.
WITH d AS (SELECT DISTINCT * FROM pgdas_estabelecimento),
     x AS (SELECT CNPJ, PA, min(id_pgdas) AS id_anterior, arg_min(Cod_TOM, id_pgdas) AS cod_tom_anterior,
                  max(id_pgdas) AS id_atual, arg_max(Cod_TOM, id_pgdas) AS cod_tom_atual
           FROM d GROUP BY CNPJ, PA)
SELECT * FROM x WHERE cod_tom_anterior IS DISTINCT FROM cod_tom_atual
