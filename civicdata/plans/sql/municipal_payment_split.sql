-- Bank payments split over the towns on their slip, per town and month.
WITH l AS (SELECT NumDas, coalesce(cod_munic, '') AS cod_munic, coalesce(sum(CAST(Valor AS DECIMAL(18,2))), 0) AS part
           FROM (SELECT DISTINCT * FROM das_detalhe) GROUP BY 1, 2),
s AS (SELECT NumDas, cod_munic, part, sum(part) OVER (PARTITION BY NumDas) AS total FROM l QUALIFY total <> 0),
p AS (SELECT numero_das, coalesce(TRY_CAST(valor_total_das AS BIGINT), 0) / 100 AS valor,
        CASE WHEN regexp_full_match(data_arrecadacao, '[0-9]{8}')
             THEN strftime(try_strptime(data_arrecadacao, '%Y%m%d'), '%Y-%m') END AS mes FROM das_pagamento)
SELECT cod_munic, mes, count(DISTINCT numero_das) AS guias,
  sum(valor * coalesce(CAST(part AS DOUBLE) / CAST(total AS DOUBLE), 1)) AS valor
FROM p LEFT JOIN s ON numero_das = NumDas GROUP BY 1, 2
