-- Payments of known slips made after the due date, with the delay in days.
WITH g AS (SELECT DISTINCT NumDas, CAST(make_timestamp(CAST(floor(Dtvenc / 86400000000000) AS BIGINT) * 86400000000) AS DATE) AS vencimento
           FROM das_guia),
     p AS (SELECT numero_das,
                  CASE WHEN regexp_full_match(data_arrecadacao, '[0-9]{8}')
                       THEN CAST(try_strptime(data_arrecadacao, '%Y%m%d') AS DATE) END AS data_arrecadacao,
                  CAST(TRY_CAST(valor_total_das AS DECIMAL(18,0)) / 100 AS DECIMAL(18,2)) AS valor,
                  codigo_banco, numero_daf607
           FROM das_pagamento)
SELECT p.numero_das, p.data_arrecadacao, g.vencimento, CAST(p.data_arrecadacao - g.vencimento AS INTEGER) AS dias_atraso,
       p.valor, p.codigo_banco, p.numero_daf607
FROM p JOIN g ON p.numero_das = g.NumDas
WHERE p.data_arrecadacao > g.vencimento
