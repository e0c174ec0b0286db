-- Payment summary of every slip number with payments.
WITH p AS (SELECT numero_das,
                  CASE WHEN regexp_full_match(data_arrecadacao, '[0-9]{8}')
                       THEN CAST(try_strptime(data_arrecadacao, '%Y%m%d') AS DATE) END AS dt,
                  TRY_CAST(valor_total_das AS BIGINT) AS v
           FROM das_pagamento)
SELECT numero_das, min(dt) AS DT_PRIMEIRO_PAG, max(dt) AS DT_ULTIMO_PAG, count(dt) AS QNT_PAG,
       'S' AS PAGO, CAST(sum(v) AS BIGINT) AS valor_total_pago
FROM p GROUP BY numero_das
