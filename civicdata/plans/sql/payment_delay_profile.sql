-- Payment punctuality per month of the due date, dated payments of known slips.
WITH g AS (SELECT DISTINCT NumDas, CAST(make_timestamp(CAST(floor(Dtvenc / 86400000000000) AS BIGINT) * 86400000000) AS DATE) AS vencimento
           FROM das_guia),
     p AS (SELECT numero_das,
                  CASE WHEN regexp_full_match(data_arrecadacao, '[0-9]{8}')
                       THEN CAST(try_strptime(data_arrecadacao, '%Y%m%d') AS DATE) END AS pago_em
           FROM das_pagamento),
     d AS (SELECT strftime(g.vencimento, '%Y-%m') AS mes_vencimento, CAST(p.pago_em - g.vencimento AS INTEGER) AS atraso
           FROM p JOIN g ON p.numero_das = g.NumDas WHERE p.pago_em IS NOT NULL)
SELECT mes_vencimento, count(*) AS pagamentos, count(*) FILTER (WHERE atraso <= 0) AS em_dia,
       count(*) FILTER (WHERE atraso > 0) AS atrasados, avg(atraso) FILTER (WHERE atraso > 0) AS atraso_medio,
       max(atraso) FILTER (WHERE atraso > 0) AS atraso_max
FROM d GROUP BY 1
