-- Each slip's amount against what was paid for it.
WITH g AS (SELECT DISTINCT NumDas, Vltotal FROM das_guia),
     p AS (SELECT numero_das, sum(CAST(TRY_CAST(valor_total_das AS DECIMAL(18,0)) / 100 AS DECIMAL(18,2))) AS pago,
                  count(*) AS n
           FROM das_pagamento GROUP BY numero_das)
SELECT g.NumDas, g.Vltotal, CAST(coalesce(p.pago, 0) AS DECIMAL(18,2)) AS pago,
       CASE WHEN p.n IS NULL THEN 'UNPAID'
            WHEN CAST(coalesce(p.pago, 0) AS DOUBLE) < g.Vltotal - 0.01 THEN 'UNDERPAID'
            WHEN CAST(coalesce(p.pago, 0) AS DOUBLE) > g.Vltotal + 0.01 THEN 'OVERPAID'
            ELSE 'PAID' END AS situacao
FROM g LEFT JOIN p ON p.numero_das = g.NumDas
