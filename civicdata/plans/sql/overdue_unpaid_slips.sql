-- Slips due before 2025-08-01 without any payment row, with days overdue at that date.
WITH g AS (SELECT DISTINCT NumDas, Cnpj, CAST(make_timestamp(CAST(floor(Dtvenc / 86400000000000) AS BIGINT) * 86400000000) AS DATE) AS vencimento, Vltotal
           FROM das_guia)
SELECT NumDas, Cnpj, vencimento, Vltotal, CAST(DATE '2025-08-01' - vencimento AS INTEGER) AS dias_atraso
FROM g
WHERE vencimento < DATE '2025-08-01'
  AND NOT EXISTS (SELECT 1 FROM das_pagamento p WHERE p.numero_das = g.NumDas)
