-- Slips of town 6291 with their periods and every payment; unpaid slips keep null payment fields.
WITH d AS (SELECT * FROM das_detalhe WHERE TRY_CAST(cod_munic AS BIGINT) = 6291),
     s AS (SELECT DISTINCT g.* FROM das_guia g WHERE g.NumDas IN (SELECT NumDas FROM d)),
     p AS (SELECT DISTINCT PA, NumDas FROM d)
SELECT s.NumDas, s.Cnpj, s.DtgGeracao, s.Dtvenc, s.Dtvalcalc, s.Vltotal, p.PA,
       CASE WHEN regexp_full_match(pg.data_arrecadacao, '[0-9]{8}')
            THEN CAST(try_strptime(pg.data_arrecadacao, '%Y%m%d') AS DATE) END AS data_arrecadacao,
       pg.codigo_banco,
       CAST(TRY_CAST(pg.valor_total_das AS DECIMAL(18,0)) / 100 AS DECIMAL(18,2)) AS Vlpago,
       pg.numero_daf607
FROM s LEFT JOIN p ON s.NumDas = p.NumDas
LEFT JOIN das_pagamento pg ON pg.numero_das = s.NumDas
