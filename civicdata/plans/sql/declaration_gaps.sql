-- Months without a declaration between a company's first and last declared period.
WITH f AS (SELECT DISTINCT substr(Cnpjmatriz, 1, 8) AS r, PA FROM pgdas_declaracao
           WHERE regexp_full_match(PA, '[0-9]{4}(0[1-9]|1[0-2])')),
     b AS (SELECT r, min(PA) AS lo, max(PA) AS hi FROM f GROUP BY r),
     m AS (SELECT r, unnest(generate_series(strptime(lo, '%Y%m'), strptime(hi, '%Y%m'), INTERVAL 1 MONTH)) AS d FROM b),
     c AS (SELECT r, strftime(d, '%Y%m') AS PA FROM m)
SELECT c.r AS CNPJ_BASICO, c.PA FROM c
WHERE NOT EXISTS (SELECT 1 FROM f WHERE f.r = c.r AND f.PA = c.PA)
