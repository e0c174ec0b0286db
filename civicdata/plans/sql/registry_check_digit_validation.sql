-- Distinct tax ids whose check digits are wrong or whose root or branch is not all digits.
WITH e AS (SELECT DISTINCT CNPJ_BASICO || CNPJ_ORDEM || CNPJ_DV AS CNPJ_COMPLETO, CNPJ_BASICO, CNPJ_ORDEM, CNPJ_DV
           FROM estabelecimento_rfb),
     f AS (SELECT *, substr(CNPJ_COMPLETO, 1, 12) AS f FROM e),
     a AS (SELECT *, CASE WHEN regexp_full_match(f, '[0-9]{12}') THEN (CAST(substr(f, 1, 1) AS INTEGER) * 5 + CAST(substr(f, 2, 1) AS INTEGER) * 4 + CAST(substr(f, 3, 1) AS INTEGER) * 3 + CAST(substr(f, 4, 1) AS INTEGER) * 2 + CAST(substr(f, 5, 1) AS INTEGER) * 9 + CAST(substr(f, 6, 1) AS INTEGER) * 8 + CAST(substr(f, 7, 1) AS INTEGER) * 7 + CAST(substr(f, 8, 1) AS INTEGER) * 6 + CAST(substr(f, 9, 1) AS INTEGER) * 5 + CAST(substr(f, 10, 1) AS INTEGER) * 4 + CAST(substr(f, 11, 1) AS INTEGER) * 3 + CAST(substr(f, 12, 1) AS INTEGER) * 2) % 11 END AS r1 FROM f),
     b AS (SELECT *, CASE WHEN r1 < 2 THEN 0 ELSE 11 - r1 END AS d1 FROM a),
     c AS (SELECT *, CASE WHEN d1 IS NOT NULL THEN (CAST(substr(f, 1, 1) AS INTEGER) * 6 + CAST(substr(f, 2, 1) AS INTEGER) * 5 + CAST(substr(f, 3, 1) AS INTEGER) * 4 + CAST(substr(f, 4, 1) AS INTEGER) * 3 + CAST(substr(f, 5, 1) AS INTEGER) * 2 + CAST(substr(f, 6, 1) AS INTEGER) * 9 + CAST(substr(f, 7, 1) AS INTEGER) * 8 + CAST(substr(f, 8, 1) AS INTEGER) * 7 + CAST(substr(f, 9, 1) AS INTEGER) * 6 + CAST(substr(f, 10, 1) AS INTEGER) * 5 + CAST(substr(f, 11, 1) AS INTEGER) * 4 + CAST(substr(f, 12, 1) AS INTEGER) * 3 + d1 * 2) % 11 END AS r2 FROM b),
     x AS (SELECT *, CASE WHEN d1 IS NOT NULL THEN CAST(d1 AS VARCHAR) || CAST(CASE WHEN r2 < 2 THEN 0 ELSE 11 - r2 END AS VARCHAR) END AS dv_esperado FROM c)
SELECT CNPJ_COMPLETO, CNPJ_DV, dv_esperado FROM x
WHERE NOT regexp_full_match(CNPJ_BASICO, '[0-9]{8}') OR NOT regexp_full_match(CNPJ_ORDEM, '[0-9]{4}')
   OR dv_esperado IS DISTINCT FROM CNPJ_DV
