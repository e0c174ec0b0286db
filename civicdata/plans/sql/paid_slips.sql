-- Payment summary of the slips of current declarations with an establishment in town 6291.
WITH cur AS (SELECT max(Pgdasd_ID_Declaracao) AS id FROM pgdas_declaracao
             GROUP BY substr(Cnpjmatriz, 1, 8), PA),
     loc AS (SELECT DISTINCT id_pgdas AS id FROM pgdas_estabelecimento WHERE Cod_TOM = '6291'),
     slips AS (SELECT DISTINCT num_guia FROM pgdas_perfil_das
               WHERE id_pgdas IN (SELECT id FROM cur) AND id_pgdas IN (SELECT id FROM loc)),
     p AS (SELECT numero_das,
                  CASE WHEN regexp_full_match(data_arrecadacao, '[0-9]{8}')
                       THEN CAST(try_strptime(data_arrecadacao, '%Y%m%d') AS DATE) END AS dt,
                  TRY_CAST(valor_total_das AS BIGINT) AS v
           FROM das_pagamento WHERE numero_das IN (SELECT num_guia FROM slips))
SELECT numero_das, min(dt) AS DT_PRIMEIRO_PAG, max(dt) AS DT_ULTIMO_PAG, count(dt) AS QNT_PAG,
       'S' AS PAGO, CAST(sum(v) AS BIGINT) AS valor_total_pago
FROM p GROUP BY numero_das
