-- Change of every assessed tax from one filing of a period to the next.
WITH f AS (SELECT DISTINCT * FROM pgdas_faixa),
a AS (SELECT id_pgdas AS id, 'COFINS' AS tributo, sum(CAST(Valor_apurado_de_COFINS AS DECIMAL(18,2))) AS valor FROM f GROUP BY 1
  UNION ALL SELECT id_pgdas AS id, 'CSLL' AS tributo, sum(CAST(Valor_apurado_de_CSLL AS DECIMAL(18,2))) AS valor FROM f GROUP BY 1
  UNION ALL SELECT id_pgdas AS id, 'ICMS' AS tributo, sum(CAST(Valor_apurado_de_ICMS AS DECIMAL(18,2))) AS valor FROM f GROUP BY 1
  UNION ALL SELECT id_pgdas AS id, 'INSS' AS tributo, sum(CAST(Valor_apurado_de_INSS AS DECIMAL(18,2))) AS valor FROM f GROUP BY 1
  UNION ALL SELECT id_pgdas AS id, 'IPI' AS tributo, sum(CAST(Valor_apurado_de_IPI AS DECIMAL(18,2))) AS valor FROM f GROUP BY 1
  UNION ALL SELECT id_pgdas AS id, 'IRPJ' AS tributo, sum(CAST(Valor_apurado_de_IRPJ AS DECIMAL(18,2))) AS valor FROM f GROUP BY 1
  UNION ALL SELECT id_pgdas AS id, 'ISS' AS tributo, sum(CAST(Valor_apurado_de_ISS AS DECIMAL(18,2))) AS valor FROM f GROUP BY 1
  UNION ALL SELECT id_pgdas AS id, 'PIS' AS tributo, sum(CAST(Valor_apurado_de_PIS AS DECIMAL(18,2))) AS valor FROM f GROUP BY 1),
d AS (SELECT substr(Cnpjmatriz, 1, 8) AS CNPJ_BASICO, PA, Pgdasd_ID_Declaracao AS id_atual, min(Pgdasd_Dt_Transmissao) AS transmissao
      FROM pgdas_declaracao GROUP BY 1, 2, 3),
r AS (SELECT *, lag(id_atual) OVER (PARTITION BY CNPJ_BASICO, PA ORDER BY id_atual) AS id_anterior FROM d),
t AS (SELECT unnest(['COFINS', 'CSLL', 'ICMS', 'INSS', 'IPI', 'IRPJ', 'ISS', 'PIS']) AS tributo)
SELECT CNPJ_BASICO, PA, id_anterior, id_atual, transmissao, t.tributo, coalesce(o.valor, 0) AS valor_anterior,
  coalesce(n.valor, 0) AS valor_atual, coalesce(n.valor, 0) - coalesce(o.valor, 0) AS diferenca
FROM r CROSS JOIN t LEFT JOIN a o ON o.id = id_anterior AND o.tributo = t.tributo
LEFT JOIN a n ON n.id = id_atual AND n.tributo = t.tributo
WHERE id_anterior IS NOT NULL AND coalesce(o.valor, 0) <> coalesce(n.valor, 0)
