-- From assessed tax to money received, per current declaration of town 6291.
WITH cur AS (SELECT max(Pgdasd_ID_Declaracao) AS id FROM pgdas_declaracao GROUP BY substr(Cnpjmatriz, 1, 8), PA),
d AS (SELECT DISTINCT Pgdasd_ID_Declaracao AS id, substr(Cnpjmatriz, 1, 8) AS CNPJ_BASICO, PA FROM pgdas_declaracao
      WHERE id IN (FROM cur) AND id IN (SELECT id_pgdas FROM pgdas_estabelecimento WHERE Cod_TOM = '6291')),
f AS (SELECT id_pgdas, sum(coalesce(CAST(Valor_apurado_de_COFINS AS DECIMAL(18,2)), 0) + coalesce(CAST(Valor_apurado_de_CSLL AS DECIMAL(18,2)), 0) + coalesce(CAST(Valor_apurado_de_ICMS AS DECIMAL(18,2)), 0) + coalesce(CAST(Valor_apurado_de_INSS AS DECIMAL(18,2)), 0)
    + coalesce(CAST(Valor_apurado_de_IPI AS DECIMAL(18,2)), 0) + coalesce(CAST(Valor_apurado_de_IRPJ AS DECIMAL(18,2)), 0) + coalesce(CAST(Valor_apurado_de_ISS AS DECIMAL(18,2)), 0) + coalesce(CAST(Valor_apurado_de_PIS AS DECIMAL(18,2)), 0)) AS apurado FROM pgdas_faixa GROUP BY 1),
g AS (SELECT NumDas, max(CAST(Vltotal AS DECIMAL(18,2))) AS emitido FROM das_guia GROUP BY 1),
p AS (SELECT numero_das, sum(TRY_CAST(valor_total_das AS BIGINT)) AS cents FROM das_pagamento GROUP BY 1),
s AS (SELECT id_pgdas, count(*) AS guias, sum(emitido) AS emitido, sum(cents) AS cents
      FROM (SELECT DISTINCT id_pgdas, num_guia FROM pgdas_perfil_das WHERE num_guia IS NOT NULL)
      LEFT JOIN g ON num_guia = NumDas LEFT JOIN p ON num_guia = numero_das GROUP BY 1)
SELECT id AS Pgdasd_ID_Declaracao, CNPJ_BASICO, PA, coalesce(apurado, 0) AS apurado, coalesce(guias, 0) AS guias,
  coalesce(emitido, 0) AS emitido, coalesce(cents, 0) / 100 AS pago, coalesce(emitido, 0) - coalesce(cents, 0) / 100 AS em_aberto
FROM d LEFT JOIN f ON id = f.id_pgdas LEFT JOIN s ON id = s.id_pgdas
