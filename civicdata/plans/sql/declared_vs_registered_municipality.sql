-- Establishments whose latest declared town differs from the registry's town.
WITH l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY CNPJ ORDER BY PA DESC, id_pgdas DESC) AS rn
                          FROM pgdas_estabelecimento) WHERE rn = 1),
     r AS (SELECT CNPJ_BASICO || CNPJ_ORDEM || CNPJ_DV AS CNPJ, min(MUNICIPIO) AS MUNICIPIO
           FROM estabelecimento_rfb
           WHERE CNPJ_BASICO IS NOT NULL AND CNPJ_ORDEM IS NOT NULL AND CNPJ_DV IS NOT NULL
           GROUP BY 1)
SELECT l.CNPJ, l.PA, l.id_pgdas, l.Cod_TOM, r.MUNICIPIO
FROM l JOIN r ON l.CNPJ = r.CNPJ
WHERE r.MUNICIPIO IS DISTINCT FROM l.Cod_TOM
