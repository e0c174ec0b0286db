-- Exhibitor tax ids (digits only) matched to the registry.
WITH e AS (SELECT regexp_replace(CNPJ_EXIBIDORA, '[^0-9]', '', 'g') AS cnpj_exibidora, count(*) AS sessoes
           FROM bilheteria WHERE CNPJ_EXIBIDORA IS NOT NULL GROUP BY 1),
 r AS (SELECT CNPJ_BASICO || CNPJ_ORDEM || CNPJ_DV AS k, min({'s': SITUACAO_CADASTRAL, 'm': MUNICIPIO}) AS m FROM estabelecimento_rfb
       WHERE CNPJ_BASICO IS NOT NULL AND CNPJ_ORDEM IS NOT NULL AND CNPJ_DV IS NOT NULL GROUP BY 1)
SELECT e.cnpj_exibidora, r.k IS NOT NULL AS encontrado, r.m.s AS SITUACAO_CADASTRAL, r.m.m AS MUNICIPIO, e.sessoes
FROM e LEFT JOIN r ON r.k = e.cnpj_exibidora WHERE e.cnpj_exibidora <> ''
