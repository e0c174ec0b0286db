-- Active establishments that stopped filing, and inactive ones that still file.
WITH e AS (SELECT * FROM pgdas_estabelecimento WHERE regexp_full_match(PA, '[0-9]{4}(0[1-9]|1[0-2])')),
l AS (SELECT CNPJ, max(PA) AS ultimo_PA, arg_max(Cod_TOM, PA || id_pgdas) AS Cod_TOM FROM e GROUP BY 1),
r AS (SELECT DISTINCT CNPJ_BASICO || CNPJ_ORDEM || CNPJ_DV AS CNPJ, SITUACAO_CADASTRAL,
        CASE WHEN regexp_full_match(DATA_SITUACAO_CADASTRAL, '[0-9]{8}')
             THEN strftime(try_strptime(DATA_SITUACAO_CADASTRAL, '%Y%m%d'), '%Y%m') END AS ended FROM estabelecimento_rfb),
s AS (SELECT l.CNPJ, Cod_TOM, SITUACAO_CADASTRAL, 'PAROU' AS situacao, ultimo_PA, CAST(datediff('month',
        strptime(ultimo_PA, '%Y%m'), strptime((SELECT max(PA) FROM e), '%Y%m')) AS INTEGER) AS meses
      FROM l JOIN r USING (CNPJ) WHERE SITUACAO_CADASTRAL = '02'
      UNION ALL
      SELECT l.CNPJ, Cod_TOM, SITUACAO_CADASTRAL, 'INATIVA', ultimo_PA,
        (SELECT CAST(count(DISTINCT PA) AS INTEGER) FROM e WHERE e.CNPJ = l.CNPJ AND e.PA > r.ended)
      FROM l JOIN r USING (CNPJ) WHERE SITUACAO_CADASTRAL IS DISTINCT FROM '02')
SELECT * FROM s WHERE meses > 0
