-- Active establishments per town and activity division.
SELECT MUNICIPIO, substr(CNAE_PRINCIPAL, 1, 2) AS divisao_cnae,
       count(DISTINCT CNPJ_BASICO || CNPJ_ORDEM || CNPJ_DV) AS estabelecimentos
FROM estabelecimento_rfb WHERE SITUACAO_CADASTRAL = '02'
GROUP BY 1, 2
