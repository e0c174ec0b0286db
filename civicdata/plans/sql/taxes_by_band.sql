-- Bands A, B and C of current declarations with an establishment in town 6291, stacked.
WITH cur AS (SELECT max(Pgdasd_ID_Declaracao) AS id FROM pgdas_declaracao
             GROUP BY substr(Cnpjmatriz, 1, 8), PA),
     loc AS (SELECT DISTINCT id_pgdas AS id FROM pgdas_estabelecimento WHERE Cod_TOM = '6291'),
     f AS (SELECT * FROM pgdas_faixa WHERE id_pgdas IN (SELECT id FROM cur) AND id_pgdas IN (SELECT id FROM loc))
SELECT CNPJ, id_pgdas, tipo_ativ, COFINS, CSLL, ICMS, INSS, IPI, IRPJ, ISS, PIS,
       Valor_apurado_de_COFINS, Valor_apurado_de_CSLL, Valor_apurado_de_ICMS, Valor_apurado_de_INSS,
       Valor_apurado_de_IPI, Valor_apurado_de_IRPJ, Valor_apurado_de_ISS, Valor_apurado_de_PIS, PA
FROM f WHERE registro = '03110'
UNION ALL
SELECT CNPJ, id_pgdas, tipo_ativ, '88', '88', '88', '88', '88', '88', '88', '88',
       Valor_apurado_de_COFINS, Valor_apurado_de_CSLL, Valor_apurado_de_ICMS, Valor_apurado_de_INSS,
       Valor_apurado_de_IPI, Valor_apurado_de_IRPJ, Valor_apurado_de_ISS, Valor_apurado_de_PIS, PA
FROM f WHERE registro = '03120'
UNION ALL
SELECT CNPJ, id_pgdas, tipo_ativ, '77', '77', '77', '77', '77', '77', '77', '77',
       Valor_apurado_de_COFINS, Valor_apurado_de_CSLL, Valor_apurado_de_ICMS, Valor_apurado_de_INSS,
       Valor_apurado_de_IPI, Valor_apurado_de_IRPJ, Valor_apurado_de_ISS, Valor_apurado_de_PIS, PA
FROM f WHERE registro = '03130'
