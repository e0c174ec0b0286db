-- The status-45 audit of town 6291 with reduction (03112) and exemption (03111) amounts.
WITH band AS (SELECT CNPJ, id_pgdas, tipo_ativ, Valor AS Valor_Atividade, ISS,
                     CAST(Aliquota_apurada_de_ISS AS DOUBLE) AS Aliquota_apurada_de_ISS, Valor_apurado_de_ISS, PA
              FROM pgdas_faixa
              WHERE registro = '03110' AND Cod_TOM = '' AND TRY_CAST(ISS AS BIGINT) = 45),
     est AS (SELECT id_pgdas, Uf, Cod_TOM FROM pgdas_estabelecimento WHERE TRY_CAST(Cod_TOM AS BIGINT) = 6291),
     red AS (SELECT id_pgdas, tipo_ativ, Valor AS Valor_Red, Red AS Perc_Red FROM pgdas_beneficio WHERE registro = '03112'),
     ex AS (SELECT id_pgdas, tipo_ativ, Valor AS Valor_Ex FROM pgdas_beneficio WHERE registro = '03111'),
     c AS (SELECT band.*, est.Uf, est.Cod_TOM, red.Valor_Red, red.Perc_Red, ex.Valor_Ex
           FROM band JOIN est ON band.id_pgdas = est.id_pgdas
           LEFT JOIN red ON band.id_pgdas = red.id_pgdas AND band.tipo_ativ = red.tipo_ativ
           LEFT JOIN ex ON band.id_pgdas = ex.id_pgdas AND band.tipo_ativ = ex.tipo_ativ)
SELECT CNPJ, id_pgdas, tipo_ativ, Valor_Atividade, ISS, Aliquota_apurada_de_ISS, Valor_apurado_de_ISS, PA, Uf, Cod_TOM,
       Valor_Red, Perc_Red, Valor_Ex
FROM (SELECT *, row_number() OVER (
          PARTITION BY CNPJ, PA
          ORDER BY id_pgdas DESC, tipo_ativ ASC NULLS LAST, Valor_Atividade ASC NULLS LAST,
                   Aliquota_apurada_de_ISS ASC NULLS LAST, Valor_apurado_de_ISS ASC NULLS LAST,
                   Uf ASC NULLS LAST, Cod_TOM ASC NULLS LAST, Valor_Red ASC NULLS LAST,
                   Perc_Red ASC NULLS LAST, Valor_Ex ASC NULLS LAST) AS rn
      FROM c)
WHERE rn = 1
