-- Band-A rows with ISS status 11 and an empty destination, joined on declaration id to establishments
-- of town 6291; the greatest id per (CNPJ, PA) after filtering, ties to the smallest remaining columns.
WITH band AS (SELECT CNPJ, id_pgdas, tipo_ativ, Valor AS Valor_Atividade, ISS,
                     CAST(Aliquota_apurada_de_ISS AS DOUBLE) AS Aliquota_apurada_de_ISS, Valor_apurado_de_ISS, PA
              FROM pgdas_faixa
              WHERE registro = '03110' AND Cod_TOM = '' AND TRY_CAST(ISS AS BIGINT) = 11),
     est AS (SELECT id_pgdas, Uf, Cod_TOM FROM pgdas_estabelecimento WHERE TRY_CAST(Cod_TOM AS BIGINT) = 6291),
     c AS (SELECT band.*, est.Uf, est.Cod_TOM FROM band JOIN est ON band.id_pgdas = est.id_pgdas)
SELECT CNPJ, id_pgdas, tipo_ativ, Valor_Atividade, ISS, Aliquota_apurada_de_ISS, Valor_apurado_de_ISS, PA, Uf, Cod_TOM
FROM (SELECT *, row_number() OVER (
          PARTITION BY CNPJ, PA
          ORDER BY id_pgdas DESC, tipo_ativ ASC NULLS LAST, Valor_Atividade ASC NULLS LAST,
                   Aliquota_apurada_de_ISS ASC NULLS LAST, Valor_apurado_de_ISS ASC NULLS LAST,
                   Uf ASC NULLS LAST, Cod_TOM ASC NULLS LAST) AS rn
      FROM c)
WHERE rn = 1
