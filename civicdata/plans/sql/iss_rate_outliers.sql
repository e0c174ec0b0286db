WITH latest AS (
  SELECT DISTINCT CNPJ, PA, id_pgdas, Cod_TOM FROM pgdas_estabelecimento
  QUALIFY rank() OVER (PARTITION BY CNPJ, PA ORDER BY id_pgdas DESC) = 1),
rates AS (
  SELECT e.Cod_TOM, e.PA, f.tipo_ativ, f.CNPJ, f.id_pgdas, f.Valor, f.ISS,
         f.Aliquota_apurada_de_ISS::DOUBLE AS Aliquota_apurada_de_ISS
  FROM pgdas_faixa f JOIN latest e ON e.id_pgdas = f.id_pgdas AND e.CNPJ = f.CNPJ
  WHERE f.registro = '03110' AND f.Aliquota_apurada_de_ISS IS NOT NULL),
compared AS (
  SELECT *, median(Aliquota_apurada_de_ISS) OVER (PARTITION BY Cod_TOM, PA, tipo_ativ) AS aliquota_usual FROM rates)
SELECT *, Aliquota_apurada_de_ISS - aliquota_usual AS diferenca FROM compared
WHERE abs(Aliquota_apurada_de_ISS - aliquota_usual) > 1.0
