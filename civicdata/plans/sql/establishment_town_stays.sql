-- Runs of periods in which an establishment's latest filing names the same town.
WITH latest AS (
  SELECT CNPJ, PA, max(id_pgdas) AS id_pgdas FROM pgdas_estabelecimento GROUP BY CNPJ, PA),
placed AS (
  SELECT DISTINCT e.CNPJ, e.PA, e.Cod_TOM FROM pgdas_estabelecimento e JOIN latest USING (CNPJ, PA, id_pgdas)),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY CNPJ ORDER BY PA) - row_number() OVER (PARTITION BY CNPJ, Cod_TOM ORDER BY PA) AS island
  FROM placed)
SELECT CNPJ, min(PA) AS inicio, max(PA) AS fim, Cod_TOM, count(*) AS periodos FROM numbered GROUP BY CNPJ, Cod_TOM, island
