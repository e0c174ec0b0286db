-- Service tax assessed per period by establishments in town 6291, current declarations only.
WITH cur AS (SELECT max(Pgdasd_ID_Declaracao) AS id FROM pgdas_declaracao
             GROUP BY substr(Cnpjmatriz, 1, 8), PA)
SELECT f.PA, count(DISTINCT f.CNPJ) AS estabelecimentos, sum(f.Valor_apurado_de_ISS) AS iss_apurado,
       sum(f.Valor) AS receita
FROM pgdas_faixa f
WHERE f.registro = '03110' AND f.id_pgdas IN (SELECT id FROM cur)
  AND EXISTS (SELECT 1 FROM pgdas_estabelecimento e
              WHERE e.id_pgdas = f.id_pgdas AND e.CNPJ = f.CNPJ AND e.Cod_TOM = '6291')
GROUP BY f.PA
