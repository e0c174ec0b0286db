-- Service tax declared as due to town 6291 in current declarations, per period.
WITH cur AS (SELECT max(Pgdasd_ID_Declaracao) AS id FROM pgdas_declaracao
             GROUP BY substr(Cnpjmatriz, 1, 8), PA)
SELECT PA, count(DISTINCT CNPJ) AS empresas, sum(Valor_apurado_de_ISS) AS iss_devido, sum(Valor) AS receita
FROM pgdas_faixa
WHERE registro = '03110' AND Cod_TOM = '6291' AND id_pgdas IN (SELECT id FROM cur)
GROUP BY PA
