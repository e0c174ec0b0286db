-- Current declaration id per company root and period.
SELECT substr(Cnpjmatriz, 1, 8) AS CNPJ_BASICO, PA, max(Pgdasd_ID_Declaracao) AS Pgdasd_ID_Declaracao
FROM pgdas_declaracao
GROUP BY 1, 2
