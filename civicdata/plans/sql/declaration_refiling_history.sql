-- Filing history per company root and period.
SELECT substr(Cnpjmatriz, 1, 8) AS CNPJ_BASICO, PA,
       count(DISTINCT Pgdasd_ID_Declaracao) AS declaracoes,
       min(Pgdasd_ID_Declaracao) AS primeira, max(Pgdasd_ID_Declaracao) AS atual,
       min(Pgdasd_Dt_Transmissao) AS primeira_transmissao, max(Pgdasd_Dt_Transmissao) AS ultima_transmissao
FROM pgdas_declaracao
GROUP BY 1, 2
