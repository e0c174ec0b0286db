-- New establishments per state and month of activity start.
WITH e AS (SELECT UF, CNPJ_BASICO || CNPJ_ORDEM || CNPJ_DV AS k,
                  CASE WHEN regexp_full_match(Data_Inicio_Atividade, '[0-9]{8}')
                       THEN try_strptime(Data_Inicio_Atividade, '%Y%m%d') END AS d
           FROM estabelecimento_rfb)
SELECT UF, strftime(d, '%Y-%m') AS mes, count(DISTINCT k) AS aberturas FROM e WHERE d IS NOT NULL GROUP BY 1, 2
