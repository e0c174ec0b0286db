-- Place, audience, change and running total of every film per cinema week (Thursday to Wednesday).
WITH bo AS (
  SELECT CASE WHEN regexp_full_match(DATA_EXIBICAO, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}( [0-9]{1,2}:[0-9]{1,2}(:[0-9]{1,2})?)?')
              THEN try_strptime(DATA_EXIBICAO, ['%d/%m/%Y %H:%M:%S', '%d/%m/%Y %H:%M', '%d/%m/%Y'])
         WHEN regexp_full_match(DATA_EXIBICAO, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(DATA_EXIBICAO, '%Y-%m-%d') END AS data_exibicao,
    coalesce(TITULO_BRASIL, TITULO_ORIGINAL) AS titulo_filme,
    CASE WHEN regexp_full_match(SESSAO, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}( [0-9]{1,2}:[0-9]{1,2}(:[0-9]{1,2})?)?')
              THEN try_strptime(SESSAO, ['%d/%m/%Y %H:%M:%S', '%d/%m/%Y %H:%M', '%d/%m/%Y'])
         WHEN regexp_full_match(SESSAO, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(SESSAO, '%Y-%m-%d') END AS sessao,
    TITULO_ORIGINAL AS titulo_original, TITULO_BRASIL AS titulo_brasil, CPB_ROE AS cpb_roe, AUDIO AS audio, LEGENDADA AS legendada, PAIS_OBRA AS pais_obra, REGISTRO_SALA AS registro_sala, NOME_SALA AS nome_sala,
    coalesce(TRY_CAST(trunc(TRY_CAST(PUBLICO AS DOUBLE)) AS BIGINT), 0) AS publico,
    REGISTRO_GRUPO_EXIBIDOR AS registro_grupo_exibidor, REGISTRO_EXIBIDOR AS registro_exibidor, REGISTRO_COMPLEXO AS registro_complexo, MUNICIPIO_SALA_COMPLEXO AS municipio_sala_complexo, UF_SALA_COMPLEXO AS uf_sala_complexo, RAZAO_SOCIAL_EXIBIDORA AS razao_social_exibidora, CNPJ_EXIBIDORA AS cnpj_exibidora,
    ARQUIVO AS nome_arquivo
  FROM bilheteria WHERE REGISTRO_SALA IS NOT NULL),
ses AS (SELECT DISTINCT data_exibicao, titulo_filme, sessao, titulo_original, titulo_brasil, cpb_roe, audio, legendada,
         pais_obra, registro_sala, nome_sala, publico, registro_grupo_exibidor, registro_exibidor, registro_complexo,
         municipio_sala_complexo, uf_sala_complexo, razao_social_exibidora, cnpj_exibidora FROM bo),
w AS (SELECT CAST(data_exibicao AS DATE) - CAST((isodow(data_exibicao) + 3) % 7 AS INTEGER) AS semana, cpb_roe, count(*) AS sessoes,
        count(DISTINCT registro_sala) AS salas, CAST(sum(publico) AS BIGINT) AS publico
      FROM ses WHERE data_exibicao IS NOT NULL GROUP BY 1, 2)
SELECT a.semana, a.cpb_roe, row_number() OVER (PARTITION BY a.semana ORDER BY a.publico DESC, a.cpb_roe) AS posicao,
  a.sessoes, a.salas, a.publico, a.publico - b.publico AS variacao,
  (SELECT CAST(sum(c.publico) AS BIGINT) FROM w c WHERE c.cpb_roe = a.cpb_roe AND c.semana <= a.semana) AS acumulado,
  1 + (a.semana - (SELECT min(c.semana) FROM w c WHERE c.cpb_roe = a.cpb_roe)) // 7 AS semana_em_cartaz
FROM w a LEFT JOIN w b ON a.cpb_roe = b.cpb_roe AND b.semana = a.semana - 7
