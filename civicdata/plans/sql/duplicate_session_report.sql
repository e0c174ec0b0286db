-- Landed rows equal in every column but the file name that occur more than once.
SELECT REGISTRO_SALA, SESSAO, CPB_ROE, count(*) AS copias, count(DISTINCT ARQUIVO) AS arquivos
FROM bilheteria
GROUP BY DATA_EXIBICAO, SESSAO, TITULO_ORIGINAL, TITULO_BRASIL, CPB_ROE, AUDIO, LEGENDADA, PAIS_OBRA, REGISTRO_SALA,
         NOME_SALA, PUBLICO, REGISTRO_GRUPO_EXIBIDOR, REGISTRO_EXIBIDOR, REGISTRO_COMPLEXO, MUNICIPIO_SALA_COMPLEXO,
         UF_SALA_COMPLEXO, RAZAO_SOCIAL_EXIBIDORA, CNPJ_EXIBIDORA
HAVING count(*) > 1
