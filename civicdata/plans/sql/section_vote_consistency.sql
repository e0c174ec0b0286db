-- Votes per section and office against attendance; each vote record once.
WITH r AS (SELECT DISTINCT * FROM resultado_secao),
     a AS (SELECT cd_eleicao, cd_municipio, nr_zona, nr_secao, cd_cargo_pergunta,
                  CAST(sum(CASE WHEN regexp_full_match(qt_votos, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(qt_votos) AS BIGINT) END) AS BIGINT) AS votos,
                  max(CASE WHEN regexp_full_match(qt_comparecimento, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(qt_comparecimento) AS BIGINT) END) AS comparecimento
           FROM r GROUP BY 1, 2, 3, 4, 5)
SELECT *, votos - comparecimento AS diferenca FROM a
