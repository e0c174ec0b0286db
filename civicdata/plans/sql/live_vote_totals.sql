-- Final vote totals per election, state, office and ballot number; each vote record once.
WITH r AS (SELECT DISTINCT * FROM resultado_secao)
SELECT cd_eleicao, sg_uf, cd_cargo_pergunta, nr_votavel, CAST(sum(CASE WHEN regexp_full_match(qt_votos, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(qt_votos) AS BIGINT) END) AS BIGINT) AS qt_votos,
       count(DISTINCT (cd_municipio, nr_zona, nr_secao)) AS secoes
FROM r GROUP BY 1, 2, 3, 4
