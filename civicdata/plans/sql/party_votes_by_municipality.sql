-- Nominal votes per party, office, round and town; each vote record once.
WITH r AS (SELECT DISTINCT * FROM resultado_secao WHERE cd_tipo_votavel = '1')
SELECT ano_eleicao, nr_turno, cd_cargo_pergunta, cd_municipio, nr_partido, min(sg_partido) AS sg_partido,
       CAST(sum(CASE WHEN regexp_full_match(qt_votos, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(qt_votos) AS BIGINT) END) AS BIGINT) AS qt_votos
FROM r GROUP BY 1, 2, 3, 4, 5
