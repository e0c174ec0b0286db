-- Most voted nominal candidate per office, round and town; ties to the smallest number, then name.
WITH r AS (SELECT DISTINCT * FROM resultado_secao WHERE cd_tipo_votavel = '1'),
     v AS (SELECT ano_eleicao, nr_turno, cd_cargo_pergunta, cd_municipio, nr_votavel,
                  regexp_replace(strip_accents(coalesce(nm_votavel, '')), '[^A-Za-z0-9]', '', 'g') AS nm_candidato,
                  CAST(sum(CASE WHEN regexp_full_match(qt_votos, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(qt_votos) AS BIGINT) END) AS BIGINT) AS qt_votos
           FROM r GROUP BY 1, 2, 3, 4, 5, 6)
SELECT ano_eleicao, nr_turno, cd_cargo_pergunta, cd_municipio, nr_votavel, nm_candidato, qt_votos
FROM (SELECT *, row_number() OVER (PARTITION BY ano_eleicao, nr_turno, cd_cargo_pergunta, cd_municipio
                                   ORDER BY qt_votos DESC NULLS LAST, nr_votavel, nm_candidato) AS rn FROM v)
WHERE rn = 1
