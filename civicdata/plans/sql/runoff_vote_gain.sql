-- Votes each runoff candidate gained between the rounds, per town; blank and null votes are left out.
WITH v AS (SELECT DISTINCT cd_eleicao, cd_municipio, nr_zona, nr_secao, cd_cargo_pergunta, nr_votavel, ano_eleicao, nr_turno,
             TRY_CAST(qt_votos AS BIGINT) AS n FROM resultado_secao WHERE nr_votavel NOT IN ('95', '96')),
c AS (SELECT ano_eleicao, cd_cargo_pergunta, cd_municipio, nr_votavel,
        CAST(coalesce(sum(n) FILTER (WHERE nr_turno = '1'), 0) AS BIGINT) AS votos_1,
        CAST(coalesce(sum(n) FILTER (WHERE nr_turno = '2'), 0) AS BIGINT) AS votos_2, bool_or(nr_turno = '2') AS runs
      FROM v GROUP BY ALL),
t AS (SELECT ano_eleicao, cd_cargo_pergunta, cd_municipio, sum(votos_1) AS all_1, sum(votos_2) AS all_2,
        CAST(coalesce(sum(votos_1) FILTER (WHERE NOT runs), 0) AS BIGINT) AS liberados FROM c GROUP BY ALL)
SELECT ano_eleicao, cd_cargo_pergunta, cd_municipio, nr_votavel, votos_1, votos_2, votos_2 - votos_1 AS ganho,
  votos_1 / nullif(all_1, 0) AS participacao_1, votos_2 / nullif(all_2, 0) AS participacao_2, liberados
FROM c JOIN t USING (ano_eleicao, cd_cargo_pergunta, cd_municipio) WHERE runs
