-- Share of the valid votes per candidate and polling section, against the candidate's share in the town.
WITH v AS (
  SELECT cd_eleicao, cd_cargo_pergunta, cd_municipio, nr_zona, nr_secao, nr_votavel, max(cd_tipo_votavel = '1') AS nominal,
         max(coalesce(TRY_CAST(qt_votos AS BIGINT), 0)) AS votos
  FROM resultado_secao GROUP BY ALL),
s AS (
  SELECT cd_eleicao, cd_cargo_pergunta, cd_municipio, nr_zona, nr_secao,
         CAST(coalesce(sum(votos) FILTER (nr_votavel NOT IN ('95', '96')), 0) AS BIGINT) AS validos
  FROM v GROUP BY ALL),
c AS (
  SELECT cd_eleicao, cd_cargo_pergunta, cd_municipio, nr_votavel, sum(votos) AS total, max(nominal) AS nominal
  FROM v WHERE nr_votavel NOT IN ('95', '96') GROUP BY ALL),
t AS (SELECT cd_eleicao, cd_cargo_pergunta, cd_municipio, sum(total) AS town FROM c GROUP BY ALL),
grid AS (
  SELECT cd_eleicao, cd_cargo_pergunta, cd_municipio, nr_votavel, nr_zona, nr_secao, coalesce(v.votos, 0) AS votos, s.validos,
         coalesce(v.votos, 0) / CAST(nullif(s.validos, 0) AS DOUBLE) AS participacao,
         CAST(c.total AS DOUBLE) / nullif(t.town, 0) AS participacao_municipio
  FROM c JOIN t USING (cd_eleicao, cd_cargo_pergunta, cd_municipio) JOIN s USING (cd_eleicao, cd_cargo_pergunta, cd_municipio)
  LEFT JOIN v USING (cd_eleicao, cd_cargo_pergunta, cd_municipio, nr_votavel, nr_zona, nr_secao) WHERE c.nominal)
SELECT *, round(participacao - participacao_municipio, 9) AS desvio,
       row_number() OVER (PARTITION BY cd_eleicao, cd_cargo_pergunta, cd_municipio, nr_votavel
         ORDER BY abs(round(participacao - participacao_municipio, 9)) DESC NULLS LAST, nr_zona, nr_secao) AS posicao
FROM grid
