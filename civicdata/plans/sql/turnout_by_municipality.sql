-- Electorate, attendance and turnout per town, year and round, each section once.
WITH s AS (SELECT ano_eleicao, nr_turno, cd_municipio, nr_zona, nr_secao,
                  max(CASE WHEN regexp_full_match(qt_aptos, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(qt_aptos) AS BIGINT) END) AS aptos,
                  max(CASE WHEN regexp_full_match(qt_comparecimento, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(qt_comparecimento) AS BIGINT) END) AS comp
           FROM resultado_secao GROUP BY 1, 2, 3, 4, 5),
     t AS (SELECT ano_eleicao, nr_turno, cd_municipio, count(*) AS secoes, CAST(sum(aptos) AS BIGINT) AS qt_aptos,
                  CAST(sum(comp) AS BIGINT) AS qt_comparecimento
           FROM s GROUP BY 1, 2, 3)
SELECT *, CASE WHEN qt_aptos <> 0 THEN qt_comparecimento / qt_aptos END AS comparecimento_pct FROM t
