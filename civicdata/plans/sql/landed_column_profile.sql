-- Rows, missing and distinct values, range and type of every landed column.  UNPIVOT leaves nulls out, so ~null~ stands for them.
WITH c AS (SELECT 'bilheteria' AS tabela, coluna, valor FROM (UNPIVOT (SELECT coalesce(COLUMNS(*), '~null~') FROM bilheteria) ON COLUMNS(*) INTO NAME coluna VALUE valor)
  UNION ALL SELECT 'resultado_secao' AS tabela, coluna, valor FROM (UNPIVOT (SELECT coalesce(COLUMNS(*), '~null~') FROM resultado_secao) ON COLUMNS(*) INTO NAME coluna VALUE valor)
  UNION ALL SELECT 'estabelecimento_rfb' AS tabela, coluna, valor FROM (UNPIVOT (SELECT coalesce(COLUMNS(*), '~null~') FROM estabelecimento_rfb) ON COLUMNS(*) INTO NAME coluna VALUE valor)),
v AS (SELECT tabela, coluna, CASE WHEN valor NOT IN ('~null~', '', 'NA') THEN valor END AS valor FROM c),
t AS (SELECT *, regexp_full_match(valor, '-?(0|[1-9][0-9]*)') AND TRY_CAST(valor AS BIGINT) IS NOT NULL AS is_int,
        regexp_full_match(valor, '-?(0|[1-9][0-9]*)([.][0-9]+)?') AS is_decimal,
        (regexp_full_match(valor, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}( [0-9]{1,2}:[0-9]{1,2}(:[0-9]{1,2})?)?')
         OR regexp_full_match(valor, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{1,2}:[0-9]{1,2}(:[0-9]{1,2})?)?'))
        AND try_strptime(valor, ['%d/%m/%Y', '%d/%m/%Y %H:%M', '%d/%m/%Y %H:%M:%S', '%Y-%m-%d', '%Y-%m-%d %H:%M',
                                 '%Y-%m-%d %H:%M:%S']) IS NOT NULL AS is_date FROM v)
SELECT tabela, coluna, count(*) AS linhas, count(*) - count(valor) AS vazios, count(DISTINCT valor) AS distintos,
  min(valor) AS menor, max(valor) AS maior,
  CASE WHEN count(valor) = 0 THEN NULL WHEN bool_and(is_int) FILTER (WHERE valor IS NOT NULL) THEN 'inteiro'
       WHEN bool_and(is_decimal) FILTER (WHERE valor IS NOT NULL) THEN 'decimal'
       WHEN bool_and(is_date) FILTER (WHERE valor IS NOT NULL) THEN 'data' ELSE 'texto' END AS tipo
FROM t GROUP BY 1, 2
