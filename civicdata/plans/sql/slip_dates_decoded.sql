-- Distinct slip headers with nanosecond timestamps rendered as UTC text, whole seconds rounded down.
SELECT NumDas, Cnpj,
       CASE WHEN DtgGeracao > 0 THEN strftime(make_timestamp(CAST(DtgGeracao // 1000000000 AS BIGINT) * 1000000), '%Y-%m-%d %H:%M:%S') END AS DtgGeracao,
       CASE WHEN Dtvenc > 0 THEN strftime(make_timestamp(CAST(Dtvenc // 1000000000 AS BIGINT) * 1000000), '%Y-%m-%d %H:%M:%S') END AS Dtvenc,
       CASE WHEN Dtvalcalc > 0 THEN strftime(make_timestamp(CAST(Dtvalcalc // 1000000000 AS BIGINT) * 1000000), '%Y-%m-%d %H:%M:%S') END AS Dtvalcalc,
       Vltotal
FROM (SELECT DISTINCT * FROM das_guia)
