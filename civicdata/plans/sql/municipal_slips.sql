-- Distinct slip headers with a detail row in town 6291.
SELECT DISTINCT g.* FROM das_guia g
WHERE g.NumDas IN (SELECT NumDas FROM das_detalhe WHERE TRY_CAST(cod_munic AS BIGINT) = 6291)
