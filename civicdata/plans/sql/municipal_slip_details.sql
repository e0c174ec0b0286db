-- Slip detail rows of town 6291, codes compared as integers.
SELECT * FROM das_detalhe WHERE TRY_CAST(cod_munic AS BIGINT) = 6291
