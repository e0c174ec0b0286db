-- Rows that refer to nothing, per link between two tables.
SELECT 'pgdas_estabelecimento' AS tabela, 'pgdas_declaracao' AS referencia, count(*) AS linhas,
       count(*) FILTER (NOT EXISTS (FROM pgdas_declaracao r WHERE t.id_pgdas = r.Pgdasd_ID_Declaracao)) AS orfas FROM pgdas_estabelecimento t
UNION ALL
SELECT 'pgdas_perfil_das' AS tabela, 'pgdas_declaracao' AS referencia, count(*) AS linhas,
       count(*) FILTER (NOT EXISTS (FROM pgdas_declaracao r WHERE t.id_pgdas = r.Pgdasd_ID_Declaracao)) AS orfas FROM pgdas_perfil_das t
UNION ALL
SELECT 'pgdas_atividade' AS tabela, 'pgdas_estabelecimento' AS referencia, count(*) AS linhas,
       count(*) FILTER (NOT EXISTS (FROM pgdas_estabelecimento r WHERE t.id_pgdas = r.id_pgdas AND t.CNPJ = r.CNPJ)) AS orfas FROM pgdas_atividade t
UNION ALL
SELECT 'pgdas_faixa' AS tabela, 'pgdas_estabelecimento' AS referencia, count(*) AS linhas,
       count(*) FILTER (NOT EXISTS (FROM pgdas_estabelecimento r WHERE t.id_pgdas = r.id_pgdas AND t.CNPJ = r.CNPJ)) AS orfas FROM pgdas_faixa t
UNION ALL
SELECT 'pgdas_beneficio' AS tabela, 'pgdas_faixa' AS referencia, count(*) AS linhas,
       count(*) FILTER (NOT EXISTS (FROM pgdas_faixa r WHERE t.id_pgdas = r.id_pgdas AND t.tipo_ativ = r.tipo_ativ AND r.registro = '03110')) AS orfas FROM pgdas_beneficio t
UNION ALL
SELECT 'pgdas_perfil_das' AS tabela, 'das_guia' AS referencia, count(*) AS linhas,
       count(*) FILTER (NOT EXISTS (FROM das_guia r WHERE t.num_guia = r.NumDas)) AS orfas FROM pgdas_perfil_das t
UNION ALL
SELECT 'das_detalhe' AS tabela, 'das_guia' AS referencia, count(*) AS linhas,
       count(*) FILTER (NOT EXISTS (FROM das_guia r WHERE t.NumDas = r.NumDas)) AS orfas FROM das_detalhe t
UNION ALL
SELECT 'das_pagamento' AS tabela, 'das_guia' AS referencia, count(*) AS linhas,
       count(*) FILTER (NOT EXISTS (FROM das_guia r WHERE t.numero_das = r.NumDas)) AS orfas FROM das_pagamento t
