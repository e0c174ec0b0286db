-- Payment rows naming no known slip.
SELECT * FROM das_pagamento p WHERE NOT EXISTS (SELECT 1 FROM das_guia g WHERE g.NumDas = p.numero_das)
