SELECT * REPLACE ('2024-01' AS mes_competencia) FROM prior_export WHERE mes_competencia IN ('1', '01', '2024-01')
