SELECT cnpj_completo, mes_competencia, count(*) AS row_count, count(DISTINCT e) AS distinct_rows
FROM prior_export e
GROUP BY cnpj_completo, mes_competencia
HAVING count(*) > 1
