-- uses: bronze_to_silver
SELECT mes_competencia, uf, count(*) AS row_count, count(DISTINCT cnpj_basico) AS company_count
FROM bronze_to_silver
GROUP BY ALL
