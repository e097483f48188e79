-- uses: bronze_to_silver
SELECT grouping(mes_competencia) = 0 AS by_month, grouping(uf) = 0 AS by_state,
       grouping(cnae_principal) = 0 AS by_activity,
       mes_competencia, uf, cnae_principal,
       count(*) AS row_count, count(DISTINCT cnpj_basico) AS company_count
FROM bronze_to_silver
GROUP BY CUBE (mes_competencia, uf, cnae_principal)
HAVING count(*) > 0
