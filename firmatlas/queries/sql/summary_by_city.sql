-- uses: gold_to_final
SELECT uf, nome_municipio, codigo_ibge_7, count(*) AS company_count FROM gold_to_final GROUP BY ALL
