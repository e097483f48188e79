-- uses: gold_to_final
SELECT * FROM gold_to_final ORDER BY cnpj_completo LIMIT 100
