-- uses: gold_to_final
SELECT * FROM gold_to_final WHERE uf = 'SP'
