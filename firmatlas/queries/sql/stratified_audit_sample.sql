-- uses: gold_to_final
SELECT *, count(*) OVER (PARTITION BY uf) / least(count(*) OVER (PARTITION BY uf), 20) AS weight
FROM gold_to_final
QUALIFY row_number() OVER (PARTITION BY uf ORDER BY sha256('audit:' || cnpj_completo)) <= 20
