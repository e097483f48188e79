-- uses: gold_to_final
WITH ends AS (
    (SELECT 'head' AS side, * FROM gold_to_final ORDER BY cnpj_completo LIMIT 5)
    UNION ALL
    (SELECT 'tail', * FROM gold_to_final ORDER BY cnpj_completo DESC LIMIT 5)
)
SELECT side, (row_number() OVER (PARTITION BY side ORDER BY cnpj_completo))::INT AS position, * EXCLUDE (side) FROM ends
