-- uses: conform_prior_export, gold_to_final
SELECT * FROM conform_prior_export
UNION ALL
SELECT * FROM gold_to_final
