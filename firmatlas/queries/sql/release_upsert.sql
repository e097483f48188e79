-- uses: conform_prior_export, gold_to_final
SELECT *, CASE WHEN cnpj_completo IN (SELECT cnpj_completo FROM conform_prior_export) THEN 'updated' ELSE 'inserted' END
              AS action
FROM gold_to_final
UNION ALL
SELECT *, 'kept' FROM conform_prior_export ANTI JOIN gold_to_final USING (cnpj_completo)
