-- uses: flagged_records, logistics
SELECT record_id, cnpj_basico, cnae_principal, cnae_secundario,
       list_has_any(string_split(concat(cnae_principal, ',', cnae_secundario), ','), (SELECT codes FROM logistics))
           AS by_bounds,
       listed AS by_tokens
FROM flagged_records
WHERE active AND cnpj_basico IS NOT NULL AND (by_bounds OR listed)
