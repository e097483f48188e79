-- The older export with flags for blank values and listed activities.
-- uses: logistics
SELECT *,
       regexp_full_match(coalesce(cnpj_completo, ''), ' *') AS no_key,
       regexp_full_match(coalesce(nome_municipio, ''), ' *') AS no_name,
       regexp_full_match(coalesce(codigo_ibge_7, ''), ' *') AS no_code,
       list_contains((SELECT codes FROM logistics), coalesce(cnae_principal, '')) AS by_primary,
       list_has_any((SELECT codes FROM logistics), regexp_extract_all(replace(cnae_secundario, ' ', ''), '[^,]+'))
           IS TRUE AS by_secondary
FROM prior_export
