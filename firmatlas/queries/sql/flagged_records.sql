-- Cleaned records with their secondary tokens and the outcome of the business filter.
-- uses: clean_records, logistics
SELECT * EXCLUDE (codes),
       list_filter(string_split(replace(coalesce(cnae_secundario, ''), ' ', ''), ','), lambda t: t <> '') AS tokens,
       list_has_any(list_append(tokens, cnae_principal), codes) AS listed,
       situacao_cadastral IS NOT DISTINCT FROM '02' AS active,
       active AND cnpj_basico IS NOT NULL AND listed AS in_silver
FROM (SELECT *, (SELECT codes FROM logistics) AS codes FROM clean_records)
