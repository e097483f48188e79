-- uses: conform_prior_export, gold_to_final
WITH pairs AS (
    SELECT o.cnpj_completo AS old_key, n.cnpj_completo AS new_key,
           o.codigo_ibge_7 AS old_code, n.codigo_ibge_7 AS new_code,
           concat_ws(',',
               CASE WHEN o.cnae_principal IS DISTINCT FROM n.cnae_principal THEN 'cnae_principal' END,
               CASE WHEN o.cnae_secundario IS DISTINCT FROM n.cnae_secundario THEN 'cnae_secundario' END,
               CASE WHEN o.uf IS DISTINCT FROM n.uf THEN 'uf' END,
               CASE WHEN o.nome_municipio IS DISTINCT FROM n.nome_municipio THEN 'nome_municipio' END,
               CASE WHEN o.codigo_ibge_7 IS DISTINCT FROM n.codigo_ibge_7 THEN 'codigo_ibge_7' END) AS differing
    FROM conform_prior_export o FULL JOIN gold_to_final n ON n.cnpj_completo = o.cnpj_completo
)
SELECT coalesce(new_key, old_key) AS cnpj_completo,
       CASE WHEN old_key IS NULL THEN 'added'
            WHEN new_key IS NULL THEN 'removed'
            WHEN differing = '' THEN 'same'
            ELSE 'changed'
       END AS outcome,
       CASE WHEN outcome = 'changed' THEN differing END AS changed_fields,
       old_code, new_code
FROM pairs
