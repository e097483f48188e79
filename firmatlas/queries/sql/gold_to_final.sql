-- uses: silver_to_gold
SELECT cnpj_basico AS cnpj_completo, cnae_principal, cnae_secundario, uf, nome_municipio, codigo_ibge_7, mes_competencia
FROM silver_to_gold
QUALIFY row_number() OVER (PARTITION BY cnpj_basico ORDER BY mes_competencia NULLS LAST, record_id) = 1
