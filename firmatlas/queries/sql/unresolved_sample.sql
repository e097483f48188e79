-- uses: silver_to_gold
SELECT (row_number() OVER (ORDER BY uf NULLS LAST, cod_mun_rfb NULLS LAST, cnpj_basico, record_id))::INT AS position,
       record_id, cnpj_basico, cnae_principal, cnae_secundario, uf, cod_mun_rfb, mes_competencia
FROM silver_to_gold
WHERE nome_municipio IS NULL
QUALIFY position <= 100
