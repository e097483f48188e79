-- uses: silver_to_gold, clean_records
SELECT r.cnpj_basico || r.cnpj_ordem || r.cnpj_dv AS cnpj_completo,
       g.cnae_principal, g.cnae_secundario, g.uf, g.nome_municipio, g.codigo_ibge_7, g.mes_competencia
FROM silver_to_gold g JOIN clean_records r USING (record_id)
WHERE regexp_full_match(r.cnpj_basico || '/' || r.cnpj_ordem || '-' || r.cnpj_dv, '\d{8}/\d{4}-\d{2}')
QUALIFY row_number() OVER (PARTITION BY cnpj_completo ORDER BY g.mes_competencia NULLS LAST, record_id) = 1
