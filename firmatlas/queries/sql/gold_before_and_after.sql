-- Gold rows with the name and code they would have had without the exceptions.
-- uses: silver_to_gold, crosswalk_variants
SELECT g.record_id, g.cnpj_basico, g.uf, g.cod_mun_rfb, g.mes_competencia,
       c.nome_municipio AS old_name, g.nome_municipio AS new_name,
       c.codigo_ibge_7 AS old_code, g.codigo_ibge_7 AS new_code
FROM silver_to_gold g
LEFT JOIN (FROM crosswalk_variants WHERE NOT with_exceptions) c ON c.cod_mun_rfb = g.cod_mun_rfb AND c.uf_ibge = g.uf
