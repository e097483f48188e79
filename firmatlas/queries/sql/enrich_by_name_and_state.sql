-- uses: bronze_to_silver, registry_names, official_names
SELECT record_id, cnpj_basico, uf, cod_mun_rfb, nome_municipio, codigo_ibge_7, area_km2
FROM bronze_to_silver
LEFT JOIN registry_names USING (cod_mun_rfb)
LEFT JOIN official_names ON folded_name = nome_municipio AND uf_ibge = uf
QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY cd_mun) = 1
