-- uses: bronze_to_silver, municipality_crosswalk
SELECT s.*, c.nome_municipio, c.codigo_ibge_7, c.area_km2
FROM bronze_to_silver s
LEFT JOIN municipality_crosswalk c ON c.cod_mun_rfb = s.cod_mun_rfb AND c.uf_ibge = s.uf
