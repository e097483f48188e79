-- uses: official_names
SELECT * REPLACE (nullif(cd_mun, '') AS cd_mun, nullif(nm_mun, '') AS nm_mun, nullif(uf_ibge, '') AS uf_ibge)
FROM official_names
