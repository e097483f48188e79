-- uses: unresolved_causes, official_names
WITH problems AS (
    SELECT DISTINCT cod_mun_rfb, uf, registry_name, replace(upper(registry_name), ' ', '') AS wanted
    FROM unresolved_causes
    WHERE registry_name IS NOT NULL
)
SELECT cod_mun_rfb, uf, registry_name, 'exact' AS match_kind, cd_mun, nm_mun, uf_ibge
FROM problems JOIN official_names ON search_key = wanted AND uf_ibge = uf
QUALIFY row_number() OVER (PARTITION BY cod_mun_rfb, uf ORDER BY cd_mun) = 1
UNION ALL
SELECT cod_mun_rfb, uf, registry_name, CASE WHEN cd_mun IS NULL THEN 'none' ELSE 'fuzzy' END, cd_mun, nm_mun, uf_ibge
FROM (FROM problems ANTI JOIN official_names ON search_key = wanted AND uf_ibge = uf)
LEFT JOIN official_names ON contains(search_key, left(wanted, 8))
