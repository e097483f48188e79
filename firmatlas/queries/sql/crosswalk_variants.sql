-- The crosswalk twice: with the exceptions and without them.
-- uses: registry_names, official_names, padded_exceptions
WITH candidates AS (
    SELECT with_exceptions, n.cod_mun_rfb, n.nome_municipio,
           CASE WHEN n.cod_mun_rfb = '9707' THEN 'EX' ELSE coalesce(e.uf_ibge, o.uf_ibge) END AS uf_ibge,
           CASE WHEN n.cod_mun_rfb <> '9707' THEN coalesce(e.codigo_ibge_7, o.codigo_ibge_7) END AS codigo_ibge_7,
           o.area_km2, o.codigo_ibge_7 AS own_code, o.cd_mun
    FROM (SELECT *, unnest([true, false]) AS with_exceptions FROM registry_names) n
    LEFT JOIN official_names o ON o.folded_name = n.nome_municipio
    LEFT JOIN padded_exceptions e ON e.cod_mun_rfb = CASE WHEN with_exceptions THEN n.cod_mun_rfb END
)
SELECT * EXCLUDE (own_code, cd_mun)
FROM candidates
QUALIFY row_number() OVER (
    PARTITION BY with_exceptions, cod_mun_rfb, uf_ibge
    ORDER BY codigo_ibge_7 NULLS LAST, (own_code = codigo_ibge_7) IS TRUE DESC, cd_mun
) = 1
