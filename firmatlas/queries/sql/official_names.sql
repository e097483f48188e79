-- The official sheet with the name forms used for matching.
SELECT cd_mun,
       CASE WHEN regexp_full_match(cd_mun, '\d{7}') THEN cd_mun::INT END AS codigo_ibge_7,
       nm_mun,
       upper(nm_uf_sigla) AS uf_ibge,
       ar_mun_2025 AS area_km2,
       nullif(replace(upper(nm_mun), ' ', ''), '') AS search_key,
       nullif(strip_accents(upper(regexp_replace(nm_mun, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'))), '')
           AS folded_name
FROM official_areas
