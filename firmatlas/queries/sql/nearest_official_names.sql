-- uses: unresolved_causes, official_names
WITH problems AS (
    SELECT cod_mun_rfb, uf, registry_name, count(*) AS affected_rows
    FROM unresolved_causes
    WHERE registry_name IS NOT NULL
    GROUP BY ALL
), measured AS (
    SELECT *, levenshtein(registry_name, coalesce(folded_name, ''))::INT AS distance
    FROM problems JOIN official_names ON uf_ibge = uf
)
SELECT cod_mun_rfb, uf, (row_number() OVER (PARTITION BY cod_mun_rfb, uf ORDER BY distance, cd_mun))::INT AS position,
       registry_name, cd_mun, nm_mun, distance, affected_rows
FROM measured
QUALIFY position <= 3
