-- uses: gold_to_final, official_names
WITH counted AS (
    SELECT cd_mun, nm_mun, uf_ibge, area_km2, count(cnpj_completo) AS company_count,
           CASE WHEN isfinite(area_km2) AND area_km2 > 0 THEN company_count / area_km2 * 100 END AS per_100_km2
    FROM official_names LEFT JOIN gold_to_final f ON printf('%07d', f.codigo_ibge_7) = cd_mun
    GROUP BY cd_mun, nm_mun, uf_ibge, area_km2
)
SELECT *,
       CASE WHEN per_100_km2 IS NOT NULL
            THEN (rank() OVER (PARTITION BY uf_ibge ORDER BY per_100_km2 DESC NULLS LAST))::INT
       END AS state_rank
FROM counted
