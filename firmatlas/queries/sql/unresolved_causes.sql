-- uses: silver_to_gold, municipality_crosswalk
WITH listed AS (
    FROM municipality_crosswalk
    QUALIFY row_number() OVER (PARTITION BY cod_mun_rfb ORDER BY codigo_ibge_7 NULLS LAST, uf_ibge NULLS LAST) = 1
)
SELECT record_id, cnpj_basico, uf, g.cod_mun_rfb, mes_competencia, j.nome_municipio AS registry_name,
       CASE WHEN uf = 'EX' THEN 'uf_especial_exterior'
            WHEN j.cod_mun_rfb IS NULL THEN 'codigo_v21_inexistente_em_municipios'
            WHEN j.codigo_ibge_7 IS NULL THEN 'municipio_sem_match_no_ibge_por_nome'
            WHEN uf <> j.uf_ibge THEN 'divergencia_uf_vs_ibge'
            ELSE 'outra_causa'
       END AS causa
FROM silver_to_gold g LEFT JOIN listed j ON j.cod_mun_rfb = g.cod_mun_rfb
WHERE g.nome_municipio IS NULL OR g.codigo_ibge_7 IS NULL
