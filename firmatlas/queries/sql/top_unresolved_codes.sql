-- uses: unresolved_causes
SELECT (row_number() OVER (ORDER BY count(*) DESC, cod_mun_rfb NULLS LAST, uf NULLS LAST))::INT AS position,
       cod_mun_rfb, uf,
       CASE u.causa WHEN 'codigo_v21_inexistente_em_municipios' THEN 'inexistente_em_municipios'
                    WHEN 'municipio_sem_match_no_ibge_por_nome' THEN 'sem_match_ibge'
                    WHEN 'divergencia_uf_vs_ibge' THEN 'divergencia_uf'
                    WHEN 'outra_causa' THEN 'outra'
                    ELSE u.causa
       END AS causa,
       count(*) AS row_count
FROM unresolved_causes u
GROUP BY cod_mun_rfb, uf, u.causa
QUALIFY position <= 100
