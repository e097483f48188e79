-- uses: corrected_snapshots
WITH islands AS (
    SELECT *,
           date_diff('month', DATE '2000-01-01', (mes_competencia || '-01')::DATE) - row_number() OVER (
               PARTITION BY cnpj_basico, cnpj_ordem, situacao_cadastral, cnae_principal, uf, cod_mun_rfb
               ORDER BY mes_competencia
           ) AS island
    FROM corrected_snapshots
)
SELECT cnpj_basico, cnpj_ordem, min(mes_competencia) AS valid_from, max(mes_competencia) AS valid_to,
       situacao_cadastral, cnae_principal, uf, cod_mun_rfb,
       valid_to = (SELECT max(mes_competencia) FROM corrected_snapshots) AS is_current
FROM islands
GROUP BY cnpj_basico, cnpj_ordem, situacao_cadastral, cnae_principal, uf, cod_mun_rfb, island
