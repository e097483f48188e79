-- uses: flagged_records
SELECT cnpj_basico, cnpj_ordem, mes_competencia, record_id, situacao_cadastral, cnae_principal, cnae_secundario, uf,
       cod_mun_rfb, in_silver
FROM flagged_records JOIN (SELECT record_id, loaded_at FROM establishments) USING (record_id)
WHERE cnpj_basico IS NOT NULL AND cnpj_ordem IS NOT NULL AND mes_competencia IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY cnpj_basico, cnpj_ordem, mes_competencia ORDER BY loaded_at DESC, record_id DESC
) = 1
