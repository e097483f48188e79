-- uses: current_records
SELECT cnpj_basico, cnpj_ordem, record_id, cnae_principal, cnae_secundario, uf, cod_mun_rfb, mes_competencia
FROM current_records
WHERE in_silver
