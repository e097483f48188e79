-- uses: flagged_records
SELECT record_id, cnpj_basico, cnae_principal, cnae_secundario, uf, cod_mun_rfb, mes_competencia
FROM flagged_records
WHERE in_silver
