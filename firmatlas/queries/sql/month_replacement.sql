-- uses: silver_to_gold, corrected_snapshots
SELECT cnpj_basico AS cnpj_completo, cnae_principal, cnae_secundario, uf, nome_municipio, codigo_ibge_7, mes_competencia
FROM silver_to_gold JOIN (SELECT record_id, loaded_at FROM establishments) USING (record_id)
WHERE CASE WHEN mes_competencia = '2025-03' THEN record_id IN (SELECT record_id FROM corrected_snapshots)
           ELSE strftime(make_timestamp(epoch_us(loaded_at)), '%Y-%m') <= mes_competencia
      END
QUALIFY row_number() OVER (PARTITION BY cnpj_basico, mes_competencia ORDER BY record_id) = 1
