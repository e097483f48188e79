-- uses: flagged_records
SELECT record_id, e.source_path, r.cnpj_basico, r.situacao_cadastral, r.cnae_principal, r.mes_competencia,
       CASE WHEN NOT active THEN 'inactive'
            WHEN r.cnpj_basico IS NULL THEN 'missing_key'
            ELSE 'unlisted_activity'
       END AS reason
FROM flagged_records r JOIN establishments e USING (record_id)
WHERE NOT in_silver
