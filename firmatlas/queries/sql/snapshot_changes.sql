-- uses: snapshots_and_next_month
WITH pairs AS (
    SELECT coalesce(n.cnpj_basico, o.cnpj_basico) AS cnpj_basico,
           coalesce(n.cnpj_ordem, o.cnpj_ordem) AS cnpj_ordem,
           coalesce(n.mes_competencia, o.next_month) AS mes_competencia,
           CASE WHEN o.record_id IS NULL THEN 'added' WHEN n.record_id IS NULL THEN 'dropped' ELSE 'changed' END
               AS change_kind,
           CASE WHEN change_kind = 'changed' THEN concat_ws(',',
               CASE WHEN o.situacao_cadastral IS DISTINCT FROM n.situacao_cadastral THEN 'situacao_cadastral' END,
               CASE WHEN o.cnae_principal IS DISTINCT FROM n.cnae_principal THEN 'cnae_principal' END,
               CASE WHEN o.cnae_secundario IS DISTINCT FROM n.cnae_secundario THEN 'cnae_secundario' END,
               CASE WHEN o.uf IS DISTINCT FROM n.uf THEN 'uf' END,
               CASE WHEN o.cod_mun_rfb IS DISTINCT FROM n.cod_mun_rfb THEN 'cod_mun_rfb' END)
           END AS changed_fields,
           o.record_id AS old_record_id,
           n.record_id AS new_record_id
    FROM snapshots_and_next_month o
    FULL JOIN snapshots_and_next_month n
        ON n.cnpj_basico = o.cnpj_basico AND n.cnpj_ordem = o.cnpj_ordem AND n.mes_competencia = o.next_month
)
SELECT *
FROM pairs
WHERE changed_fields IS DISTINCT FROM ''
  AND mes_competencia IN (SELECT mes_competencia FROM snapshots_and_next_month)
  AND mes_competencia IN (SELECT next_month FROM snapshots_and_next_month)
