-- uses: snapshots_and_next_month, flagged_records
SELECT n.mes_competencia, o.situacao_cadastral AS from_status, n.situacao_cadastral AS to_status,
       count(*) AS site_count,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY n.mes_competencia, o.situacao_cadastral) AS share_pct
FROM snapshots_and_next_month o
JOIN snapshots_and_next_month n
    ON n.cnpj_basico = o.cnpj_basico AND n.cnpj_ordem = o.cnpj_ordem AND n.mes_competencia = o.next_month
WHERE o.record_id IN (SELECT record_id FROM flagged_records WHERE listed)
GROUP BY n.mes_competencia, o.situacao_cadastral, n.situacao_cadastral
