-- uses: corrected_snapshots, silver_to_gold
WITH steps AS (
    SELECT s.cnpj_basico, s.cnpj_ordem, s.mes_competencia, codigo_ibge_7 AS to_code,
           lag(codigo_ibge_7) OVER (PARTITION BY s.cnpj_basico, s.cnpj_ordem ORDER BY s.mes_competencia) AS from_code
    FROM corrected_snapshots s JOIN silver_to_gold USING (record_id)
    WHERE codigo_ibge_7 IS NOT NULL
)
SELECT from_code, to_code, count(*) AS move_count, count(DISTINCT (cnpj_basico, cnpj_ordem)) AS site_count,
       min(mes_competencia) AS first_month, max(mes_competencia) AS last_month
FROM steps
WHERE from_code <> to_code
GROUP BY from_code, to_code
