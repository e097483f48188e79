-- uses: silver_to_gold, clean_records
WITH sites AS (
    SELECT g.*, r.cnpj_ordem FROM silver_to_gold g JOIN clean_records r USING (record_id)
), main_states AS (
    SELECT cnpj_basico, uf AS main_uf
    FROM sites
    WHERE uf IS NOT NULL
    GROUP BY cnpj_basico, uf
    QUALIFY row_number() OVER (PARTITION BY cnpj_basico ORDER BY count(DISTINCT cnpj_ordem) DESC, uf) = 1
)
SELECT cnpj_basico, count(DISTINCT cnpj_ordem) AS site_count, count(DISTINCT uf) AS state_count,
       count(DISTINCT codigo_ibge_7) AS municipality_count, count(DISTINCT mes_competencia) AS month_count,
       min(mes_competencia) AS first_month, max(mes_competencia) AS last_month, main_uf
FROM sites LEFT JOIN main_states USING (cnpj_basico)
GROUP BY cnpj_basico, main_uf
