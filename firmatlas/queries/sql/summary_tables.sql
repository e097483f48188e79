-- uses: gold_to_final
WITH groups (summary, group_value, company_count) AS (
    SELECT 'activity', cnae_principal, count(*) FROM gold_to_final GROUP BY cnae_principal
    UNION ALL SELECT 'state', uf, count(*) FROM gold_to_final GROUP BY uf
    UNION ALL SELECT 'overall', NULL, count(*) FROM gold_to_final
)
SELECT *, coalesce(100 * company_count / (SELECT nullif(count(*), 0) FROM gold_to_final), 0) AS share_pct FROM groups
