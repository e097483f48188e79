-- uses: flagged_records, bronze_to_silver, silver_to_gold, gold_to_final
WITH stages (position, stage, row_count) AS (
    SELECT 1, 'bronze', count(*) FROM establishments
    UNION ALL SELECT 2, 'active', count(*) FROM flagged_records WHERE active
    UNION ALL SELECT 3, 'keyed', count(cnpj_basico) FROM flagged_records WHERE active
    UNION ALL SELECT 4, 'silver', count(*) FROM bronze_to_silver
    UNION ALL SELECT 5, 'gold', count(*) FROM silver_to_gold
    UNION ALL SELECT 6, 'final', count(*) FROM gold_to_final
)
SELECT *, 100 * row_count / nullif(lag(row_count) OVER (ORDER BY position), 0) AS kept_pct FROM stages
