-- uses: summary_tables, gold_to_final
WITH ranked AS (
    SELECT *,
           row_number() OVER (PARTITION BY summary ORDER BY group_value IS NULL, company_count DESC, group_value) AS n
    FROM summary_tables
    WHERE summary <> 'overall'
)
SELECT summary,
       CASE WHEN n <= 4 AND group_value IS NOT NULL THEN n::INT ELSE 5 END AS position,
       CASE WHEN n <= 4 AND group_value IS NOT NULL THEN group_value ELSE 'Others' END AS group_value,
       sum(company_count)::BIGINT AS company_count,
       100 * sum(company_count) / (SELECT count(*) FROM gold_to_final) AS share_pct
FROM ranked
GROUP BY 1, 2, 3
