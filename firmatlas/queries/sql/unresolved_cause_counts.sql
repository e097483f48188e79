-- uses: unresolved_causes, silver_to_gold
SELECT causa, count(*) AS row_count, 100 * count(*) / (SELECT count(*) FROM silver_to_gold) AS impact_pct,
       (row_number() OVER (ORDER BY count(*) DESC, causa))::INT AS position
FROM unresolved_causes
GROUP BY causa
