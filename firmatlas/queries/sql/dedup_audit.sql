-- uses: bronze_to_silver
SELECT CASE WHEN grouping(mes_competencia) = 1 THEN 'all' ELSE 'month' END AS scope,
       mes_competencia,
       count(*) AS rows_before,
       count(DISTINCT cnpj_basico) AS rows_after,
       rows_before - rows_after AS rows_removed,
       coalesce(100 * rows_removed / nullif(rows_before, 0), 0) AS removed_pct
FROM bronze_to_silver
GROUP BY ROLLUP (mes_competencia)
