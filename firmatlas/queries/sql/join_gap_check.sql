-- uses: gold_to_final
SELECT count(*) AS total_rows,
       count(*) FILTER (uf = 'EX') AS abroad_rows,
       count(*) FILTER (codigo_ibge_7 IS NULL AND uf IS DISTINCT FROM 'EX') AS gap_rows,
       coalesce(100 * gap_rows / nullif(total_rows - abroad_rows, 0), 0) AS gap_pct,
       gap_rows > 0 AS warning
FROM gold_to_final
