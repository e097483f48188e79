SELECT count(*) AS total_rows,
       count(coalesce(nome_municipio, codigo_ibge_7)) AS matched_rows,
       total_rows - matched_rows AS null_rows,
       coalesce(100 * matched_rows / nullif(total_rows, 0), 0) AS matched_pct,
       coalesce(100 * null_rows / nullif(total_rows, 0), 0) AS null_pct,
       greatest(null_rows - 184, 0) AS excess_rows,
       null_rows <= 184 AS passed
FROM prior_export
