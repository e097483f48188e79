WITH fields AS (
    SELECT 'establishments' AS dataset, column_name
    FROM (DESCRIBE SELECT * EXCLUDE (record_id, source_path, loaded_at) FROM establishments)
    UNION ALL
    SELECT 'prior_export', column_name FROM (DESCRIBE prior_export)
), cells AS (
    SELECT 'establishments' AS dataset, column_name, cell
    FROM establishments
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (record_id, source_path, loaded_at))))
    UNION ALL
    SELECT 'prior_export', column_name, cell
    FROM prior_export UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT dataset, column_name,
       count(cells.dataset) AS total_rows,
       total_rows - count(cell) AS null_rows,
       count(*) FILTER (regexp_full_match(cell, ' *')) AS empty_rows,
       100 * (total_rows - null_rows - empty_rows) / nullif(total_rows, 0) AS filled_pct
FROM fields LEFT JOIN cells USING (dataset, column_name)
GROUP BY dataset, column_name
