WITH codes AS (
    SELECT 'establishments' AS dataset, length(trim(cod_mun_rfb, ' '))::INT AS size FROM establishments
    UNION ALL
    SELECT 'municipalities', length(trim(cod_mun_rfb, ' '))::INT FROM municipalities
)
SELECT dataset,
       count(codes.dataset) AS total_rows,
       total_rows - count(size) AS null_codes,
       count(*) FILTER (size = 0) AS empty_codes,
       count(*) FILTER (size < 4) AS short_codes,
       min(size) AS min_length,
       max(size) AS max_length
FROM (VALUES ('establishments'), ('municipalities')) datasets (dataset) LEFT JOIN codes USING (dataset)
GROUP BY dataset
