-- uses: clean_records
WITH codes AS (
    SELECT mes_competencia, length(trim(e.cod_mun_rfb, ' '))::INT AS size
    FROM establishments e JOIN clean_records USING (record_id)
)
SELECT mes_competencia,
       count(*) AS total_rows,
       total_rows - count(size) AS null_codes,
       count(*) FILTER (size = 0) AS empty_codes,
       count(*) FILTER (size < 4) AS short_codes,
       min(size) AS min_length,
       max(size) AS max_length
FROM codes
GROUP BY mes_competencia
