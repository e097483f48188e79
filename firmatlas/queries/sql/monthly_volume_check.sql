-- uses: clean_records
WITH months AS (
    SELECT mes_competencia, count(record_id) AS row_count
    FROM (SELECT printf('2025-%02d', range) AS mes_competencia FROM range(1, 13))
    LEFT JOIN clean_records USING (mes_competencia)
    GROUP BY mes_competencia
), bounded AS (
    SELECT *, median(row_count) OVER () * 0.9 AS low_bound, median(row_count) OVER () * 1.1 AS high_bound FROM months
)
SELECT *, row_count > 0 AND row_count BETWEEN low_bound AND high_bound AS passed FROM bounded
