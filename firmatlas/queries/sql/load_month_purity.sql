-- uses: clean_records
WITH loads AS (
    SELECT strftime(make_timestamp(epoch_us(loaded_at)), '%Y-%m') AS load_month, mes_competencia
    FROM establishments JOIN clean_records USING (record_id)
)
SELECT load_month,
       count(*) AS total_rows,
       count(*) FILTER (mes_competencia = load_month) AS expected_rows,
       count(DISTINCT mes_competencia) AS distinct_months,
       expected_rows = total_rows AS pure
FROM loads
GROUP BY load_month
